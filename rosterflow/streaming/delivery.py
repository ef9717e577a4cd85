"""Match the response and message streams to measure each profile's publish latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.records import fingerprint
from rosterflow.functions.times import micros, micros_between, whole_millis
from rosterflow.operators.messages import decode
from rosterflow.operators.responses import valid_profiles
from rosterflow.operators.sliced_window import SlicedWindow, first_after
from rosterflow.schemas import POSITION_COLUMNS, POSITION_SCHEMA
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import Journal, KeyedTable
from rosterflow.sources.topics import Topic
from rosterflow.streaming.batches import StreamRun, time_range_filter
from rosterflow.workspace import job_folder, staging_area

DEADLINE = timedelta(minutes=10)
MATCHED_FIELDS = ("email", "city")
# The join key for a person is the fingerprint of MATCHED_FIELDS.
PERSON_KEY = ("high", "low")
EVENT_SCHEMA = (
    f"high bigint, low bigint, seen_at timestamp, request_id bigint, {POSITION_SCHEMA}"
)
OUTCOME_SCHEMA = (
    f"request_id bigint, delivery struct<delay_us bigint, {POSITION_SCHEMA}>"
)


class DeliveryTracker:
    """Matches each valid response to the first message for its email and city within the deadline.

    A stream-stream outer join needs watermarks, which would drop late rows. Instead, both sides are
    stored as events keyed by person, and each batch is matched together with the stored events near
    it in time. A late message can only improve an outcome, so the earliest delivery so far is kept.
    """

    def __init__(
        self, spark: SparkSession, folder: str, deadline: timedelta = DEADLINE
    ):
        self._deadline = deadline
        self._sightings = Journal(spark, f"{folder}/sightings", EVENT_SCHEMA)
        self._outcomes = KeyedTable(
            spark, f"{folder}/outcomes", OUTCOME_SCHEMA, _get_earliest_deliveries
        )

    def start(
        self, responses: DataFrame, topic: Topic, run: StreamRun
    ) -> StreamingQuery:
        """Start one streaming query that reads both ``responses`` and ``topic``."""
        person_key = fingerprint(MATCHED_FIELDS)
        fetched = (
            valid_profiles(responses)
            .withColumn("person", person_key)
            .selectExpr("person.*", "fetched_at AS seen_at", "request_id")
        )
        published = (
            decode(topic.stream(), MATCHED_FIELDS)
            .dropna(subset=MATCHED_FIELDS)
            .withColumn("person", person_key)
            .selectExpr("person.*", "msg_timestamp AS seen_at", *POSITION_COLUMNS)
        )
        return run.start(
            fetched.unionByName(published, allowMissingColumns=True), self.write
        )

    def read(self) -> DataFrame:
        """Return one row per valid request, with the position and delay of its delivery, if any."""
        return self._outcomes.read().select(
            "request_id",
            F.isnotnull("delivery").alias("delivered"),
            *(f"delivery.{name}" for name in POSITION_COLUMNS),
            whole_millis(F.col("delivery.delay_us")).alias("delay_ms"),
        )

    def write(self, events: DataFrame, label: str) -> None:
        """Store one micro-batch of response and message events and update delivery outcomes."""
        self._sightings.write(events, label)
        candidates = self._sightings.written(label)
        with staging_area(events.sparkSession) as stage:
            if self._sightings.has_earlier_rows(label):
                person_keys = stage(candidates.select(*PERSON_KEY).distinct())
                time_filter = time_range_filter(candidates, "seen_at", self._deadline)
                stored_events = self._sightings.lookup(
                    person_keys, before=label, where=time_filter
                )
                candidates = candidates.unionByName(stage(stored_events))
            self._outcomes.write(
                _match_next_messages(candidates, self._deadline), label
            )


def _match_next_messages(events: DataFrame, deadline: timedelta) -> DataFrame:
    """As-of join each request to the same person's next message within ``deadline``, if any."""
    is_message = F.isnull("request_id")
    deduplicated = events.filter(is_message).union(
        events.filter(~is_message).distinct()
    )
    # A response has a null position, so it sorts before a message with the same timestamp.
    order_by = ["seen_at", *POSITION_COLUMNS]
    with_next_message = SlicedWindow.fit(events, PERSON_KEY, order_by).scan(
        deduplicated, next=first_after(F.when(is_message, F.struct(*order_by)))
    )
    delay = micros_between("seen_at", "next.seen_at")
    delivery = F.struct(
        delay.alias("delay_us"), *(f"next.{name}" for name in POSITION_COLUMNS)
    )
    return with_next_message.filter(~is_message).select(
        "request_id", F.when(delay <= micros(deadline), delivery).alias("delivery")
    )


def _get_earliest_deliveries(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("request_id").agg(F.min("delivery").alias("delivery"))


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetched profile's publish latency, or that it missed its deadline."""
    folder = job_folder(spark, "stream_delivery_match")
    dataset = Dataset(spark, data_dir)
    tracker = DeliveryTracker(spark, folder)
    run = StreamRun(f"{folder}/checkpoint")
    tracker.start(dataset.response_stream(), dataset.topic(), run).awaitTermination()
    return tracker.read()
