"""Check that every fetched profile reached the topic exactly once.

Messages carry no id, so a message counts as a response's delivery if email and name match and its
timestamp falls within the delivery window after the fetch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.records import fingerprint
from rosterflow.functions.text import collapse_spaces
from rosterflow.functions.times import shift_time
from rosterflow.operators.messages import decode
from rosterflow.operators.responses import full_name, valid_profiles
from rosterflow.operators.sliced_window import SlicedWindow, sum_before
from rosterflow.sources.dataset import Dataset
from rosterflow.workspace import stage

DELIVERY_WINDOW = timedelta(hours=1)
PERSON_KEY = ("email", "name")

# On timestamp ties a window opens before a message and closes after it, so its ends are inclusive.
OPENS, MESSAGE, CLOSES = -1, 0, 1


def count_deliveries(
    responses: DataFrame, messages: DataFrame, window: timedelta = DELIVERY_WINDOW
) -> DataFrame:
    """Return the ``run_id`` and number of ``deliveries`` for each valid request.

    Deliveries are the person's running message count at the window end minus that at the window
    start. Responses are never joined to messages, so a frequently repeated profile cannot fan out.
    """
    window_bounds = F.array(
        F.struct(F.col("fetched_at").alias("time"), F.lit(OPENS).alias("event")),
        F.struct(
            shift_time("fetched_at", window).alias("time"), F.lit(CLOSES).alias("event")
        ),
    )
    expected = (
        valid_profiles(responses)
        .withColumn("name", collapse_spaces(full_name()))
        .select("request_id", "run_id", "fetched_at", *PERSON_KEY)
        .distinct()
        .select("request_id", "run_id", *PERSON_KEY, F.inline(window_bounds))
    )
    sent = (
        decode(messages, ["email", "full_name"])
        .dropna(subset=["email", "full_name"])
        .withColumn("name", collapse_spaces("full_name"))
        .select(
            *PERSON_KEY,
            F.col("msg_timestamp").alias("time"),
            F.lit(MESSAGE).alias("event")
        )
    )
    events = stage(
        expected.unionByName(sent, allowMissingColumns=True)
        .withColumn("person", fingerprint(PERSON_KEY))
        .select("person.*", "time", "event", "run_id", "request_id")
    )
    running_counts = SlicedWindow.fit(events, ["high", "low"], ["time", "event"]).scan(
        events, sent_so_far=sum_before((F.col("event") == MESSAGE).cast("int"))
    )
    return (
        running_counts.filter(F.col("event") != MESSAGE)
        .groupBy("run_id", "request_id")
        .agg((F.max("sent_so_far") - F.min("sent_so_far")).alias("deliveries"))
    )


def summarise_deliveries_by_run(delivery_counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`count_deliveries` by producer run."""
    deliveries = F.col("deliveries")
    return delivery_counts.groupBy("run_id").agg(
        F.count("*").alias("expected"),
        F.count_if(deliveries == 0).alias("lost"),
        F.count_if(deliveries == 1).alias("delivered_once"),
        F.count_if(deliveries > 1).alias("repeated"),
        F.min(F.when(deliveries == 0, F.col("request_id"))).alias("first_lost_request"),
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per producer run, the profiles that were lost, delivered once or duplicated."""
    dataset = Dataset(spark, data_dir)
    return summarise_deliveries_by_run(
        count_deliveries(dataset.responses(), dataset.topic().read())
    )
