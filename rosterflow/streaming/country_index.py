"""A secondary index keyed by country and email, kept in sync with the table keyed by email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.text import is_non_empty
from rosterflow.operators.messages import decode_keyed
from rosterflow.schemas import (
    MESSAGE_ORDER,
    MESSAGE_ORDER_SCHEMA,
    RECORD_FIELDS,
    fields_schema,
)
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import KeyedTable
from rosterflow.sources.topics import Topic
from rosterflow.streaming.batches import StreamRun
from rosterflow.streaming.ingest import INGESTED_SCHEMA, keep_latest_message
from rosterflow.workspace import job_folder

ENTRY_FIELDS = ("country", "email", "city", "full_name")
ENTRY_SCHEMA = (
    f"{fields_schema(ENTRY_FIELDS)}, {MESSAGE_ORDER_SCHEMA}, is_deleted boolean"
)


class CountryIndex:
    """Upserts each micro-batch into ``by_email`` and a secondary index by country.

    An upsert cannot change a row's key. When a profile changes country, the previous country is
    looked up in ``by_email`` and the old index entry is overwritten with a tombstone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.by_email = KeyedTable(
            spark,
            f"{folder}/by_email",
            INGESTED_SCHEMA,
            keep_latest_message(["email"]),
            "email",
        )
        merge = keep_latest_message(["country", "email"])
        self._by_country = KeyedTable(
            spark, f"{folder}/by_country", ENTRY_SCHEMA, merge
        )

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        """Start streaming ``topic`` into both tables."""
        records = decode_keyed(topic.stream()).select(*RECORD_FIELDS, *MESSAGE_ORDER)
        return run.start(records, self.write)

    def read(self) -> DataFrame:
        """Return the country index: one row per email whose current profile has a country."""
        entries = self._by_country.read().filter(~F.col("is_deleted"))
        return entries.select(*ENTRY_FIELDS, "msg_timestamp")

    def write(self, records: DataFrame, label: str) -> None:
        """Upsert one micro-batch of decoded messages into both tables."""
        self.by_email.write(records, label)
        entries = self.by_email.written(label).select(*ENTRY_FIELDS, *MESSAGE_ORDER)
        entries = entries.withColumn("is_deleted", F.lit(False))
        if self.by_email.has_earlier_rows(label):
            entries = _with_tombstones(
                entries, self.by_email.lookup(entries.select("email"), label)
            )
        self._by_country.write_unique(entries.filter(is_non_empty("country")), label)


def _with_tombstones(entries: DataFrame, previous: DataFrame) -> DataFrame:
    """Drop entries older than the ``previous`` profiles and add tombstones for country changes."""
    sort_key = F.struct(*MESSAGE_ORDER)
    stored = previous.select(
        "email", F.col("country").alias("was_in"), sort_key.alias("was_at")
    )
    upsert_and_tombstone = F.expr("""array(struct(country AS under, false AS deletes),
                 struct(nullif(was_in, country) AS under, true AS deletes))""")
    return (
        entries.join(stored, "email", "left")
        .filter(F.isnull("was_at") | (sort_key >= F.col("was_at")))
        .select("*", F.inline(upsert_and_tombstone))
        .withColumns({"country": F.col("under"), "is_deleted": F.col("deletes")})
        .select(*entries.columns)
    )


def stream_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table keyed by email and its country index; return the index."""
    folder = job_folder(spark, "stream_country_table")
    index = CountryIndex(spark, folder)
    topic = Dataset(spark, data_dir).topic()
    index.start(topic, StreamRun(f"{folder}/checkpoint")).awaitTermination()
    return index.read()
