"""Consumer pipeline steps, from the topic to the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.messages import decode, payload_text
from rosterflow.plans.producer.publish import republish
from rosterflow.schemas import MESSAGE_ORDER, POSITION_COLUMNS, RECORD_FIELDS
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import ParquetTable
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.batches import StreamRun
from rosterflow.streaming.ingest import profile_table, rejects_table, start_upsert
from rosterflow.workspace import job_folder

NAME_AND_CITY = ("full_name", "city")


def published_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each archived record to a new topic and return the decoded messages."""
    topic = FolderTopic(spark, job_folder(spark, "published_archive", per_run=True))
    records = Dataset(spark, data_dir).archive().dropDuplicates(["record_id"])
    republish(records.withColumnRenamed("sent_at", "updated_at"), topic)
    return decode(topic.read()).select("topic", "msg_timestamp", *RECORD_FIELDS)


def received_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume from the earliest offsets and log each message's position and payload size."""
    folder = job_folder(spark, "received_messages")
    size = F.octet_length("msg_value").cast("bigint").alias("value_bytes")
    topic = Dataset(spark, data_dir).topic()
    received = topic.stream().select("topic", *MESSAGE_ORDER, size)
    log = ParquetTable(spark, f"{folder}/received", received.schema)
    StreamRun(f"{folder}/checkpoint").start(received, log.write).awaitTermination()
    return log.read()


def payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload as a string, or null if it is missing or not valid UTF-8."""
    text = F.try_validate_utf8(payload_text()).alias("payload")
    return Dataset(spark, data_dir).topic().read().select(*POSITION_COLUMNS, text)


def unread_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message against the schema and list its null fields."""
    null_fields = (F.when(F.isnull(field), field) for field in RECORD_FIELDS)
    records = decode(Dataset(spark, data_dir).topic().read())
    return records.select(
        *POSITION_COLUMNS, F.concat_ws(",", *null_fields).alias("null_fields")
    )


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into the nine typed columns written to the serving table."""
    return decode(Dataset(spark, data_dir).topic().read()).select(*RECORD_FIELDS)


def upsert_by_name_and_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic stream on a composite name and city key to show which rows it retains."""
    folder = job_folder(spark, "upsert_by_name_and_city")
    table = profile_table(spark, f"{folder}/profiles", NAME_AND_CITY)
    start_upsert(
        Dataset(spark, data_dir).topic(),
        table,
        rejects_table(spark, f"{folder}/rejects"),
        StreamRun(f"{folder}/checkpoint"),
        NAME_AND_CITY,
    ).awaitTermination()
    return table.read().select(*RECORD_FIELDS)
