"""One-off serving table migrations. Each writes a new table and leaves the source unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_values import is_string
from rosterflow.functions.text import is_non_empty, collapse_spaces, normalise_spaces
from rosterflow.operators.keyed import latest_per_key
from rosterflow.operators.messages import parse_payloads
from rosterflow.schemas import MESSAGE_ORDER
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder

COMPONENT_FIELDS = ("title", "first_name", "last_name", "street_number", "street_name")


def with_normalised_spacing(served: DataFrame) -> DataFrame:
    """Normalise spaces in names and addresses, and add ``changed`` and ``COMPONENT_FIELDS``.

    Components are null unless the name matches ``Title. First Last`` or the address ``12, Street``.
    """
    name = normalise_spaces("full_name")
    address = normalise_spaces("location")
    unchanged = name.eqNullSafe(F.col("full_name")) & address.eqNullSafe(
        F.col("location")
    )
    normalised = served.withColumns(
        {"full_name": name, "location": address, "changed": ~unchanged}
    )

    def split_if_matches(
        column: str, pattern: str, separator: str, limit: int
    ) -> Column:
        return F.when(F.col(column).rlike(pattern), F.split(column, separator, limit))

    name_parts = split_if_matches("full_name", r"\A[^ ]*\. [^ ]+ ", " ", 3)
    address_parts = split_if_matches("location", r"\A[0-9]+, ", ", ", 2)
    return normalised.select(
        "*",
        F.left(name_parts[0], F.length(name_parts[0]) - 1).alias("title"),
        name_parts[1].alias("first_name"),
        name_parts[2].alias("last_name"),
        address_parts[0].alias("street_number"),
        address_parts[1].alias("street_name"),
    )


def with_text_postcodes(served: DataFrame, messages: DataFrame) -> DataFrame:
    """Cast postcodes to strings, backfill missing values and add an ``origin`` column.

    A missing postcode is taken from the latest message with a string postcode for the same email
    and address. Matching on the address avoids backfilling a postcode from a previous address.
    """
    join_keys = ["email", "city", "street"]
    street = collapse_spaces("location")
    topic_postcodes = (
        parse_payloads(messages, ["email", "city", "location", "postcode"])
        .select("record.*", *MESSAGE_ORDER)
        .filter(is_string(F.col("postcode")))
        .withColumns(
            {"street": street, "sent_postcode": F.col("postcode").cast("string")}
        )
        .filter(is_non_empty("sent_postcode"))
        .select(*join_keys, *MESSAGE_ORDER, "sent_postcode")
    )
    origin = (
        F.when(F.isnotnull("postcode"), "stored")
        .when(F.isnotnull("sent_postcode"), "topic")
        .otherwise("unknown")
    )
    postcode = F.coalesce(F.col("postcode").cast("string"), "sent_postcode")
    return (
        served.withColumn("street", street)
        .join(
            latest_per_key(topic_postcodes, join_keys, MESSAGE_ORDER), join_keys, "left"
        )
        .withColumns({"origin": origin, "postcode": postcode})
        .select(*served.columns, "origin")
    )


def repair_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving table with normalised spacing; return names, addresses and components."""
    repaired = with_normalised_spacing(Dataset(spark, data_dir).served())
    stored = save_table(repaired, job_folder(spark, "repair_spacing"))
    return stored.select("email", "full_name", "location", "changed", *COMPONENT_FIELDS)


def backfill_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving table with string postcodes backfilled from the topic, and return them."""
    dataset = Dataset(spark, data_dir)
    backfilled = with_text_postcodes(dataset.served(), dataset.topic().read())
    stored = save_table(backfilled, job_folder(spark, "backfill_postcodes"))
    return stored.select("email", "postcode", "origin")
