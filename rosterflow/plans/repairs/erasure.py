"""Erase personal records from every table in the feed and report deletion counts per email.

Rows are scanned as raw bytes rather than parsed as JSON, because a truncated or double-encoded
payload can still expose an email address.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.settings import session_settings
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.folders import Folder, write_files
from rosterflow.sources.tables import save_table
from rosterflow.workspace import stage, work_folder

# Matches a maximal sequence of email address characters containing at least one "@".
EMAIL_PATTERN = r"(?<![\w.+@-])[\w.+-]*+@[\w.+@-]*+"
# Raising the hash join threshold to the advisory partition size lets AQE use a shuffled hash join
# instead of sorting the store. AQE only does so if every build-side partition fits the threshold.
HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


class Store(NamedTuple):
    """A table, the column to scan for email addresses, and the key shared by duplicate rows."""

    rows: DataFrame
    column: str
    key: Sequence[str]


def feed_stores(dataset: Dataset) -> dict[str, Store]:
    """Return the stores that hold profile data, keyed by their name in the erasure report."""
    return {
        "served_rows": Store(dataset.served(), "email", ["email"]),
        "archive_records": Store(dataset.archive(), "email", ["record_id"]),
        "messages": Store(
            dataset.topic(name=None).read(), "msg_value", ["topic", *POSITION_COLUMNS]
        ),
        "responses": Store(dataset.responses(), "body", ["request_id"]),
    }


def erase(emails: DataFrame, stores: Mapping[str, Store], folder: str) -> DataFrame:
    """Write each store to ``<folder>/<name>``, excluding rows that mention any of ``emails``.

    ``emails`` is a DataFrame of any size with an ``email`` column; matching ignores ASCII case and
    surrounding spaces. The output is rescanned, and any remaining mention raises ``RuntimeError``.
    Returns one row per address with its deletion count for each store. Inputs are not modified.
    """
    spark = emails.sparkSession
    store_names = list(stores)
    target_emails = stage(emails.select(_extract_email_addresses("email")).distinct())
    with session_settings(
        spark, {HASH_JOIN_SETTING: spark.conf.get(TASK_SIZE_SETTING)}
    ):
        mentions, mentions_by_store = _stage_mentions(stores.values(), target_emails)
        written_stores = []
        for (name, store), keys in zip(stores.items(), mentions_by_store, strict=True):
            retained = store.rows.join(keys, list(store.key), "left_anti").select(
                *store.rows.columns
            )
            written_stores.append(
                store._replace(rows=save_table(retained, f"{folder}/{name}"))
            )
        (failed_index,) = (
            _find_mentions(written_stores, target_emails).agg(F.min("store")).first()
        )
    if failed_index is not None:
        path = f"{folder}/{store_names[failed_index]}"
        raise RuntimeError(f"{path} still mentions an address that was to be erased")
    # Deduplicate only here: doing it right after the join stops Spark from splitting skewed keys.
    removed = mentions.distinct().unionByName(target_emails, allowMissingColumns=True)
    counts = (
        F.count_if(F.col("store") == i).alias(name)
        for i, name in enumerate(store_names)
    )
    return removed.groupBy(F.col("address").alias("email")).agg(*counts)


def _stage_mentions(
    stores: Collection[Store], target_emails: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Materialise :func:`_find_mentions` and return the mentions both combined and per store.

    The per-store DataFrames use the store's original key names. The output is partitioned by store
    so that Spark picks each join strategy from the size of that store's mentions alone.
    """
    spark = target_emails.sparkSession
    mentions = _find_mentions(stores, target_emails)
    path = work_folder(spark, "mentions")
    write_files(mentions, path, partitioned_by=["store"])
    by_store = []
    for store_index, store in enumerate(stores):
        partition_folder = Folder(spark, f"{path}/store={store_index}")
        paths = [partition_folder.path] if partition_folder.exists() else []
        schema = mentions.select(*_key_columns(store_index, store), "address").schema
        by_store.append(
            spark.read.schema(schema).parquet(*paths).toDF(*store.key, "address")
        )
    return spark.read.schema(mentions.schema).parquet(path), by_store


def _find_mentions(stores: Collection[Store], target_emails: DataFrame) -> DataFrame:
    """Return each occurrence of a target ``address``, with its ``store`` index and row key.

    All stores are searched in one query so they share one scan and shuffle of ``target_emails``.
    """
    addresses_by_store = (
        store.rows.select(*store.key, _extract_email_addresses(store.column))
        .toDF(*_key_columns(store_index, store), "address")
        .withColumn("store", F.lit(store_index))
        for store_index, store in enumerate(stores)
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, addresses_by_store).join(target_emails, "address", "left_semi")


def _key_columns(store_index: int, store: Store) -> list[str]:
    """Return store-specific key aliases, since stores may reuse a name with different types."""
    return [f"key_{store_index}_{key_index}" for key_index in range(len(store.key))]


def _extract_email_addresses(column: str) -> Column:
    """Explode a string or binary column into one row per lowercased email address."""
    raw_text = F.decode(F.col(column).cast("binary"), "ISO-8859-1")
    # The regex is expensive and no address spans a quote, so only scan segments containing "@".
    segments = F.filter(F.split(raw_text, '"'), lambda segment: segment.contains("@"))
    matches = F.regexp_extract_all(F.array_join(segments, " "), F.lit(EMAIL_PATTERN), 0)
    return F.explode(F.transform(matches, F.lower)).alias("address")
