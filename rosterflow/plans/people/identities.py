"""Cluster emails by person, linking transitively across address and email changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.records import all_of, fingerprint
from rosterflow.functions.text import is_non_empty, normalise
from rosterflow.operators.columns import with_column_once
from rosterflow.operators.components import connected_components
from rosterflow.sources.dataset import Dataset
from rosterflow.workspace import stage

ADDRESS_FIELDS = ("location", "city", "country")
IDENTITY_FIELDS = ("full_name", *ADDRESS_FIELDS)


def normalise_identities(records: DataFrame) -> DataFrame:
    """Return the stored email, the normalised name and address, and an ``is_complete`` flag."""
    is_complete = all_of(F.trim(field) != "" for field in IDENTITY_FIELDS).alias(
        "is_complete"
    )
    normalised = (normalise(field).alias(field) for field in IDENTITY_FIELDS)
    return records.select("email", is_complete, *normalised)


def cluster_emails(archive: DataFrame) -> DataFrame:
    """Label each stored email with the minimum email in its cluster, and the cluster's size.

    Emails are linked if they are equal once normalised, or were used with the same name at the
    same address. Each gets an edge to one representative of its group rather than to every member,
    and the many unlinked emails are excluded from the graph.
    """
    identity = F.when(F.col("is_complete"), fingerprint(IDENTITY_FIELDS)).alias(
        "identity"
    )
    people = normalise_identities(archive.filter(is_non_empty("email"))).select(
        "email", identity
    )
    email_identities = stage(people.select("email", "identity.*").distinct())
    emails = email_identities.select("email").distinct()
    representatives = stage(
        email_identities.filter(F.isnotnull("high"))
        .groupBy("high", "low")
        .agg(F.min("email").alias("least"), F.count("*").alias("emails"))
        .filter("emails > 1")
    )
    identity_edges = email_identities.join(representatives, ["high", "low"]).select(
        "email", "least"
    )
    email_edges = with_column_once(
        email_identities.select("email"), "spelling", normalise("email")
    )
    components = connected_components(identity_edges.union(email_edges).toDF("a", "b"))

    linked = components.withColumnRenamed("node", "email")
    # A normalised email that appears in no record is still a node, but not a cluster member.
    clusters = stage(
        emails.join(linked, "email")
        .groupBy("component")
        .agg(F.min("email").alias("least"), F.count("*").alias("size"))
    )
    return emails.join(linked.join(clusters, "component"), "email", "left").select(
        "email",
        F.coalesce("least", "email").alias("cluster_email"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's emails by person, across address and email changes."""
    return cluster_emails(Dataset(spark, data_dir).archive())
