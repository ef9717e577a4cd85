"""Range join between messages and offset ranges, implemented with equi-joins only.

Joining on the partition and filtering on the bounds would compare each message with every range in
its partition. Instead, offsets are bucketed hierarchically: 64 offsets form a block, 64 blocks a
larger one, and so on. Each range is decomposed into at most two subranges per level, identical
subranges are aggregated, and a message is joined only to the distinct subranges of its enclosing
blocks. Very wide or heavily overlapping ranges therefore cost no more than others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.workspace import stage

BLOCK_BITS = 6
LAST_IN_BLOCK = (1 << BLOCK_BITS) - 1
# Bit shift for each level of the hierarchy. One unit at a level spans 2^shift offsets.
SHIFTS = tuple(range(0, 64, BLOCK_BITS))


def committed_offsets(offset_log: DataFrame) -> DataFrame:
    """Return each partition's committed offset in the latest checkpoint as ``start_offset``."""
    latest_checkpoint = offset_log.agg(F.max("checkpoint_id")).scalar()
    committed = offset_log.filter(
        (F.col("checkpoint_id") == latest_checkpoint) & F.isnotnull("committed_at")
    )
    return committed.groupBy("msg_partition").agg(
        F.max("until_offset").alias("start_offset")
    )


def with_coverage(messages: DataFrame, ranges: DataFrame, earliest: str) -> DataFrame:
    """Add each message's ``covering_ranges`` count and the minimum ``earliest`` of those ranges.

    A range has ``msg_partition``, ``from_offset`` (inclusive) and ``until_offset`` (exclusive).
    Ranges may overlap, repeat, be empty or extend far beyond the messages. ``messages`` must be
    unique by partition and offset.
    """
    subranges = stage(_decompose_ranges(ranges, earliest))
    messages_with_block = messages.withColumn(
        "block", F.shiftright("msg_offset", BLOCK_BITS)
    )
    blocks = messages_with_block.select("msg_partition", "block").distinct()
    leaf_subranges = subranges.filter("shift = 0").drop("shift")
    coverage = leaf_subranges.unionByName(
        _aggregate_block_coverage(blocks, subranges, earliest)
    )
    join_condition = F.expr(
        """message.msg_partition = piece.msg_partition AND message.block = piece.block
           AND msg_offset BETWEEN piece.low AND piece.high"""
    )
    return (
        messages_with_block.alias("message")
        .join(coverage.alias("piece"), join_condition, "left")
        .groupBy(*(f"message.{name}" for name in messages_with_block.columns))
        .agg(
            F.zeroifnull(F.sum("ranges")).alias("covering_ranges"),
            F.min(earliest).alias(earliest),
        )
        .drop("block")
    )


def _decompose_ranges(ranges: DataFrame, earliest: str) -> DataFrame:
    """Split ranges into subranges of units ``low`` to ``high`` in one ``block`` at one ``shift``.

    Of the whole units a range covers at a level, only those in partial blocks at either end become
    subranges. The rest fill complete blocks, which are the units of the next level.
    """
    partial_blocks_sql = f"""inline(array(
        IF((first_unit & {LAST_IN_BLOCK}) = 0, NULL,
           struct(first_unit AS low, least(end_unit - 1, first_unit | {LAST_IN_BLOCK}) AS high)),
        struct(end_unit & ~{LAST_IN_BLOCK} AS low, end_unit - 1 AS high)))"""
    return (
        ranges.withColumn("shift", F.explode(F.lit(list(SHIFTS))))
        .withColumn(
            "is_inside_unit", F.expr("pmod(from_offset, shiftleft(1L, shift)) > 0")
        )
        .withColumn(
            "first_unit", F.expr("shiftright(from_offset, shift) + int(is_inside_unit)")
        )
        .withColumn("end_unit", F.expr("shiftright(until_offset, shift)"))
        .filter("first_unit < end_unit")
        .selectExpr("*", partial_blocks_sql)
        .filter("first_unit <= low AND low <= high")
        .withColumn("block", F.shiftright("low", BLOCK_BITS))
        .groupBy("msg_partition", "shift", "block", "low", "high")
        .agg(F.count("*").alias("ranges"), F.min(earliest).alias(earliest))
    )


def _aggregate_block_coverage(
    blocks: DataFrame, subranges: DataFrame, earliest: str
) -> DataFrame:
    """Aggregate all higher-level subranges into one subrange per leaf block in ``blocks``."""
    higher_levels = subranges.filter("shift > 0")
    shifts = [
        row["shift"] for row in higher_levels.select("shift").distinct().collect()
    ]
    probes = (
        blocks.select("msg_partition", F.shiftleft("block", BLOCK_BITS).alias("start"))
        .withColumn("shift", F.explode(F.lit(shifts).cast("array<int>")))
        .withColumn("unit", F.expr("shiftright(start, shift)"))
        .withColumn("block", F.shiftright("unit", BLOCK_BITS))
    )
    return (
        probes.join(higher_levels, ["msg_partition", "shift", "block"])
        .filter("unit BETWEEN low AND high")
        .groupBy("msg_partition", F.col("start").alias("low"))
        .agg(F.sum("ranges").alias("ranges"), F.min(earliest).alias(earliest))
        .withColumn("high", F.col("low") + LAST_IN_BLOCK)
        .withColumn("block", F.shiftright("low", BLOCK_BITS))
    )
