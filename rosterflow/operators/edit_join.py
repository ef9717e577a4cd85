"""Edit-distance similarity self-join that uses blocking to avoid comparing all pairs.

If two strings are at most k edits apart and the shorter is split into k + 1 segments, at least one
segment appears unchanged in the longer, near the same position (Li, Deng, Wang and Feng,
"Pass-Join", 2011). Strings are therefore compared only within blocks that share a segment. With
that segment removed, the remainders are still at most k edits apart, so an oversized block, such as
one caused by a common title, is split recursively. No matching pair is missed at any depth.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.settings import COMPARISONS_SETTING
from rosterflow.workspace import stage, staging_area

DEFAULT_COMPARISONS = 32


def drop_singleton_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop groups with only one row, since they cannot form a pair."""
    multi_row_groups = stage(
        df.groupBy(*group_cols).count().filter("count > 1").drop("count")
    )
    return df.join(multi_row_groups, list(group_cols), "left_semi")


def find_similar_pairs(
    df: DataFrame, group_cols: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Find pairs of distinct strings within each group that are at most ``max_edits`` apart.

    ``df`` should be deduplicated and cheap to read. Returns the group columns, ``text_a``,
    ``text_b`` and their Levenshtein ``distance`` in code points, once per pair, with
    ``text_a < text_b``.
    """
    spark = df.sparkSession
    max_comparisons = int(spark.conf.get(COMPARISONS_SETTING, str(DEFAULT_COMPARISONS)))
    with staging_area(spark) as stage_step:
        entries = _block_by_length(df, group_cols, text_col, max_edits)
        final_entries = []
        while not (
            oversized := stage_step(
                _find_oversized_blocks(entries, max_comparisons, max_edits)
            )
        ).isEmpty():
            final_entries.append(entries.join(oversized, "block", "left_anti"))
            entries = stage_step(
                _split_blocks_by_segment(
                    entries.join(oversized, "block", "left_semi"), max_edits
                )
            )
        return stage(
            _compare_within_blocks(
                reduce(DataFrame.unionByName, final_entries, entries), max_edits
            )
        )


def _block_by_length(
    df: DataFrame, group_cols: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Assign each string to blocks keyed by its group and each possible shorter length in a pair.

    An entry with a null ``surplus`` represents the shorter string of a pair; otherwise it represents
    the string that is ``surplus`` code points longer. ``rest`` is the part not yet matched.
    """
    length_diff = F.explode(F.array(F.lit(None), *map(F.lit, range(max_edits + 1))))
    shorter_length = F.length(text_col) - F.zeroifnull("surplus")
    return df.withColumn("surplus", length_diff).select(
        F.xxhash64(*group_cols, shorter_length).alias("block"),
        F.struct(*group_cols).alias("grouped_by"),
        F.col(text_col).alias("text"),
        "surplus",
        F.col(text_col).alias("rest"),
    )


def _find_oversized_blocks(
    entries: DataFrame, max_comparisons: int, max_edits: int
) -> DataFrame:
    """Return the blocks that exceed ``max_comparisons`` per entry and can still be split."""
    block_sizes = entries.groupBy("block").agg(
        F.count_if(F.isnull("surplus")).cast("double").alias("shorter"),
        F.count("surplus").alias("longer"),
        F.max(F.length("rest") - F.zeroifnull("surplus")).alias("rest_length"),
    )
    is_oversized = f"shorter * longer > {max_comparisons} * (shorter + longer) AND rest_length > {max_edits}"
    return block_sizes.filter(is_oversized).select("block")


def _split_blocks_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-block per segment it could share with a matching string.

    Some unchanged segment i has at most i edits before it and at most k - i after it, which bounds
    how far it can shift in the longer string.
    """
    num_segments = max_edits + 1

    def build_probes_sql(length_diff: int | None) -> str:
        return "array({})".format(
            ", ".join(
                f"named_struct('segment', {segment}, 'shift', {shift})"
                for segment in range(num_segments)
                for shift in range(-segment, segment + 1)
                if (
                    shift == 0
                    if length_diff is None
                    else abs(length_diff - shift) <= max_edits - segment
                )
            )
        )

    when_clauses = " ".join(
        f"WHEN {diff} THEN {build_probes_sql(diff)}" for diff in range(num_segments)
    )
    return (
        entries.selectExpr(
            "*",
            "length(rest) - zeroifnull(surplus) AS shorter_length",
            f"inline(CASE surplus {when_clauses} ELSE {build_probes_sql(None)} END)",
        )
        .selectExpr(
            "*",
            f"int(segment * shorter_length div {num_segments}) + shift AS cut_from",
            f"int((segment + 1) * shorter_length div {num_segments}) + shift AS cut_until",
        )
        .filter("cut_from >= 0 AND cut_until <= length(rest)")
        .selectExpr(
            "xxhash64(block, segment, substr(rest, cut_from + 1, cut_until - cut_from)) AS block",
            "grouped_by",
            "text",
            "surplus",
            "concat(substr(rest, 1, cut_from), substr(rest, cut_until + 1)) AS rest",
        )
    )


def _compare_within_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    """Join the shorter and longer entries of each block and keep pairs within ``max_edits``."""

    def select_side(condition: str, alias: str) -> DataFrame:
        return entries.filter(condition).select(
            "block", "grouped_by", F.col("text").alias(alias)
        )

    candidates = select_side("surplus IS NULL", "shorter").join(
        select_side("surplus IS NOT NULL", "longer"), ["block", "grouped_by"]
    )
    return (
        candidates.filter("shorter < longer OR length(shorter) < length(longer)")
        .select(
            "grouped_by.*",
            F.least("shorter", "longer").alias("text_a"),
            F.greatest("shorter", "longer").alias("text_b"),
            F.levenshtein("shorter", "longer", max_edits).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )
