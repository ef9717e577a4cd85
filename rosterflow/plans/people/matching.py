"""Unsupervised probabilistic record linkage for archived records.

Each candidate pair is reduced to its agreement levels for name, email, address and gender. A
mixture model is fitted to these patterns by expectation maximisation (Fellegi and Sunter 1969;
Winkler 1988). A two-class model would merge family members, so there is also a class for each way
different people can share a value. Matches are then clustered into persons by connected components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import normalise
from rosterflow.operators.components import connected_components
from rosterflow.operators.edit_join import find_similar_pairs, drop_singleton_groups
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import ParquetTable
from rosterflow.workspace import job_folder, create_small_table, stage, staging_area

MAX_EDIT_DISTANCE = 2
# An email shared by many names is weaker evidence of a match. Its weight halves at this many names
# and again with every doubling, so placeholder emails carry almost no weight.
SHARED_EMAIL_NAME_THRESHOLD = 8
# Blocks up to this size have all pairs scored. Larger blocks are sub-blocked on the other fields.
LARGE_BLOCK_THRESHOLD = 24
# Each member of a large block is exploded into up to 18 sub-blocks, so limit the members per task.
MEMBERS_PER_TASK = 50_000
FIELDS = ("name", "email", "location", "city", "country", "gender")
BLOCKING_FIELDS = ("name", "email", "address")
# Per field, the SQL key expressions for exact agreement and then approximate agreement.
AGREEMENT_KEYS = {
    "name": ("name", "substring_index(name, ' ', -1)"),
    "email": ("email", "regexp_extract(email, '^[^@0-9]*', 0)"),
    "address": ("concat(location, '|', city)", "city"),
    "gender": ("gender",),
}

AGREEMENT_LEVELS = {
    "name": ("same", "misspelt", "same_family", "different"),
    "email": ("same", "same_stem", "different"),
    "address": ("same", "misspelt", "same_city", "different"),
    "gender": ("same", "different"),
}
SAME_PERSON = "same_person"
# Initial probability of each level above, per relation. These anchor the meaning of each class.
INITIAL_PROBABILITIES = {
    SAME_PERSON: {
        "name": (0.85, 0.12, 0.01, 0.02),
        "email": (0.8, 0.1, 0.1),
        "address": (0.75, 0.05, 0.05, 0.15),
        "gender": (0.98, 0.02),
    },
    "housemates": {
        "name": (0.002, 0.008, 0.6, 0.39),
        "email": (0.02, 0.01, 0.97),
        "address": (0.97, 0.01, 0.01, 0.01),
        "gender": (0.5, 0.5),
    },
    "namesakes": {
        "name": (0.97, 0.01, 0.01, 0.01),
        "email": (0.001, 0.3, 0.699),
        "address": (0.001, 0.001, 0.048, 0.95),
        "gender": (0.9, 0.1),
    },
    "shared_email": {
        "name": (0.002, 0.008, 0.3, 0.69),
        "email": (0.98, 0.01, 0.01),
        "address": (0.2, 0.01, 0.09, 0.7),
        "gender": (0.5, 0.5),
    },
    "strangers": {
        "name": (0.001, 0.1, 0.3, 0.599),
        "email": (0.33, 0.01, 0.66),
        "address": (0.001, 0.001, 0.298, 0.7),
        "gender": (0.7, 0.3),
    },
}
# The initial probabilities act as a prior with the weight of this many observed pairs.
PRIOR_PAIR_COUNT = 20
MAX_ITERATIONS = 500
MODEL_SCHEMA = (
    "relation string, share double, field string, agreement string, chance double"
)


@dataclass(frozen=True)
class MatchModel:
    """Mixture weights (``shares``) and per-field probabilities (``chances[relation, level]``)."""

    shares: np.ndarray
    chances: dict[str, np.ndarray]

    def probability(self) -> Column:
        """Return the match probability of a :func:`compare_pairs` row, ignoring null fields."""

        def likelihood(relation: int) -> str:
            factors = [f"{self.shares[relation]:e}"]
            for field, levels in AGREEMENT_LEVELS.items():
                cases = zip(levels, self.chances[field][relation], strict=True)
                when_clauses = " ".join(
                    f"WHEN '{level}' THEN {prob:e}" for level, prob in cases
                )
                weight = "email_weight" if field == "email" else 1
                factors.append(
                    f"pow(CASE {field}_agreement {when_clauses} ELSE 1 END, {weight})"
                )
            return " * ".join(factors)

        likelihoods = dict(
            zip(
                INITIAL_PROBABILITIES,
                map(likelihood, range(len(INITIAL_PROBABILITIES))),
                strict=True,
            )
        )
        return F.expr(
            f"{likelihoods[SAME_PERSON]} / ({' + '.join(likelihoods.values())})"
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame with ``MODEL_SCHEMA``."""
        rows = [
            (relation, float(self.shares[index]), field, level, float(prob))
            for index, relation in enumerate(INITIAL_PROBABILITIES)
            for field, levels in AGREEMENT_LEVELS.items()
            for level, prob in zip(levels, self.chances[field][index], strict=True)
        ]
        return create_small_table(spark, rows, MODEL_SCHEMA)


def normalise_records(archive: DataFrame) -> DataFrame:
    """Return one normalised row per record, with a ``profile`` hash shared by identical records.

    A record with no name, email or street cannot be identified, so it gets its own profile.
    """

    def null_if_empty(text: Column) -> Column:
        return F.nullif(text, F.lit(""))

    records = archive.select(
        "record_id",
        null_if_empty(
            F.regexp_replace(normalise("full_name"), r"\A[^ ]*\. ", "")
        ).alias("name"),
        *(null_if_empty(normalise(field)).alias(field) for field in FIELDS[1:]),
    )
    fallback_id = F.when(
        F.isnull(F.coalesce("name", "email", "location")), F.col("record_id")
    )
    return records.withColumn(
        "profile", F.md5(F.to_json(F.struct(*FIELDS, fallback_id)))
    ).distinct()


def deduplicate_profiles(records: DataFrame, stage_step: Callable) -> DataFrame:
    """Return each profile's lowest ``record_id``, ``records`` count and ``email_weight``."""
    profiles = stage_step(
        records.groupBy("profile", *FIELDS).agg(
            F.min("record_id").alias("record_id"), F.count("*").alias("records")
        )
    )
    name_counts = stage_step(
        profiles.groupBy("email").agg(F.count_distinct("name").alias("names"))
    )
    decay_steps = F.greatest(
        F.floor(F.log2(F.col("names") / SHARED_EMAIL_NAME_THRESHOLD)) + 1, F.lit(0)
    )
    with_counts = profiles.join(name_counts, "email", "left")
    return stage_step(
        with_counts.withColumn("email_weight", F.pow(0.5, decay_steps)).drop("names")
    )


def generate_candidate_pairs(profiles: DataFrame, stage_step: Callable) -> DataFrame:
    """Block profiles on name, email and address, and return pairs as structs ``a`` and ``b``.

    Small blocks yield all pairs. Large blocks are sub-blocked on every combination of the other
    fields' agreement keys, and each member is paired with the first member of its sub-block. Exact
    keys miss typos, so similar names and streets are also paired across sub-blocks. A profile with
    multiple records is paired with itself.
    """
    block_structs = ", ".join(
        f"struct('{kind}' AS kind, nvl2({keys[0]}, xxhash64('{kind}', {keys[0]}), NULL) AS block)"
        for kind, keys in AGREEMENT_KEYS.items()
        if kind in BLOCKING_FIELDS
    )
    profile_struct = F.struct("record_id", "email_weight", *FIELDS)
    members = profiles.selectExpr("*", f"inline(array({block_structs}))").filter(
        F.isnotnull("block")
    )
    block_sizes = stage_step(members.groupBy("block").count().filter("count > 1"))
    members = stage_step(members.join(block_sizes, "block"))

    small_blocks = members.filter(F.col("count") <= LARGE_BLOCK_THRESHOLD).select(
        "block", profile_struct
    )
    small_block_pairs = small_blocks.toDF("block", "a").join(
        small_blocks.toDF("block", "b"), "block"
    )
    large_blocks = members.filter(F.col("count") > LARGE_BLOCK_THRESHOLD).orderBy(
        profile_struct
    )
    # Each member appears in many sub-blocks, so use a compact surrogate key ordered by record_id.
    large_blocks = stage_step(
        large_blocks.withColumn("member", F.monotonically_increasing_id())
    )
    member_fields = large_blocks.select("member", profile_struct)
    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    large_blocks = large_blocks.repartition(
        max(parallelism, large_blocks.count() // MEMBERS_PER_TASK + 1), "member"
    )
    fuzzy_pairs = _pair_similar_names(large_blocks, stage_step).union(
        _pair_similar_streets(large_blocks, stage_step)
    )
    return (
        small_block_pairs.select("a", "b")
        .union(
            _join_pair_fields(
                _pair_with_sub_block_firsts(large_blocks, stage_step), member_fields
            )
        )
        .filter("a.record_id < b.record_id")
        .union(_join_pair_fields(fuzzy_pairs, member_fields))
        .union(profiles.filter("records > 1").select(profile_struct, profile_struct))
    )


def _join_pair_fields(pairs: DataFrame, member_fields: DataFrame) -> DataFrame:
    """Look up the fields of each distinct pair of members, as structs ``a`` and ``b``."""
    return (
        pairs.toDF("member_a", "member_b")
        .distinct()
        .join(member_fields.toDF("member_a", "a"), "member_a")
        .join(member_fields.toDF("member_b", "b"), "member_b")
        .select("a", "b")
    )


def _pair_with_sub_block_firsts(
    large_blocks: DataFrame, stage_step: Callable
) -> DataFrame:
    def build_sub_block_keys(kind: str) -> str:
        key_options = (
            (*keys, "''") for field, keys in AGREEMENT_KEYS.items() if field != kind
        )
        key_sets = enumerate(map(", ".join, product(*key_options)))
        return f"array({', '.join(f'xxhash64(block, {n}, {keys})' for n, keys in key_sets)})"

    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {build_sub_block_keys(kind)}" for kind in BLOCKING_FIELDS
    )
    sub_blocks = large_blocks.selectExpr(
        f"explode(CASE kind {when_clauses} END) AS part", "member AS b"
    )
    member_bounds = sub_blocks.groupBy("part").agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    first_members = stage_step(member_bounds.filter("a < last").drop("last"))
    return sub_blocks.join(first_members, "part").filter("a < b").select("a", "b")


def _pair_similar_names(large_blocks: DataFrame, stage_step: Callable) -> DataFrame:
    """Pair similar names within large email or address blocks, and in sub-blocks sharing both."""
    composite_key = F.xxhash64("block", "email", "location", "city")
    distinct_names = stage_step(
        large_blocks.filter("kind != 'name' AND name IS NOT NULL")
        .select(
            F.explode(F.array("block", composite_key)).alias("part"), "name", "member"
        )
        .groupBy("part", "name")
        .agg(F.min("member").alias("first"))
    )
    return (
        find_similar_pairs(
            drop_singleton_groups(distinct_names, ["part"]),
            ["part"],
            "name",
            MAX_EDIT_DISTANCE,
        )
        .join(distinct_names.toDF("part", "text_a", "a"), ["part", "text_a"])
        .join(distinct_names.toDF("part", "text_b", "b"), ["part", "text_b"])
        .select("a", "b")
    )


def _pair_similar_streets(large_blocks: DataFrame, stage_step: Callable) -> DataFrame:
    """Pair similar streets in the same city, within each sub-block of a large name or email block.

    Profiles with the same ``holder`` (a name plus an email used by few names) are skipped, as they
    already share a sub-block regardless of street.
    """

    def build_sub_block_keys(other_field: str) -> str:
        combinations = product((*AGREEMENT_KEYS[other_field], "''"), ("gender", "''"))
        key_sets = enumerate(map(", ".join, combinations))
        return f"array({', '.join(f'xxhash64(block, city, {n}, {keys})' for n, keys in key_sets)})"

    streets = stage_step(
        large_blocks.filter("kind != 'address' AND location IS NOT NULL")
        .selectExpr(
            f"explode(IF(kind = 'name', {build_sub_block_keys('email')}, {build_sub_block_keys('name')})) AS part",
            "coalesce(IF(email_weight = 1, concat(name, '|', email), NULL), profile) AS holder",
            *("location", "country", "member"),
        )
        .groupBy("part", "location", "country")
        .agg(F.min(F.struct("member", "holder")).alias("first"))
        .drop("country")
    )
    holder_flags = streets.groupBy("part").agg(
        F.expr("min(first.holder) < max(first.holder) AS mixed")
    )
    candidate_streets = streets.join(
        stage_step(holder_flags.filter("mixed")), "part", "left_semi"
    )
    distinct_streets = stage_step(
        candidate_streets.select("part", "location").distinct()
    )
    return (
        find_similar_pairs(distinct_streets, ["part"], "location", MAX_EDIT_DISTANCE)
        .join(streets.toDF("part", "text_a", "a"), ["part", "text_a"])
        .join(streets.toDF("part", "text_b", "b"), ["part", "text_b"])
        .filter("a.holder != b.holder")
        .selectExpr("a.member AS a", "b.member AS b")
    )


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per record pair with each field's agreement level, or null if unknown."""

    def extract_email_stem(side: str) -> str:
        return f"nullif(regexp_extract({side}.email, '^[^@0-9]*', 0), '')"

    return pairs.selectExpr(
        "least(a.record_id, b.record_id) AS record_a",
        "greatest(a.record_id, b.record_id) AS record_b",
        "least(a.email_weight, b.email_weight) AS email_weight",
        f"""CASE WHEN a.name = b.name THEN 'same'
                 WHEN levenshtein(a.name, b.name, {MAX_EDIT_DISTANCE}) >= 0 THEN 'misspelt'
                 WHEN substring_index(a.name, ' ', -1) = substring_index(b.name, ' ', -1)
                      THEN 'same_family'
                 WHEN a.name != b.name THEN 'different' END AS name_agreement""",
        f"""CASE WHEN a.email = b.email THEN 'same'
                 WHEN {extract_email_stem("a")} = {extract_email_stem("b")} THEN 'same_stem'
                 WHEN a.email != b.email THEN 'different' END AS email_agreement""",
        f"""CASE WHEN a.city != b.city OR a.country != b.country THEN 'different'
                 WHEN a.location = b.location THEN 'same'
                 WHEN levenshtein(a.location, b.location, {MAX_EDIT_DISTANCE}) >= 0 THEN 'misspelt'
                 WHEN a.location != b.location THEN IF(a.city = b.city, 'same_city', 'different')
            END AS address_agreement""",
        """CASE WHEN a.gender = b.gender THEN 'same'
                WHEN a.gender != b.gender THEN 'different' END AS gender_agreement""",
    ).distinct()


def fit_model(comparisons: DataFrame) -> MatchModel:
    """Fit the mixture model to pattern counts from Spark (at most 300 patterns per email weight)."""
    agreement_cols = (f"{field}_agreement" for field in AGREEMENT_LEVELS)
    patterns = sorted(
        comparisons.groupBy(*agreement_cols, "email_weight").count().collect(), key=str
    )
    pair_counts = np.array([pattern["count"] for pattern in patterns], dtype=float)
    indicators = {
        field: np.array(
            [
                [pattern[f"{field}_agreement"] == level for level in levels]
                for pattern in patterns
            ],
            dtype=float,
        ).reshape(len(patterns), len(levels))
        for field, levels in AGREEMENT_LEVELS.items()
    }
    indicators["email"] *= np.array([pattern["email_weight"] for pattern in patterns])[
        :, None
    ]
    priors = {
        field: np.array([probs[field] for probs in INITIAL_PROBABILITIES.values()])
        for field in AGREEMENT_LEVELS
    }

    model = MatchModel(
        np.full(len(INITIAL_PROBABILITIES), 1 / len(INITIAL_PROBABILITIES)), priors
    )
    for _ in range(MAX_ITERATIONS):
        log_likelihood = sum(
            indicators[field] @ np.log(model.chances[field]).T
            for field in AGREEMENT_LEVELS
        )
        weighted_likelihood = model.shares * np.exp(log_likelihood)
        expected_counts = pair_counts[:, None] * _normalise_weights(weighted_likelihood)
        previous, model = model, MatchModel(
            _normalise_weights(expected_counts.sum(axis=0) + 1),
            {
                field: _normalise_weights(
                    expected_counts.T @ indicators[field]
                    + PRIOR_PAIR_COUNT * priors[field]
                )
                for field in AGREEMENT_LEVELS
            },
        )
        if np.allclose(previous.shares, model.shares, rtol=0, atol=1e-9):
            break
    return model


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def match_records(
    archive: DataFrame, threshold: float = 0.5
) -> tuple[DataFrame, MatchModel]:
    """Cluster records into persons; return one row per record and the fitted model.

    ``person_id`` is the lowest ``record_id`` in the component linked by pairs above ``threshold``.
    ``match_probability`` is the record's highest pair score, or 0 if it has no candidate pairs.
    """
    with staging_area(archive.sparkSession) as stage_step:
        records = stage_step(normalise_records(archive))
        profiles = deduplicate_profiles(records, stage_step)
        comparisons = stage_step(
            compare_pairs(generate_candidate_pairs(profiles, stage_step))
        )
        model = fit_model(comparisons)
        probability = model.probability()
        scored = comparisons.select("record_a", "record_b", probability).toDF(
            "a", "b", "chance"
        )

        best_scores = scored.select(
            F.explode(F.array("a", "b")).alias("record_id"), "chance"
        )
        best_scores = best_scores.groupBy("record_id").agg(
            F.max("chance").alias("chance")
        )
        components = connected_components(scored.filter(F.col("chance") > threshold))
        min_ids = stage_step(
            components.groupBy("component").agg(F.min("node").alias("first"))
        )
        persons = components.join(min_ids, "component").selectExpr(
            "node AS record_id", "first"
        )
        person_id = F.when(
            F.col("chance") > threshold, F.coalesce("first", "record_id")
        )
        profile_matches = profiles.join(best_scores, "record_id").join(
            persons, "record_id", "left"
        )
        profile_matches = stage_step(
            profile_matches.select("profile", "chance", person_id.alias("person"))
        )
        matches = records.join(profile_matches, "profile", "left").select(
            "record_id",
            F.coalesce("person", "record_id").alias("person_id"),
            F.zeroifnull("chance").alias("match_probability"),
        )
        return stage(matches), model


def learn_person_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived record to a person, with the probability of its best match."""
    matches, model = match_records(Dataset(spark, data_dir).archive())
    ParquetTable(spark, job_folder(spark, "learn_person_matches")).replace(
        model.as_table(spark)
    )
    return matches
