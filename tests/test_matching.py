"""Tests for record matching, evaluated against a synthetic population with ground truth."""

import math
import random
from collections import Counter

from rosterflow.plans.people import matching
from rosterflow.plans.people.matching import (
    generate_candidate_pairs,
    normalise_records,
    compare_pairs,
    deduplicate_profiles,
    learn_person_matches,
)
from rosterflow.workspace import stage
from tests.feeds import START, record


def generate_population(rng):
    """Yield each person's records for synthetic families with moves, email changes and typos."""

    def word():
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(3)
        )

    def address():
        return {
            "location": f"{rng.randrange(99)}, {word()}",
            "city": str(rng.randrange(20)),
        }

    for _ in range(250):
        family_name, family_address = word(), address()
        for _ in range(rng.choice([1, 1, 2, 3])):
            name = f"{word()} {family_name}"
            gender = rng.choice(["female", "male"])
            state = record(
                email=f"{word()}1@mail.example", gender=gender, **family_address
            )
            records = []
            for _ in range(rng.randrange(1, 5)):
                changes = [{}, address(), {"email": f"{word()}@mail.example"}]
                state = state | rng.choices(changes, [6, 2, 2])[0]
                typo_pos = rng.randrange(len(name))
                spelling = rng.choices(
                    [name, name[:typo_pos] + name[typo_pos + 1 :]], [5, 1]
                )[0]
                email = rng.choices([state["email"], "no.reply@mail.example"], [9, 1])[
                    0
                ]
                records.append(state | {"full_name": f"Dr. {spelling}", "email": email})
            yield records


def evaluate_matching(spark, dataset_of, people):
    """Return pairwise precision, pairwise recall and the cluster count for each true person."""
    truth, records = zip(
        *((n, row) for n, rows in enumerate(people) for row in rows), strict=True
    )
    archive = [
        row | {"record_id": i, "sent_at": START} for i, row in enumerate(records)
    ]
    rows = learn_person_matches(
        spark, dataset_of(profile_archive=archive * 2).folder
    ).collect()
    assert sorted(row.record_id for row in rows) == list(range(len(records)))

    def count_pairs(labels):
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    joint_labels = [(truth[row.record_id], row.person_id) for row in rows]
    cluster_counts = Counter(person for person, _ in set(joint_labels))
    return (
        count_pairs(joint_labels) / count_pairs(row.person_id for row in rows),
        count_pairs(joint_labels) / count_pairs(truth),
        cluster_counts,
    )


def test_unsupervised_matching_has_high_precision_and_recall(spark, dataset_of):
    spellings = ["Annabel", "Anabel", "Annabell", "Annable", "Anabell", "Annabelle"]
    frequent_mover = [
        record(
            full_name=f"Ms. {name} Lee",
            location=f"{n}, Road {n * 111}",
            city=f"Town {n}",
        )
        for n, name in enumerate(spellings)
    ]
    people = [frequent_mover, *generate_population(random.Random(5))]
    precision, recall, cluster_counts = evaluate_matching(spark, dataset_of, people)
    assert precision > 0.98 and recall > 0.93 and cluster_counts[0] == 1


def test_matching_stays_accurate_with_skewed_block(spark, dataset_of):
    people = list(generate_population(random.Random(6)))
    shared_address = {"location": "1, Hostel Lane", "city": "0"}
    people[::3] = [[row | shared_address for row in rows] for rows in people[::3]]
    precision, recall, _ = evaluate_matching(spark, dataset_of, people)
    assert precision > 0.98 and recall > 0.93


def test_candidate_pairs_grow_linearly_in_oversized_block(dataset_of):
    rows = [
        record(location=f"{n}, Road", record_id=n, sent_at=START) for n in range(2000)
    ]
    records = normalise_records(dataset_of(profile_archive=rows).archive())
    profiles = deduplicate_profiles(records, stage)
    assert (
        compare_pairs(generate_candidate_pairs(profiles, stage)).count()
        == len(rows) - 1
    )


def test_oversized_block_is_split_across_tasks(
    spark, dataset_of, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(matching, "MEMBERS_PER_TASK", 250, raising=False)
    rows = [
        record(location=None, city=str(n), record_id=n, sent_at=START)
        for n in range(2000)
    ]
    records = normalise_records(dataset_of(profile_archive=rows).archive())
    profiles = deduplicate_profiles(records, stage)

    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_stage_id = sc.dagScheduler().nextStageId()
    generate_candidate_pairs(profiles, stage)
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, sc.dagScheduler().nextStageId())
    )
    stages = map(sc.statusStore().lastStageAttempt, stage_ids)
    rows_per_task = max(s.shuffleWriteRecords() / max(s.numTasks(), 1) for s in stages)
    assert 0 < rows_per_task < 4 * len(rows)


def test_misspelt_street_is_compared_in_oversized_name_or_email_block(dataset_of):
    # Synthetic profiles: only the last two in each block have similar street names.
    streets = [
        *(chr(0x4E00 + n) * 6 for n in range(28)),
        "7, Linden Avenue",
        "7, Lindn Avenue",
    ]
    same_name = [
        record(location=addr, email=f"u{n}@mail.example")
        for n, addr in enumerate(streets)
    ]
    same_email = [
        record(location=addr, full_name=f"Ms. {chr(0x5E00 + n) * 6}", city="Elsewhere")
        for n, addr in enumerate(streets)
    ]
    rows = [
        row | {"record_id": n, "sent_at": START}
        for n, row in enumerate(same_name + same_email)
    ]
    records = normalise_records(dataset_of(profile_archive=rows).archive())
    compared = compare_pairs(
        generate_candidate_pairs(deduplicate_profiles(records, stage), stage)
    )
    misspelt = compared.filter("address_agreement = 'misspelt'").select(
        "record_a", "record_b"
    )
    assert sorted(misspelt.collect()) == [(28, 29), (58, 59)]


def test_every_edge_case_record_gets_a_person_id(
    spark, awkward_dir, awkward_feed, as_if_large
):
    rows = learn_person_matches(spark, awkward_dir).collect()
    record_ids = {row["record_id"] for row in awkward_feed["profile_archive"]}
    assert sorted(row.record_id for row in rows) == sorted(record_ids)
    assert all(
        row.person_id <= row.record_id and 0 <= row.match_probability <= 1
        for row in rows
    )
