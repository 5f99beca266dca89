"""Tests for mixing targets against hand-computed values, and curriculum order against schedule integrals."""

from collections import Counter
from random import Random

import pytest

from carelake.llm import mixing, queries
from tests.llm.corpus import documents
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def test_targets_are_capped_and_met(spark):
    rng = Random(0)
    rows = [(n, "w " * (5 + n % 11), None, "a") for n in range(880)]
    rows += [(1000 + n, "w\tw\xa0w", None, "B") for n in range(100)]
    rows += [(2000, "w " * 10, None, None)] * 50 + [(None, "w " * 10, None, None)] * 50
    rows += [(3000, None, None, "a"), (3001, " ", None, "é")]
    plan_df = queries.standard_mix(documents(spark, rows))
    # Split 15,000 words by weights 3, 1, 2 and 3. Source "a" gets the remainder after the others hit their 2x size cap.
    targets = {
        "B": (200, 400.0),
        "a": (8800, 12_600.0),
        "é": (0, 0.0),
        None: (1000, 2000.0),
    }
    plan_rows = plan_df.collect()
    sampled_words = Counter()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.source_size, row.target) == targets[row.source]
        assert row.taken in (row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 8
        for source, (_, target) in targets.items()
    )
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "Arrow" not in get_physical_plan(plan_df)

    shuffled_df = documents(spark, rng.sample(rows, len(rows))).repartition(3)
    shuffled_plan_df = queries.standard_mix(shuffled_df)
    assert collect_sorted_rows(shuffled_plan_df) == collect_sorted_rows(plan_df)
    mixed = mixing.apply_mix(shuffled_df, shuffled_plan_df)
    expected_order = sorted(
        (moment, row.doc_id)
        for row in plan_rows
        for moment in row.moments
        if row.source == "a"
    )
    assert mixed.columns == shuffled_df.columns
    mixed = mixed.collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in plan_rows for _ in row.moments
    )
    assert [row.doc_id for row in mixed if row.source == "a"] == [
        doc_id for _, doc_id in expected_order
    ]


def test_positions_follow_curriculum_schedules(spark):
    schedules = {
        "fading": [2.0, 0.0],
        "level": [1.0, 1.0, 1.0],
        "late": [0.0, 0.0, 5.0],
    }
    cdf_by_source = {
        "fading": lambda t: 2 * t - t * t,
        "level": lambda t: t,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
    }
    source_names = [*schedules, "unlisted"]
    measured_df = mixing.measure_documents(
        documents(spark, [(n, "w", None, source_names[n % 4]) for n in range(800)])
    )
    schema = "source string, source_size bigint, target double, schedule array<double>"
    sources_df = create_df(
        spark,
        schema,
        [(name, 200, 300.0, schedule) for name, schedule in schedules.items()],
    )
    plan_rows = mixing.with_positions(
        mixing.plan_mix(measured_df, sources_df)
    ).collect()

    samples = sorted(
        (*sample, row.source)
        for row in plan_rows
        for sample in zip(row.positions, row.moments)
    )
    assert [position for position, _, _ in samples] == list(range(1, 901))
    assert samples == sorted(samples, key=lambda sample: sample[1])
    for name, cdf in cdf_by_source.items():
        cumulative_counts = [
            300 * cdf(moment) for _, moment, source in samples if source == name
        ]
        assert cumulative_counts == pytest.approx([n + 0.5 for n in range(300)])


def test_long_document_is_not_truncated(spark):
    plan_df = queries.standard_mix(
        documents(spark, [(1, "w " * 500_000, None, "a"), (2, "w", None, "b")])
    )
    assert collect_sorted_rows(plan_df, "doc_id", "size", "target", "taken") == [
        (1, 500_000, 749_999.5, 500_000),
        (2, 1, 2.0, 2),
    ]
