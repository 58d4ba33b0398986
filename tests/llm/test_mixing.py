"""Tests that source mixing meets its target proportions, both overall and within sliding windows."""

from collections import Counter, defaultdict

import pytest

from tests.llm.support import documents, make_random_text, table, split_words
from weekglass.llm.mixing import assign_cyclic_weights, plan_mix
from weekglass.llm.queries import source_mix
from weekglass.llm.recipe import build_standard_mix


def compute_redistributed_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = 1.5 * sum(source_sizes.values()) - sum(
            capped.values()
        ), [name for name in source_sizes if name not in capped]
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(report: list) -> None:
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_redistributed_targets(source_sizes).items():
        rows = by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
    assert sum(row.taken for row in report) <= 1.5 * sum(source_sizes.values())


def test_sample_mix_meets_targets(spark, sample_dir, sample_texts):
    report = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in report} == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert_meets_targets(report)


def test_mix_with_skew_and_edge_cases_is_independent_of_partitioning(
    spark, many_partitions
):
    sources = ["hot"] * 6 + ["Z", "a", "é", "\U0001f600", "Ａ", None]
    rows = [
        (n, make_random_text(n, 5 + n % 30), None, sources[n % len(sources)])
        for n in range(240)
    ]
    rows += [
        (900, None, None, "blank"),
        (901, " \n", None, "a"),
        (None, "no id", None, "a"),
        rows[0],
    ]
    report = build_standard_mix(documents(spark, rows)).report().collect()
    assert len(report) == len(rows) - 1
    assert_meets_targets(report)
    assert set(
        build_standard_mix(documents(spark, reversed(rows)).repartition(5))
        .report()
        .collect()
    ) == set(report)


def test_sliding_windows_match_target_shares_and_repeats_follow_first_epoch(
    spark, many_partitions
):
    input_df = documents(
        spark, [(n, make_random_text(n, 10), "en", "abc"[n % 3]) for n in range(300)]
    )
    weights_df = table(spark, "source string, weight double", [("a", 3.0), ("b", 1.0)])
    mixed_df = plan_mix(
        input_df, weights_df, budget_share=0.8, max_epochs=2
    ).mixed_documents()
    assert mixed_df.columns == input_df.columns
    rows = mixed_df.collect()
    assert Counter(row.source for row in rows) == {"a": 180, "b": 60}
    for start in range(0, 200, 7):
        assert abs(sum(row.source == "a" for row in rows[start : start + 40]) - 30) <= 1
    first_epoch = [row.doc_id for row in rows if row.source == "a"][:100]
    assert sorted(first_epoch) == list(range(0, 300, 3)) != first_epoch


def test_budget_above_all_caps_uses_max_epochs(spark):
    input_df = documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    report_df = plan_mix(
        input_df, assign_cyclic_weights(input_df, [1]), budget_share=9, max_epochs=3
    ).report()
    assert sorted((row.target, row.taken) for row in report_df.collect()) == [
        (3, 3),
        (6, 6),
    ]


def test_mix_partitions_are_balanced_and_deterministic(spark):
    input_df = documents(
        spark, [(i, "word " * 10, "en", f"source {i % 3}") for i in range(8000)]
    )

    def collect_partition_assignments() -> list:
        mixed_df = plan_mix(
            input_df, assign_cyclic_weights(input_df, [1])
        ).mixed_documents()
        return mixed_df.selectExpr(
            "doc_id", "spark_partition_id() AS partition"
        ).collect()

    first_run = collect_partition_assignments()
    assert first_run == collect_partition_assignments()
    assert [row.partition for row in first_run] == [i // 1000 for i in range(8000)]
