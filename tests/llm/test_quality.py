"""Tests for quality metrics (against a brute-force reference) and outlier thresholds per language and source."""

import re
from collections import Counter

from tests.llm.support import documents, make_random_text, split_words
from weekglass.llm.quality import evaluate_quality, filter_by_quality
from weekglass.llm.queries import quality_verdicts
from weekglass.llm.recipe import read_table


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def make_text_with_symbols(seed: int) -> str:
    return make_random_text(seed, 80).replace(" ", "& ", 40)


def test_sample_metrics_match_reference_and_verdicts_agree_with_labels(
    spark, sample_dir, sample_texts
):
    rows = quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: reference_quality_metrics(text) for doc_id, text in sample_texts.items()
    }
    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) / len(label_matches) > 0.99
    assert not any(row.kept and row.base_failed for row in rows)


def test_edge_case_metrics_match_reference(spark):
    texts = [None, "", " \n\n \n", "a", "a a a", "a a a a", "ab c d a bc d"]
    texts += ["x\nx\n x\nx\r\n\x0b\n\x0b", "\U0001f600\xa0<>"]
    texts += [
        make_random_text(1, 60_000, (1, 2)),
        "spam " * 60_000,
        f"{make_random_text(2, 13)} {make_random_text(3, 26)} {make_random_text(2, 13)}",
    ]
    rows = (
        evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row[1:7] for row in rows] == [
        reference_quality_metrics(text) for text in texts
    ]


def test_outlier_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rows = [(n, make_random_text(n, 80), "en", "news") for n in range(100)]
    rows += [(n, make_text_with_symbols(n), "en", None) for n in range(100, 140)]
    rows += [
        (n, make_random_text(n, 80, (9, 13)), None, "news") for n in range(200, 240)
    ]
    cases = {
        (900, make_text_with_symbols(0), "en", "news"): ["symbols"],
        (901, make_text_with_symbols(0), "en", None): [],
        (902, make_text_with_symbols(0), "en", "tiny"): ["symbols"],
        (903, make_random_text(0, 80, (9, 13)), None, "tiny"): [],
        (904, make_random_text(0, 80, (9, 13)), "rare", "tiny"): ["word_length"],
        (905, make_random_text(0, 80).upper(), "en", "news"): ["capitals"],
        (906, "too short", "unseen", "unseen"): ["base"],
    }
    reasons = dict(
        evaluate_quality(documents(spark, [*rows, *cases]))
        .select("doc_id", "reasons")
        .collect()
    )
    assert reasons == {row[0]: [] for row in rows} | {
        row[0]: expected_reasons for row, expected_reasons in cases.items()
    }


def test_filter_preserves_duplicates_null_ids_and_extra_columns(spark):
    valid_rows = [
        (1, make_random_text(1, 80)),
        (1, make_random_text(1, 80)),
        (None, make_random_text(2, 80)),
    ]
    filtered_df = filter_by_quality(
        documents(spark, [*valid_rows, (1, "short"), (None, None)])
    )
    assert Counter(filtered_df.collect()) == Counter(
        documents(spark, valid_rows).collect()
    )
