"""Suffix-automaton deduplication removes exactly the same words as a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    get_executed_plan,
    make_random_text,
    split_words,
)
from weekglass.llm.automaton import SuffixAutomaton
from weekglass.llm.queries import repeated_passages
from weekglass.llm.substrings import deduplicate_substrings


def reference_deduplicate_substrings(rows: list[tuple], window: int) -> list[tuple]:
    """Deduplicate by brute force and return (doc_id, total word count, retained words) for each row."""

    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {
        ngram: doc_id
        for doc_id, text in sorted(rows, key=lambda row: -row[0])
        for ngram in get_ngrams(split_words(text))
    }
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                tuple(word for i, word in enumerate(words) if i not in removed_indices),
            )
        )
    return result


@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=20),
    st.integers(0, 5),
)
def test_matching_statistics_use_only_earlier_documents(passages, query, cutoff_id):
    automaton = SuffixAutomaton()
    for doc_id, passage in enumerate(passages):
        automaton.add(passage, doc_id)
    expected = [
        max(
            [
                0,
                *(
                    end - start
                    for start in range(end)
                    if any(query[start:end] in text for text in passages[:cutoff_id])
                ),
            ]
        )
        for end in range(1, len(query) + 1)
    ]
    assert list(automaton.matching_statistics(query, cutoff_id)) == expected


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in reference_deduplicate_substrings(
            list(sample_texts.items()), 50
        )
    ]
    assert sorted(repeated_passages(spark, sample_dir).collect()) == sorted(expected)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


@pytest.mark.parametrize(
    "window, broadcast_bytes", [(1, 3000), (9, 0), (9, 20_000), (50, 0), (50, 5000)]
)
def test_deduplicates_overlapping_edited_and_periodic_copies_across_shards(
    spark, many_partitions, window, broadcast_bytes
):
    rng = random.Random(window)
    texts = [split_words(make_random_text(n, 300)) for n in range(4)] + [
        ["la"] * 200,
        ["la", "di"] * 60,
    ]
    texts += [rng.choices("xy", k=120) for _ in range(10)]
    for i in range(80):
        words = []
        for source in rng.sample(texts, 3):
            start = rng.randrange(len(source))
            words += [
                *source[
                    start : start + rng.choice([window - 1, window, window + 1, 150])
                ],
                f"edit{i}",
            ]
        texts.append(words)
    rows = [
        (rng.randrange(-50, 150), rng.choice(" \t\n").join(words)) for words in texts
    ]
    rows += [rows[0], (500, None), (501, ""), (502, rows[1][1].upper())]
    deduplicated_df = deduplicate_substrings(
        documents(spark, rows),
        window,
        broadcast_bytes,
        shard_bytes=4000,
        automaton_words=150,
    )
    actual = [
        (row.doc_id, row.n_words, tuple(split_words(row.text)))
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(reference_deduplicate_substrings(rows, window))


def test_preserves_whitespace_and_ignores_null_ids(spark):
    long_text = make_random_text(1, 100_000)
    rows = [
        (1, "a b c"),
        (2, "top\n\na  b\tc end\xa0x\n"),
        (None, "a b c d e f"),
        (3, "d e f"),
    ]
    rows += [(4, long_text), (5, f"{long_text} é")]
    actual = {
        row.doc_id: (row.removed, row.text)
        for row in deduplicate_substrings(documents(spark, rows), 3).collect()
    }
    unchanged = {doc_id: ([], text) for doc_id, text in rows}
    assert actual == unchanged | {
        2: ([(1, 4)], "top\n\nend\xa0x\n"),
        5: ([(0, 100_000)], "é"),
    }


def test_texts_are_shuffled_once(spark, sample_dir, capsys):
    plan = get_executed_plan(repeated_passages(spark, sample_dir), capsys)
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
