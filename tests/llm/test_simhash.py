"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    documents,
    make_random_text,
    reference_component_ids,
    table,
    split_words,
)
from weekglass.llm.queries import simhash_groups
from weekglass.llm.simhash import (
    SimHashConfig,
    build_similarity_edges,
    keep_one_per_group,
    near_duplicates,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def reference_duplicate_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if ((fingerprints[pair[0]] ^ fingerprints[pair[1]]) % 2**64).bit_count() <= 3
    )
    return reference_component_ids(fingerprints, edges)


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_duplicate_groups(fingerprints).items()
    ]
    assert sorted(simhash_groups(spark, sample_dir).collect()) == sorted(expected)


def test_edge_case_texts_match_brute_force(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one",
        "É a",
        "é a",
        "a\xa0b\x1cc d\x0be f",
        "a b c " * 9,
        make_random_text(1, 50_000),
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    actual = near_duplicates(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {
        row.doc_id: row.component_id for row in actual
    } == reference_duplicate_groups(fingerprints)


@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(shared_blocks=1, max_bucket=20)]
)
def test_skewed_buckets_preserve_components_with_bounded_edge_count(
    spark, many_partitions, settings
):
    rng = random.Random(7)
    fingerprints = {
        -1 ^ sum(1 << bit for bit in rng.sample(range(14), 4)) for _ in range(500)
    }
    for _ in range(40):
        value = rng.getrandbits(63)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(63), rng.choice([3, 3, 4]))
            )
            fingerprints.add(value)
    edges = build_similarity_edges(
        table(spark, "fingerprint bigint", zip(fingerprints)), settings
    ).collect()
    assert reference_component_ids(fingerprints, edges) == reference_duplicate_groups(
        {value: value for value in fingerprints}
    )
    assert len(edges) <= 8 * len(fingerprints)


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_splitting_oversized_bucket_preserves_isolated_pairs(spark, distance):
    rng = random.Random(distance)
    settings = SimHashConfig(max_distance=distance, shared_blocks=1, max_bucket=1)
    unmasked_bits = [bit for bit in range(63) if not settings.masks()[0] >> bit & 1]
    fingerprints = [
        sum(rng.getrandbits(1) << bit for bit in unmasked_bits) for _ in range(300)
    ]
    fingerprints += [
        value ^ sum(1 << bit for bit in rng.sample(unmasked_bits, distance))
        for value in fingerprints
    ]
    reference_edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= distance
    ]
    edges = build_similarity_edges(
        table(spark, "fingerprint bigint", zip(fingerprints * 2)), settings
    ).collect()
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints, reference_edges
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = make_random_text(1, 3000)
    rows = [
        (5, text),
        (3, text + " more"),
        (None, text),
        *[(7, "repeated row")] * 3,
        (7, "same id"),
        (None, "no id"),
    ]
    deduplicated = keep_one_per_group(documents(spark, rows)).collect()
    assert len(deduplicated) == 4
    assert set(deduplicated) == set(documents(spark, [rows[1], *rows[-3:]]).collect())
