"""Tests that sequence packing preserves all tokens, achieves high utilisation and follows the sum-of-squares rule."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, make_random_text
from weekglass.llm.packing import Piece, SumOfSquaresPacker, pack
from weekglass.llm.queries import packed_pieces
from weekglass.llm.recipe import TOKENIZER_FILE
from weekglass.llm.tokens import Encoder


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_pieces(sizes: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def test_sample_pieces_cover_documents_and_sequences_contiguously(
    spark, sample_dir, sample_texts
):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in sample_texts.items()
    }
    rows = packed_pieces(spark, sample_dir).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.doc_tokens) == (
            doc_offsets[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        doc_offsets[row.doc_id] += row.length
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start : doc_offsets[row.doc_id]], "<u4")
        )
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048
    assert sequence_lengths.total() / (2048 * len(sequence_lengths)) > 0.98


def test_packs_edge_case_rows_and_pads_to_a_power_of_two(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (4, make_random_text(4, 30_000)),
        (5, "c"),
        (5, "c"),
    ]
    sequences = pack(
        documents(spark, rows), tokenizer_path(), end_id=1, capacity=64
    ).collect()
    lengths = Counter()
    for piece in (piece for sequence in sequences for piece in sequence.pieces):
        lengths[piece.doc_id, piece.doc_tokens] += piece.length
    assert {doc_id: total // size for (doc_id, size), total in lengths.items()} == {
        1: 1,
        2: 1,
        None: 1,
        4: 1,
        5: 2,
    }
    for text, padded_length in (("a b c", 4), ("a b", 64)):
        (sequence,) = pack(
            documents(spark, [(1, text)]), tokenizer_path(), 1, capacity=64, pad_id=7
        ).collect()
        trailing_ids = np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens - 1 :]
        assert trailing_ids.tolist() == [1] + [7] * (padded_length - sequence.n_tokens)


def test_packing_is_independent_of_row_order_within_a_partition(spark):
    rows = [(i % 50, make_random_text(i, i % 40)) for i in range(100)]
    forward_df, reversed_df = (
        pack(documents(spark, input_rows).coalesce(1), tokenizer_path(), 1, 128)
        for input_rows in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


def test_in_order_packing_rarely_repeats_a_document_within_a_sequence(spark):
    epoch = [(i, make_random_text(i, 5 + i % 30)) for i in range(600)]
    input_df = documents(spark, epoch * 2).coalesce(1)

    def count_duplicates_within_sequences(in_order: bool) -> int:
        sequences = pack(
            input_df, tokenizer_path(), 1, 256, in_order=in_order
        ).collect()
        start_counts = Counter(
            (row.sequence_id, piece.doc_id)
            for row in sequences
            for piece in row.pieces
            if not piece.start
        )
        assert start_counts.total() == 2 * len(epoch)
        return start_counts.total() - len(start_counts)

    assert (
        count_duplicates_within_sequences(in_order=True) <= 3
        and count_duplicates_within_sequences(in_order=False) > 100
    )


def test_each_placement_minimises_sum_of_squares():
    rng, capacity = random.Random(1), 12
    sizes = [rng.randint(1, 11) for _ in range(400)]
    open_bins, closed_bins = [], []
    for doc_id, size in enumerate(sizes):

        def score_placement(bin_items: list[int]) -> tuple[int, int]:
            fill_level = sum(sizes[i] for i in bin_items) + size
            other_levels = [
                sum(sizes[i] for i in other_bin)
                for other_bin in open_bins
                if other_bin is not bin_items
            ]
            return (
                sum(
                    count**2
                    for count in Counter(
                        other_levels + [fill_level] * (fill_level < capacity)
                    ).values()
                ),
                -fill_level,
            )

        best_bin = min(
            (
                bin_items
                for bin_items in [*reversed(open_bins), []]
                if -score_placement(bin_items)[1] <= capacity
            ),
            key=score_placement,
        )
        is_full = -score_placement(best_bin)[1] == capacity
        open_bins = [bin_items for bin_items in open_bins if bin_items is not best_bin]
        (closed_bins if is_full else open_bins).append([*best_bin, doc_id])
    packed_bins = SumOfSquaresPacker(capacity, max_gap=capacity, max_open=10**6).pack(
        make_pieces(sizes)
    )
    assert sorted(
        [piece.doc_id for piece in bin_items] for bin_items in packed_bins
    ) == sorted(closed_bins + open_bins)


@given(st.lists(st.integers(1, 70), max_size=60), st.sampled_from([3, 1000]))
def test_closing_bins_emits_each_token_once_and_fills_gaps(sizes, max_open):
    bins = list(SumOfSquaresPacker(32, 1, max_open).pack(make_pieces(sizes)))
    ids_by_doc = defaultdict(list)
    for piece in (piece for bin_items in bins for piece in bin_items):
        assert piece.ids[0] == piece.start
        ids_by_doc[piece.doc_id] += piece.ids.tolist()
    assert [sorted(ids_by_doc[doc_id]) for doc_id in range(len(sizes))] == [
        list(range(size)) for size in sizes
    ]
    fill_levels = [sum(len(piece.ids) for piece in bin_items) for bin_items in bins]
    assert all(level <= 32 for level in fill_levels)
    assert sum(level < 31 for level in fill_levels) <= 1 + len(sizes) // max_open


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr("weekglass.llm.tokens.MAX_REMEMBERED_WORDS", 20)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    assert encoder.by_word == by_word
    edge_case_fragments = st.sampled_from(
        [*" \t\n\x0b\x1c\x85\xa0 \u0301'sΣİe1.^\0", "<|endoftext|>"]
    )

    @settings(deadline=None)
    @given(
        st.lists(
            st.lists(edge_case_fragments | st.text(max_size=4)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist()
            for ids in encoder.encode(pa.array(["skipped", *texts]).slice(1))
        ] == expected

    assert_token_ids_match()
