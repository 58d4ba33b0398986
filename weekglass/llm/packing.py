"""Pack documents into training sequences using online sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006) counts the open windows
at each fill level and places each document to minimise the sum of squared counts. This keeps gaps of every
size available, so later documents tend to find an exact fit.

Each input partition is tokenized and packed in a single streaming pass, so no shuffle is needed.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekglass.llm.rows import text_or_empty
from weekglass.llm.tasks import configure_worker_imports, slice_batches
from weekglass.llm.tokens import Encoder, worker_encoder

TOKEN_ID_DTYPE = np.dtype("<u4")
SEQUENCES_SCHEMA = """
    sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return the slice [start, end), copied so that a buffered piece doesn't keep a long document in memory."""
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


class SumOfSquaresPacker:
    """Packs a stream of documents into windows of `capacity` tokens, with at most `max_open` windows in memory.

    Documents longer than a window are split. Open windows are flushed at the end of the stream or on reaching
    `max_open`; documents in the emptiest windows are then split to fill gaps larger than `max_gap`.
    """

    def __init__(self, capacity: int, max_gap: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_gap = max_gap
        self._max_open = max_open
        self._counts = np.zeros(capacity + 1, np.int32)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self._open = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the documents, yielding each window as soon as it is closed."""
        for document in documents:
            for start in range(0, len(document.ids), self._capacity):
                yield from self._place(document.part(start, start + self._capacity))
            if self._open >= self._max_open:
                yield from self._close_all()
        yield from self._close_all()

    def _best_level(self, size: int) -> int:
        """Return the fill level (0 for a new window) that minimises the sum of squares. Ties go to the fullest."""
        from_counts = self._counts[: self._capacity - size + 1]
        to_counts = self._counts[size:]
        removal_delta = np.where(from_counts > 0, 1 - 2 * from_counts, np.inf)
        removal_delta[0] = 0
        insertion_delta = 2 * to_counts + 1
        insertion_delta[-1] = 0
        return (
            self._capacity
            - size
            - int(np.argmin((removal_delta + insertion_delta)[::-1]))
        )

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        level = self._best_level(len(piece.ids))
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece.ids)
        if level == self._capacity:
            yield window
        else:
            self._windows[level].append(window)
            self._counts[level] += 1
            self._open += 1

    def _take(self, level: int) -> list[Piece]:
        self._counts[level] -= 1
        self._open -= 1
        return self._windows[level].pop()

    def _close_all(self) -> Iterator[list[Piece]]:
        levels = deque(np.repeat(np.arange(self._capacity + 1), self._counts).tolist())
        unassigned: list[Piece] = []
        while levels:
            level = levels.pop()
            window = self._take(level)
            while (gap := self._capacity - level) > self._max_gap and (
                unassigned or levels
            ):
                unassigned = unassigned or self._take(levels.popleft())
                piece = unassigned.pop()
                window.append(piece.part(0, gap))
                level += len(window[-1].ids)
                if len(piece.ids) > gap:
                    unassigned.append(piece.part(gap))
            yield window
        if unassigned:
            yield unassigned


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    max_gap_share: float = 0.01,
    max_open: int = 4096,
    in_order: bool = False,
) -> DataFrame:
    """Pack `documents` (doc_id, text) into sequences (sequence_id, n_tokens, ids, pieces).

    `tokenizer_file` is a `tokenizers` JSON file on the driver. `end_id` is appended to each document's token
    ids. `ids` holds little-endian uint32 values, padded with `pad_id` to `capacity` unless n_tokens is a
    power of two. Padding is at most `max_gap_share` of a sequence, except for one sequence per partition
    and per `max_open` windows. Sequence ids are unique but not consecutive.

    Each partition is packed in doc_id hash order, or in input order if `in_order` is set. The latter preserves
    a mix's interleaving and keeps repeats of a document apart, but requires an input whose row order is stable
    across task retries, such as a stored table.

    Null or empty text is encoded as just `end_id`. Rows are not deduplicated, since multi-epoch mixes rely on
    repeats, and null doc_ids are passed through. Other columns are ignored, and empty input produces no
    sequences.
    """
    spark = documents.sparkSession
    configure_worker_imports(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, int(capacity * max_gap_share), max_open)
        windows = packer.pack(
            _tokenize_batches(
                batches, worker_encoder(tokenizer_broadcast.value), end_id
            )
        )
        for window_batch in batched(
            enumerate(windows, TaskContext.get().partitionId() << 32),
            _SEQUENCES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    _build_sequence_row(*indexed_window, capacity, pad_id)
                    for indexed_window in window_batch
                ],
                schema,
            )
        # Release memory because the idle Python worker stays alive while later jobs run.
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    if not in_order:
        # Hash order makes task retries deterministic, and a pseudo-random order suits the packing algorithm.
        texts = texts.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    return texts.mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece: sequence_id, doc_id, start, length, doc_tokens, offset, ids."""
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    piece_ids = F.expr(
        f"substring(ids, int(offset * {bytes_per_id} + 1), int(length * {bytes_per_id}))"
    )
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    for batch in slice_batches(batches, "text"):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
        ):
            yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token]))


def _build_sequence_row(
    sequence_id: int, window: list[Piece], capacity: int, pad_id: int
) -> dict:
    ids = np.full(capacity, pad_id, TOKEN_ID_DTYPE)
    piece_metadata = []
    n_tokens = 0
    for piece in window:
        length = len(piece.ids)
        ids[n_tokens : n_tokens + length] = piece.ids
        piece_metadata.append(
            (piece.doc_id, piece.start, length, piece.doc_tokens, n_tokens)
        )
        n_tokens += length
    output_ids = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": output_ids.tobytes(),
        "pieces": piece_metadata,
    }
