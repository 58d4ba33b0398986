"""Build reference shards: the earlier texts that each shard of documents must be matched against.

Matching every shard against the whole corpus would be quadratic. A *window* of words can only be a duplicate
if its *anchor* (minimizer), the minimum hash of its word n-grams, is also a duplicate. Adjacent windows usually
share an anchor and form an *anchor span*, so there is about one row per third of a window's length in words.

1. A span that appears verbatim in an earlier document requests its first occurrence.
2. If a span's anchor also occurs in different spans, its first occurrence is split into windows, and each
   window requests its own first occurrence.

Each shard therefore receives the first occurrence of every duplicate window. A passage shared by millions of
documents costs a partial min aggregation and a join; those documents are never collected into a list. Hashes
only select what is sent: a 128-bit collision could miss a duplicate, but cannot wrongly remove a word.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from weekglass.llm.tasks import slice_batches
from weekglass.operators.joins import join_hot_keys
from weekglass.sources.scratch import materialise_as_parquet

_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_KEY = (*_DOCUMENT_KEY, "start", "end")
_SPANS_SCHEMA = (
    "doc_id bigint, version int, start int, end int, anchor bigint, digest bigint"
)
_PASSAGES_SCHEMA = "doc_id bigint, version int, start int, end int, passage binary"


class ReferenceShards(NamedTuple):
    """A common shard of (doc_id, passage) that all documents are matched against, plus per-shard reference passages."""

    common: pa.Table
    by_shard: DataFrame


def compute_shard_id(num_shards: int) -> Column:
    """Compute a row's shard from doc_id and version, a text hash that distinguishes rows with the same id."""
    return F.pmod(F.xxhash64("doc_id", "version"), F.lit(num_shards)).alias("shard")


def build_reference_shards(
    texts: DataFrame, num_shards: int, window: int, max_common_bytes: int
) -> ReferenceShards:
    """Build the reference shards of `texts` (shard, doc_id, version, text as bytes) for windows of `window` words.

    The common shard holds as many of the most copied documents as fit in `max_common_bytes`.
    """
    anchor_spans = texts.filter("doc_id IS NOT NULL").mapInArrow(
        partial(_extract_anchor_spans, window=window), _SPANS_SCHEMA
    )
    anchor_spans = materialise_as_parquet(anchor_spans, "stretches")
    repeated_anchors = (
        anchor_spans.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = materialise_as_parquet(
        join_hot_keys(anchor_spans, repeated_anchors, "anchor"), "suspects"
    )

    first_occurrences = materialise_as_parquet(
        _find_first_occurrences(candidates), "originals"
    )
    anchor_flags = first_occurrences.groupBy("anchor").agg(
        F.expr("min(first.doc_id) < max(last_doc_id) AND count(*) > 1 AS varied")
    )
    spans_to_split = join_hot_keys(
        first_occurrences, anchor_flags.filter("varied"), "anchor"
    ).select("first.*", "anchor")
    windows = _cogroup_with_texts(
        spans_to_split,
        texts,
        num_shards,
        lambda spans, shard_texts: _windows(spans, shard_texts, window),
        _SPANS_SCHEMA,
    )

    common_keys = F.broadcast(
        _select_most_copied_documents(
            first_occurrences, texts, window, max_common_bytes
        )
    )
    requests = _build_shard_requests(candidates, first_occurrences, num_shards).union(
        _build_shard_requests(windows, _find_first_occurrences(windows), num_shards)
    )
    merged_requests = _merge_overlapping_requests(
        requests.join(common_keys, _DOCUMENT_KEY, "left_anti")
    )
    passages = _cogroup_with_texts(
        merged_requests.select(*_SPAN_KEY).distinct(),
        texts,
        num_shards,
        _extract_passages,
        _PASSAGES_SCHEMA,
    )
    common_texts = (
        texts.join(common_keys, _DOCUMENT_KEY, "left_semi")
        .selectExpr("doc_id", "text AS passage")
        .distinct()
    )
    return ReferenceShards(
        common_texts.toArrow(),
        join_hot_keys(merged_requests, passages, _SPAN_KEY).select(
            "shard", "doc_id", "passage"
        ),
    )


def _find_first_occurrences(spans: DataFrame) -> DataFrame:
    return spans.groupBy("anchor", "digest").agg(
        F.min(F.struct(*_SPAN_KEY)).alias("first"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("copies"),
    )


def _build_shard_requests(
    spans: DataFrame, first_occurrences: DataFrame, num_shards: int
) -> DataFrame:
    """Return the locations of the first occurrences that each shard needs."""
    copied_spans = first_occurrences.filter("first.doc_id < last_doc_id").select(
        "anchor", "digest", "first"
    )
    duplicates = join_hot_keys(spans, copied_spans, ["anchor", "digest"]).filter(
        "first.doc_id < doc_id"
    )
    return duplicates.select(compute_shard_id(num_shards), "first.*")


def _select_most_copied_documents(
    first_occurrences: DataFrame, texts: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Select the documents with the most copied words per byte, up to a total of `max_bytes` of text."""
    copy_counts = (
        first_occurrences.filter("first.doc_id < last_doc_id")
        .groupBy("first.doc_id", "first.version")
        .agg(F.expr("sum((copies - 1) * (first.end - first.start)) AS demand"))
    )
    # No more than this many documents can fit, since each contains at least one window.
    candidates = copy_counts.orderBy(F.desc("demand"), *_DOCUMENT_KEY).limit(
        max_bytes // window
    )
    doc_sizes = (
        texts.select(*_DOCUMENT_KEY, F.length("text").alias("bytes"))
        .join(F.broadcast(candidates), _DOCUMENT_KEY)
        .distinct()
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.orderBy(F.expr("bytes / demand"), *_DOCUMENT_KEY)
    )
    return materialise_as_parquet(
        doc_sizes.withColumn("filled", cumulative_bytes)
        .filter(F.col("filled") <= max_bytes)
        .select(_DOCUMENT_KEY),
        "common",
    )


def _merge_overlapping_requests(requests: DataFrame) -> DataFrame:
    """Merge each shard's overlapping requests into single passages. A shard has no more requests than words."""
    window_spec = Window.partitionBy("shard", "doc_id", "version").orderBy(
        "start", "end"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        requests.withColumn(
            "opens",
            F.when(
                prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")
            ),
        )
        .withColumn("start", F.max("opens").over(window_spec))
        .groupBy("shard", "doc_id", "version", "start")
        .agg(F.max("end").alias("end"))
    )


def _cogroup_with_texts(
    places: DataFrame, texts: DataFrame, num_shards: int, func: Callable, schema: str
) -> DataFrame:
    """Cogroup spans with their texts by shard and apply `func`. All calls in a query reuse one shuffle of the texts."""
    by_shard = places.select("*", compute_shard_id(num_shards)).groupBy("shard")
    return by_shard.cogroup(texts.toDF(*texts.columns).groupBy("shard")).applyInArrow(
        func, schema
    )


def _extract_anchor_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        span_arrays = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            hashes = _hash_words(text.split())
            if len(hashes) >= window:
                anchors = _compute_anchors(hashes, window)
                bounds = np.concatenate(
                    [
                        [0],
                        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                        [len(anchors)],
                    ]
                )
                starts = bounds[:-1]
                ends = bounds[1:] + window - 1
                span_arrays.append(
                    (
                        np.full(len(starts), row_index),
                        starts,
                        ends,
                        anchors[starts],
                        _hash_spans(hashes, starts, ends),
                    )
                )
        yield from _build_span_table(pa.table(batch), span_arrays).to_batches()


def _windows(spans: pa.Table, texts: pa.Table, window: int) -> pa.Table:
    span_arrays = []
    for row_index, (span, words) in enumerate(_iter_span_words(spans, texts)):
        starts = np.arange(len(words) - window + 1)
        digests = _hash_spans(_hash_words(words), starts, starts + window)
        starts += span["start"]
        span_arrays.append(
            np.broadcast_arrays(
                row_index, starts, starts + window, span["anchor"], digests
            )
        )
    return _build_span_table(spans, span_arrays)


def _extract_passages(places: pa.Table, texts: pa.Table) -> pa.Table:
    passages = pa.array(
        [b" ".join(words) for _, words in _iter_span_words(places, texts)], pa.binary()
    )
    return places.select(_SPAN_KEY).append_column("passage", passages)


def _iter_span_words(
    places: pa.Table, texts: pa.Table
) -> Iterator[tuple[dict, list[bytes]]]:
    keys = zip(texts["doc_id"].to_pylist(), texts["version"].to_pylist(), strict=True)
    index_by_key = {key: row_index for row_index, key in enumerate(keys)}
    get_words = cache(lambda row_index: texts["text"][row_index].as_py().split())
    for span in places.to_pylist():
        yield span, get_words(index_by_key[span["doc_id"], span["version"]])[
            span["start"] : span["end"]
        ]


def _build_span_table(
    source_table: pa.Table, span_arrays: list[tuple[np.ndarray, ...]]
) -> pa.Table:
    row_indices, starts, ends, anchors, digests = (
        np.hstack(span_arrays) if span_arrays else np.empty((5, 0), np.int64)
    )
    key_columns = source_table.select(["doc_id", "version"]).take(row_indices).columns
    columns = [
        *key_columns,
        starts.astype(np.int32),
        ends.astype(np.int32),
        anchors,
        digests,
    ]
    return pa.table(columns, [*_SPAN_KEY, "anchor", "digest"])


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def _hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    buffer = memoryview(hashes)
    return _hash_words(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
    )


def _compute_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum n-gram hash (a sum of word hashes), where n is a third of the window size."""
    ngram_size = max(window // 3, 1)
    prefix_sums = np.concatenate([[0], np.cumsum(hashes)])
    minima = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    width = 1
    while step := min(width, window - ngram_size + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima
