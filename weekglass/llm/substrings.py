"""Substring deduplication using suffix automata: remove long passages that appear in an earlier document.

Each document is streamed through the suffix automata of its reference shards. The matching statistics give the
longest earlier match ending at each word, and maximal matches that meet the length threshold are removed.

The full reference set grows with the corpus, so it cannot be broadcast. Only the automaton of the most duplicated
documents is broadcast, up to a fixed size. Documents are partitioned into shards, and every other passage is sent
only to the shards that may contain it, each of which builds its own automaton.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekglass.llm.automaton import SuffixAutomaton
from weekglass.llm.reference_shards import build_reference_shards, compute_shard_id
from weekglass.llm.rows import text_or_empty
from weekglass.llm.tasks import configure_worker_imports

_TRIMMED_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, text binary
"""
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")


def deduplicate_substrings(
    documents: DataFrame,
    min_words: int = 50,
    broadcast_bytes: int = 1 << 19,
    shard_bytes: int = 1 << 20,
    automaton_words: int = 200_000,
) -> DataFrame:
    """Remove passages of at least `min_words` from `documents` (doc_id, text) if they occur under a smaller doc_id.

    For each row, returns doc_id, n_words, n_removed, removed (word position spans, end exclusive) and the
    remaining text, preserving each retained word's trailing whitespace. Words are compared without normalisation,
    against the original input rather than the trimmed output. Passages repeated only within a document are kept.

    Automata for at most `broadcast_bytes` of text are broadcast. Each task also holds about `shard_bytes` of
    documents and an automaton of about `automaton_words`, or one document if that is longer. These three
    parameters do not affect the result.

    Null text is treated as empty. Rows sharing a doc_id are not deduplicated against each other, and each produces
    an output row. Rows with a null doc_id are neither trimmed nor used as references. Other columns are ignored,
    and empty input returns no rows.
    """
    configure_worker_imports(documents.sparkSession)
    text = text_or_empty().cast("binary")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.hash(text).alias("version"), text.alias("text")
    )
    num_shards = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // shard_bytes + 1
    texts = texts.select("*", compute_shard_id(num_shards))
    schema = to_arrow_schema(StructType.fromDDL(_TRIMMED_SCHEMA))
    common_references, shard_references = build_reference_shards(
        texts, num_shards, min_words, broadcast_bytes
    )
    broadcast_automata = documents.sparkSession.sparkContext.broadcast(
        list(_build_automata(common_references, automaton_words))
    )

    def trim_shard(shard: pa.Table, references: pa.Table) -> pa.Table:
        doc_ids = shard["doc_id"].to_pylist()
        contents = shard["text"].to_pylist()
        words_by_doc = [content.split() for content in contents]
        match_lengths = [np.zeros(len(words), np.int64) for words in words_by_doc]
        for automaton in chain(
            broadcast_automata.value, _build_automata(references, automaton_words)
        ):
            for doc_id, words, max_lengths in zip(
                doc_ids, words_by_doc, match_lengths, strict=True
            ):
                if doc_id is not None:
                    np.maximum(
                        max_lengths,
                        np.fromiter(
                            automaton.matching_statistics(words, doc_id), np.int64
                        ),
                        out=max_lengths,
                    )
        rows = [
            _trim_document(*row, min_words)
            for row in zip(doc_ids, contents, match_lengths, strict=True)
        ]
        return pa.Table.from_pylist(rows, schema)

    trimmed = (
        texts.groupBy("shard")
        .cogroup(shard_references.groupBy("shard"))
        .applyInArrow(trim_shard, _TRIMMED_SCHEMA)
    )
    return trimmed.withColumn("text", F.col("text").cast("string"))


def _build_automata(references: pa.Table, max_words: int) -> Iterator[SuffixAutomaton]:
    automaton = SuffixAutomaton()
    for reference in references.sort_by("doc_id").to_pylist():
        if len(automaton) >= max_words:
            yield automaton
            automaton = SuffixAutomaton()
        automaton.add(reference["passage"].split(), reference["doc_id"])
    if len(automaton):
        yield automaton


def _trim_document(
    doc_id: int | None, text: bytes, match_lengths: np.ndarray, min_words: int
) -> dict:
    spans = _merge_match_spans(match_lengths, min_words)
    if spans:
        words = _WORD_WITH_SPACE_PATTERN.findall(text)
        retained_spans = zip(
            [0, *(end for _, end in spans)],
            [*(start for start, _ in spans), len(words)],
            strict=True,
        )
        text = b"".join(b"".join(words[start:end]) for start, end in retained_spans)
    num_removed = sum(end - start for start, end in spans)
    return {
        "doc_id": doc_id,
        "n_words": len(match_lengths),
        "n_removed": num_removed,
        "removed": spans,
        "text": text,
    }


def _merge_match_spans(
    match_lengths: np.ndarray, min_words: int
) -> list[tuple[int, int]]:
    """Merge matches of at least `min_words` into disjoint spans. Matches sorted by end are also sorted by start."""
    ends = np.flatnonzero(match_lengths >= min_words) + 1
    if not len(ends):
        return []
    starts = ends - match_lengths[ends - 1]
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.r_[True, has_gap]].tolist(),
            ends[np.r_[has_gap, True]].tolist(),
            strict=True,
        )
    )
