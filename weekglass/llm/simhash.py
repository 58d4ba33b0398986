"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

When fingerprints within Hamming distance d are split into b blocks, at least b - d blocks match exactly. Comparing
only fingerprints that share some combination of b - d blocks therefore produces no false negatives (Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling", 2007).

Oversized buckets are split on the same principle: the bits that vary within a bucket are divided into d + 1 blocks,
and a similar pair must match on at least one. This repeats until every bucket is small, which avoids pairwise
comparison within large groups.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from weekglass.llm.rows import wrap_with_key, row_key, text_or_empty, exclude_by_key
from weekglass.llm.tasks import configure_worker_imports, compute_spanning_edges
from weekglass.operators.graph import connected_components
from weekglass.operators.joins import join_hot_keys
from weekglass.sources.scratch import materialise_as_parquet

HASH_SEED = 42
_MAX_PENDING_EDGES = 500_000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash parameters. `shared_blocks` and `max_bucket` affect performance only, not the result.

    `shared_blocks` trades shuffle size for selectivity: 3 gives 20 keys of about 32 bits, enough for billions of texts.
    Buckets with more than `max_bucket` fingerprints are split on additional blocks.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shared_blocks: int = 3
    max_bucket: int = 1024

    def masks(self) -> list[int]:
        """Return a bitmask for each combination of blocks, as signed 64-bit integers."""
        num_blocks = self.max_distance + self.shared_blocks
        block_masks = [
            sum(1 << bit for bit in range(offset, 64, num_blocks))
            for offset in range(num_blocks)
        ]
        unsigned_masks = [
            sum(combination)
            for combination in combinations(block_masks, self.shared_blocks)
        ]
        return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the signed fingerprint and component_id for each row of `documents` (doc_id, text).

    component_id is the smallest doc_id reachable through fingerprints within Hamming distance `max_distance`.
    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows each produce an output
    row. Rows with a null doc_id are matched too, but never supply a component's ID. Other columns are ignored,
    and empty input returns no rows.
    """
    clustered = _cluster_documents(documents, config)
    return clustered.selectExpr(
        "key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def keep_one_per_group(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the smallest doc_id, preserving all columns."""
    key_counts = _cluster_documents(documents, config).groupBy("key", "leader").count()
    duplicate_keys = materialise_as_parquet(
        key_counts.filter("key != leader OR count > 1").selectExpr(
            "key", "key = leader AS leads"
        ),
        "copies",
    )
    unique_documents = exclude_by_key(documents, _key(), duplicate_keys)
    duplicate_leader_keys = duplicate_keys.filter("leads").select("key")
    if duplicate_leader_keys.isEmpty():
        return unique_documents
    leader_rows = wrap_with_key(documents, _key()).join(
        duplicate_leader_keys, "key", "left_semi"
    )
    return unique_documents.union(leader_rows.dropDuplicates(["key"]).select("row.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer, setting each bit that is set in over half of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def build_similarity_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Build sparse edges (one, other) between distinct fingerprints, with the same connectivity as all similar pairs."""
    configure_worker_imports(fingerprints.sparkSession)
    bucket_keys = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in config.masks()
    )
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("bucket", F.explode(F.array(*bucket_keys)))
    )
    small_bucket_entries = reduce(
        DataFrame.union, _iter_small_bucket_entries(entries, config)
    )
    members = (
        small_bucket_entries.groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )
    return members.mapInArrow(
        partial(_iter_verified_edges, max_distance=config.max_distance),
        "one bigint, other bigint",
    )


def _iter_small_bucket_entries(
    entries: DataFrame, config: SimHashConfig
) -> Iterator[DataFrame]:
    """Yield (fingerprint, bucket) entries of small, non-singleton buckets, splitting oversized ones until none remain."""
    # More than 2^d fingerprints must vary in more than d bits, so every split reduces the number of varying bits.
    is_oversized = F.col("count") > max(config.max_bucket, 2**config.max_distance)
    while True:
        bucket_counts = materialise_as_parquet(
            entries.groupBy("bucket").count().filter("count > 1"), "buckets"
        )
        yield join_hot_keys(entries, bucket_counts.filter(~is_oversized), "bucket")
        if bucket_counts.filter(is_oversized).isEmpty():
            return
        oversized_entries = materialise_as_parquet(
            join_hot_keys(
                entries, bucket_counts.filter(is_oversized).select("bucket"), "bucket"
            ),
            "crowds",
        )
        entries = _split_oversized_buckets(oversized_entries, config.max_distance + 1)


def _split_oversized_buckets(entries: DataFrame, num_blocks: int) -> DataFrame:
    """Split each bucket's varying bits into blocks and assign every entry to one new bucket per block."""
    varying_bits_sql = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (bit & varying) != 0)"
    mask_sql = f"aggregate(filter({varying_bits_sql}, (bit, rank) -> rank % {num_blocks} = block), 0L, (mask, bit) -> mask | bit)"
    bucket_masks = (
        entries.groupBy("bucket")
        .agg(F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"))
        .selectExpr(
            "bucket",
            f"transform(sequence(0, {num_blocks - 1}), block -> {mask_sql}) AS masks",
        )
    )
    return (
        join_hot_keys(entries, bucket_masks, "bucket")
        .withColumn("mask", F.explode("masks"))
        .selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
    )


def _key() -> Column:
    return row_key("doc_id", "text")


def _cluster_documents(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return (key, fingerprint, leader) per document. Documents with identical fingerprints share one graph node."""
    configure_worker_imports(documents.sparkSession)

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), config.shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprints = documents.select(
        _key(),
        compute_fingerprints(text_or_empty().cast("binary")).alias("fingerprint"),
    )
    fingerprints = materialise_as_parquet(fingerprints, "prints")
    sort_key = F.struct(F.isnull("key.id").alias("unnamed"), "key")
    nodes = materialise_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
        "fingerprints",
    )
    components = connected_components(build_similarity_edges(nodes, config)).toDF(
        "fingerprint", "component"
    )
    members = nodes.join(components, "fingerprint", "left")
    members = materialise_as_parquet(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    component_leaders = members.groupBy("component").agg(
        F.min("rank")["key"].alias("leader")
    )
    fingerprint_leaders = join_hot_keys(members, component_leaders, "component").select(
        "fingerprint", "leader"
    )
    return join_hot_keys(fingerprints, fingerprint_leaders, "fingerprint")


def _iter_verified_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_chunks, num_pending = [], 0
        for pairs in _find_similar_pairs(batch["members"], max_distance):
            edge_chunks.append(pairs)
            num_pending += len(pairs[0])
            if num_pending > _MAX_PENDING_EDGES:
                edge_chunks = [compute_spanning_edges(*np.hstack(edge_chunks))]
                num_pending = 0
        if edge_chunks:
            yield pa.record_batch(
                list(compute_spanning_edges(*np.hstack(edge_chunks))), ["one", "other"]
            )


def _find_similar_pairs(
    buckets: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar pairs within each bucket, comparing members at increasing offsets, vectorised across buckets."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_ends[indices]]
        left = members[indices]
        right = members[indices + offset]
        is_similar = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield left[is_similar], right[is_similar]
