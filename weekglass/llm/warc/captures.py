"""Transaction assembly: group the records of each fetch into one nested row, even if they span multiple files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.operators.joins import join_hot_keys
from weekglass.sources.scratch import materialise_as_parquet

CAPTURE_TYPES = ("response", "revisit", "resource")
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")
_IDENTITY_COLUMNS = (
    "path",
    "number",
    "record_id",
    "record_type",
    "target_uri",
    "date",
    "refers_to",
)
_DETAIL_COLUMNS = (
    *_IDENTITY_COLUMNS,
    "start_line",
    "fields",
    "error",
    *_PAYLOAD_COLUMNS,
)


def assemble_captures(records: DataFrame, max_companions: int = 1000) -> DataFrame:
    """Group the output of `read_records` into one row per capture (a response, revisit or resource record).

    Returns capture_id (its record ID), part, `response` (the capture record, including refers_to), and its
    companion records as arrays in file order: `requests`, and `metadata` for all other types. A companion belongs
    to a capture if either references the other in WARC-Concurrent-To, or if it references a directly linked companion.

    Orphan records and records without an ID are kept as separate rows with a null response or capture_id.
    Duplicate records are deduplicated. A capture with more than `max_companions` companions is split across
    multiple rows, with the response in part 0.
    """
    node = F.coalesce("record_id", F.concat_ws("#", "path", "number")).alias("node")
    is_capture = F.coalesce(
        F.col("record_type").isin(*CAPTURE_TYPES), F.lit(False)
    ).alias("is_capture")
    records = materialise_as_parquet(
        records.select(node, is_capture, "concurrent_to", *_DETAIL_COLUMNS), "records"
    )

    # Only part 0 shares its capture's join key, so other parts don't match the response. Payloads are shuffled only once.
    responses = _deduplicate_records(records.filter("is_capture")).withColumnRenamed(
        "record", "response"
    )
    join_key = F.concat_ws(" part ", "capture", F.nullifzero("part"))
    related_records = _collect_related_records(records, max_companions).withColumn(
        "node", join_key
    )
    return responses.join(related_records, "node", "full").selectExpr(
        "coalesce(response.record_id, owner) AS capture_id",
        "zeroifnull(part) AS part",
        "response",
        "coalesce(requests, array()) AS requests",
        "coalesce(metadata, array()) AS metadata",
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one (node, record) row per node, preferring the first copy without an error."""
    preferred_record = F.min_by(
        F.struct(*_DETAIL_COLUMNS), F.struct("error", "path", "number")
    )
    return records.groupBy("node").agg(preferred_record.alias("record"))


def _collect_related_records(records: DataFrame, max_companions: int) -> DataFrame:
    """Collect requests and metadata per capture and part. A record with no `owner` is treated as its own capture."""
    parent_captures = materialise_as_parquet(
        _resolve_parent_captures(records), "owners"
    )
    num_parts = F.ceil(F.col("count") / max_companions).alias("parts")
    oversized_captures = materialise_as_parquet(
        parent_captures.groupBy("capture")
        .count()
        .select("capture", num_parts)
        .filter("parts > 1"),
        "crowded",
    )
    part = F.pmod(F.xxhash64("node"), "parts").alias("part")
    part_assignments = parent_captures.join(
        oversized_captures, "capture", "left"
    ).select("node", "capture", part)
    file_order_comparator = (
        "(one, other) -> if((one.path, one.number) < (other.path, other.number), -1, 1)"
    )
    return (
        _deduplicate_records(records.filter("NOT is_capture"))
        .join(part_assignments, "node", "left")
        .groupBy(
            F.coalesce("capture", "node").alias("capture"),
            F.zeroifnull("part").alias("part"),
        )
        .agg(
            F.expr(
                f"array_sort(collect_list(record), {file_order_comparator}) AS members"
            ),
            F.max("capture").alias("owner"),
        )
        .withColumn(
            "requests",
            F.expr("filter(members, member -> member.record_type <=> 'request')"),
        )
        .withColumn(
            "metadata",
            F.expr("filter(members, member -> NOT member.record_type <=> 'request')"),
        )
    )


def _resolve_parent_captures(records: DataFrame) -> DataFrame:
    """Return (node, capture) pairs mapping each companion record to every capture it belongs to."""
    references = records.select(
        "node", "is_capture", F.explode("concurrent_to").alias("named")
    )
    companion_references = references.filter("NOT is_capture").select("node", "named")
    targets = records.selectExpr(
        "node AS named", "is_capture AS names_capture"
    ).distinct()
    direct_links = (
        join_hot_keys(references, targets, "named")
        .filter("is_capture != names_capture")
        .selectExpr(
            "if(is_capture, named, node) AS node",
            "if(is_capture, node, named) AS capture",
        )
        .distinct()
    )
    indirect_links = join_hot_keys(
        companion_references, direct_links.toDF("named", "capture"), "named"
    ).select("node", "capture")
    return direct_links.union(indirect_links).distinct()
