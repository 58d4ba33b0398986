"""Queries that run each operator on its full input table, reducing large outputs to digests for auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.llm import chat, embeddings, html, packing, quality, simhash, substrings
from weekglass.llm.pii.candidates import GENERATORS
from weekglass.llm.pii.model import default_model
from weekglass.llm.pii.redaction import find_spans
from weekglass.llm.recipe import (
    read_table,
    build_standard_mix,
    build_standard_sequences,
)
from weekglass.llm.rows import split_words
from weekglass.llm.warc.captures import assemble_captures
from weekglass.llm.warc.reader import read_records
from weekglass.llm.warc.writer import write_archives
from weekglass.operators.joins import join_hot_keys
from weekglass.sources.scratch import new_scratch_path, materialise_as_parquet


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).report()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the standard sequences, with a checksum of its token ids."""
    pieces = packing.pieces(
        build_standard_sequences(read_table(spark, data_dir, "documents"))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the bounds for its language and source."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return html.extract_text(read_table(spark, data_dir, "pages"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links (cosine similarity threshold 0.98), group and representative flag."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining words."""
    deduplicated = substrings.deduplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the spans flagged `certain`."""

    def format_spans(column: str) -> Column:
        return F.expr(
            f"array_join(transform({column}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
        )

    pii_spans = find_spans(
        read_table(spark, data_dir, "documents"), default_model(spark)
    )
    certain_kinds = (generator.kind for generator in GENERATORS if generator.certain)
    counts = (
        f"bigint(size(filter(base, x -> x.kind = '{kind}'))) AS n_{kind}"
        for kind in certain_kinds
    )
    return pii_spans.withColumn("base", F.expr("filter(spans, x -> x.certain)")).select(
        "doc_id",
        *map(F.expr, counts),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report how each page was stored using only the archives."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    captures = assemble_captures(
        read_records(archives, with_payloads=False)
    ).selectExpr(
        "bigint(get(metadata, 0).fields['page-id']) AS page_id",
        "coalesce(response.refers_to, capture_id) AS stored_in",
        *(
            f"response.{name}"
            for name in ("record_type", "payload_bytes", "payload_digest", "target_uri")
        ),
        "get(requests, 0).start_line AS request_line",
    )
    captures = materialise_as_parquet(captures, "captures")
    responses = captures.filter("record_type = 'response'")
    payloads = responses.selectExpr(
        "stored_in", "payload_bytes", "payload_digest", "page_id AS holder"
    )
    return join_hot_keys(
        captures.drop("payload_bytes", "payload_digest"), payloads, "stored_in", "left"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', holder, NULL) AS refers_to",
        "target_uri",
        "request_line",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation into a training example from each participant's perspective."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest doc_id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
