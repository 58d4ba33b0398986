"""Detect and redact PII in documents using a span model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.once import bind
from weekglass.llm.pii.candidates import PII_KINDS, generate_candidates
from weekglass.llm.pii.model import SpanModel
from weekglass.llm.rows import join_results_by_key, row_key, text_or_empty
from weekglass.operators.joins import join_hot_keys
from weekglass.sources.scratch import materialise_as_parquet

_BLOCK_CHARS = 1024


def find_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return doc_id and `spans` for each row of `documents` (doc_id, text), sorting spans by start, then PII_KINDS order.

    Each span has a start and exclusive end in code points, a kind, a probability, and a `certain` flag, set when
    the format alone identifies it as PII. Certain spans are always kept, even if they overlap. Other spans are
    kept if the model selects them and they are not contained in another kept span.

    Null text is treated as empty and has no spans. Duplicate rows each produce a result, null doc_ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    span = F.struct("start", "rank", "end", "kind", "probability", "certain")
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda x: x.dropFields("rank")
    )
    spans_by_key = (
        _select_spans(documents, model).groupBy("key").agg(sorted_spans.alias("spans"))
    )
    joined = join_hot_keys(documents.select(_key()), spans_by_key, "key", "left")
    return joined.selectExpr("key.id AS doc_id", "coalesce(spans, array()) AS spans")


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span from `find_spans` with a marker such as [EMAIL], preserving all rows and columns.

    Overlapping spans are merged and use the first span's marker. Text without spans, including null, is unchanged.
    """
    priority_window = _span_priority_window()
    prev_max_end = F.max("end").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (prev_max_end <= F.col("start")),
        F.struct("start", "kind"),
    )
    merged_spans = (
        _select_spans(documents, model)
        .withColumn("opener", group_start)
        .withColumn("opener", F.max("opener").over(priority_window))
        .groupBy("key", "opener")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("opener.*", "end"))).alias("spans"))
    )
    joined = join_results_by_key(
        documents, _key(), materialise_as_parquet(merged_spans, "redactions"), "left"
    )
    text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
        _replace_spans_with_markers(F.col("row.text"), F.col("spans"))
    )
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _key() -> Column:
    return row_key("doc_id", "text")


def _span_priority_window() -> Window:
    return Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.desc("certain"), "generator"
    )


def _select_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    selected = model.judged(
        generate_candidates(documents.select(_key(), text_or_empty().alias("text")))
    ).filter("selected")
    prev_max_end = F.max("end").over(
        _span_priority_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        selected.withColumns(
            {
                "reached": prev_max_end,
                "rank": F.array_position(F.lit(list(PII_KINDS)), F.col("kind")),
            }
        )
        .filter("certain OR reached IS NULL OR reached < end")
        .select(
            "key", "start", "end", "rank", "kind", "generator", "probability", "certain"
        )
    )


def _replace_spans_with_markers(text: Column, spans: Column) -> Column:
    """Replace spans with markers, splitting the text into short blocks because UTF-8 indexing scans from the start."""

    def redact_blocks(blocks: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            start = F.zeroifnull(F.get(spans, index - 1)["end"])
            first_block, last_block = (
                F.floor(offset / _BLOCK_CHARS).cast("int")
                for offset in (start, span["start"])
            )
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            prefix = F.substring(
                block_text,
                (start % _BLOCK_CHARS + 1).cast("int"),
                (span["start"] - start).cast("int"),
            )
            return F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]"))

        return F.array_join(F.transform(spans, build_segment), "")

    suffix = F.substr(text, (F.element_at(spans, -1)["end"] + 1).cast("int"))
    return F.concat(
        bind(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
            redact_blocks,
        ),
        suffix,
    )
