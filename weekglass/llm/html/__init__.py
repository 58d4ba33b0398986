"""Layout-aware HTML text extraction: renders all visible text as a text browser would."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.llm.html.layout import render
from weekglass.llm.html.tree import parse
from weekglass.llm.rows import text_or_empty
from weekglass.llm.tasks import configure_worker_imports, slice_batches


def extract_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, title and visible text for each row of `pages` (page_id, url, html), without a shuffle.

    Navigation and footers are visible, so they are kept. Paragraphs are separated by a blank line, list items
    are marked and indented, and the cells of a data table are aligned in columns.

    Null or empty html produces empty text, and a missing title is null. Malformed or truncated markup is
    parsed on a best-effort basis, at any nesting depth. Duplicate rows are preserved, null ids and URLs
    are passed through, other columns are ignored, and empty input returns no rows.
    """
    configure_worker_imports(pages.sparkSession)
    input_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("html"),
    )
    return input_df.mapInArrow(
        _extract_text_batches, "page_id bigint, url string, title string, text string"
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        titles, texts = [], []
        for html in batch["html"].to_pylist():
            page = parse(html.decode(errors="replace"))
            titles.append(page.title)
            texts.append(render(page.body))
        columns = [
            batch["page_id"],
            batch["url"],
            pa.array(titles, pa.string()),
            pa.array(texts, pa.string()),
        ]
        yield pa.record_batch(columns, ["page_id", "url", "title", "text"])
