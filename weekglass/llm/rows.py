"""Shared operator helpers for splitting text into words and joining results back to their input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace, matching `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into an ordered array of words, without normalising them."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a compact, null-safe join key named `key` that distinguishes rows with the same id but different content."""
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    digest = F.xxhash64(
        *(part for name in content_columns for part in (F.isnull(name), F.col(name)))
    )
    return F.struct(F.col(id_column).alias("id"), digest.alias("digest")).alias("key")


def wrap_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Return (key, row), nesting the input columns in the `row` struct to avoid collisions with internal columns."""
    return df.select(key, F.struct("*").alias("row"))


def join_results_by_key(
    df: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Wrap `df` using `wrap_with_key` and join it to the narrow `results` table on `key`.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join builds a hash table from
    each partition of the results and streams the texts without sorting them.
    """
    return wrap_with_key(df, key).join(results.hint("shuffle_hash"), "key", how)


def exclude_by_key(df: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key is not in `excluded`, preserving all columns."""
    return join_results_by_key(
        df, key, excluded.select("key").distinct(), "left_anti"
    ).select("row.*")
