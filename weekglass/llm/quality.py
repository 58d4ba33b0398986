"""Document quality filtering with thresholds fitted to the corpus.

A symbol ratio that is unusual in news is normal in a programming forum, and German words are longer than
English ones. Each signal therefore gets a quantile sketch per language and source, and a document is rejected
if it is an outlier in its group. The thresholds are bounds around the median rather than percentiles, so an
entirely clean group loses no documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.once import bind
from weekglass.llm import sketches
from weekglass.llm.rows import (
    WORD_PATTERN,
    row_key,
    text_or_empty,
    exclude_by_key,
    split_words,
)
from weekglass.sources.scratch import materialise_as_parquet

SYMBOL_PATTERN = r"[#*$%&|<>]"
_START_INDEX_MASK = 2**31 - 1
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts from `compute_text_stats`. `least_spread` is the minimum spread used for its bounds."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    low_is_bad: bool = False

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


@dataclass(frozen=True)
class QualityRules:
    """Filter settings. Bounds are `spreads` spreads from the median; 7 equals Tukey's outer fence on symmetric data.

    A group with fewer than `min_group` eligible documents falls back to the bounds of its language, and a
    language below that size falls back to the corpus-wide bounds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 7.0
    min_group: int = 30
    signals: Sequence[QualitySignal] = (
        QualitySignal("word_length", "word_chars", "n_words", 0.25, low_is_bad=True),
        QualitySignal("symbols", "n_symbols", "n_words", 0.015),
        QualitySignal("capitals", "n_capitals", "word_chars", 0.04),
        QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.06),
        QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.055),
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts, base_failed, kept and rejection reasons for each row of `documents` (doc_id, text, lang, source).

    A document fails the base rules if it is too short or too repetitive. Such documents are always rejected
    and are excluded when fitting the outlier bounds. Bounds are inclusive.

    Null text has no words and therefore fails. A null language or source forms its own group. Duplicate rows
    are all counted and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    results = _apply_quality_rules(documents, rules)
    return results.select(
        F.col("key.id").alias("doc_id"),
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reasons"
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    return exclude_by_key(
        documents, _key(), _apply_quality_rules(documents, rules).filter("NOT kept")
    )


def compute_text_stats(documents: DataFrame) -> DataFrame:
    """Return key, lang, source and full-text counts for each document, without a shuffle."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    texts = documents.select(_key(), "lang", "source", text.alias("text"))
    tokenized = texts.withColumns({"words": split_words(text), "lines": lines})
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("words")),
    }
    return tokenized.select(
        "key",
        "lang",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def fit_outlier_bounds(
    text_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each signal's lower and upper bound, as `fences`, for every `group` (lang, source) in `text_stats`.

    Each task sketches its own rows, and the group sketches are merged into language and corpus sketches,
    so the documents are scanned once and never shuffled.
    """
    eligible = text_stats.filter(~_fails_base_rules(rules))
    signals = [signal.value().alias(signal.name) for signal in rules.signals]
    values = eligible.unpivot(["lang", "source"], signals, "signal", "value")
    scopes = F.expr("""explode(array(
        struct('group' AS level, lang, source),
        struct('language' AS level, lang, NULL AS source),
        struct('corpus' AS level, NULL AS lang, NULL AS source)
    ))""")
    group_sketches = sketches.build_quantile_sketch(
        values, ["lang", "source", "signal"], "value"
    )
    merged = sketches.merge(
        group_sketches.withColumn("scope", scopes), ["scope", "signal"]
    )
    quartiles = sketches.estimate_quantiles(
        merged, ["scope", "signal"], {"lower": 0.25, "median": 0.5, "upper": 0.75}
    )

    bounds = F.struct(
        *(
            _compute_signal_bounds(signal, rules).alias(signal.name)
            for signal in rules.signals
        )
    )
    use_own_bounds = (F.max("count") >= rules.min_group) | (
        F.col("scope.level") == "corpus"
    )
    scope_bounds = materialise_as_parquet(
        quartiles.groupBy("scope").agg(F.when(use_own_bounds, bounds).alias("fences")),
        "fences",
    ).selectExpr(
        "scope.level",
        "struct(scope.lang, scope.source) AS group",
        "struct(scope.lang) AS language",
        "fences",
    )
    language_bounds = scope_bounds.filter("level = 'language'").selectExpr(
        "language", "fences AS language_fences"
    )
    corpus_bounds = scope_bounds.filter("level = 'corpus'").select("fences").scalar()
    return (
        scope_bounds.filter("level = 'group'")
        .join(language_bounds, "language")
        .select(
            "group",
            F.coalesce("fences", "language_fences", corpus_bounds).alias("fences"),
        )
    )


def _key() -> Column:
    return row_key("doc_id", "lang", "source", "text")


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    text_stats = materialise_as_parquet(compute_text_stats(documents), "counts")
    violations = (
        F.when(
            ~signal.value().between(
                *(F.col("fences")[signal.name][bound] for bound in ("low", "high"))
            ),
            signal.name,
        )
        for signal in rules.signals
    )
    reasons = F.when(F.col("base_failed"), F.lit(["base"])).otherwise(
        F.array_compact(F.array(*violations))
    )
    return (
        text_stats.withColumns(
            {
                "group": F.struct("lang", "source"),
                "base_failed": _fails_base_rules(rules),
            }
        )
        .join(fit_outlier_bounds(text_stats, rules), "group", "left")
        .withColumn("reasons", reasons)
        .withColumn("kept", F.size("reasons") == 0)
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _compute_signal_bounds(signal: QualitySignal, rules: QualityRules) -> Column:
    """Compute bounds from the median's distance to the nearer quartile, which tolerates under 50% one-sided outliers."""
    q1, median, q3 = map(F.col, ("lower", "median", "upper"))
    tolerance = rules.spreads * F.greatest(
        F.least(median - q1, q3 - median), F.lit(signal.least_spread)
    )
    low = median - tolerance if signal.low_is_bad else F.lit(0.0)
    return F.max(
        F.when(
            F.col("signal") == signal.name,
            F.struct(low.alias("low"), (median + tolerance).alias("high")),
        )
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams in O(n log n), sorting so that duplicates are adjacent.

    Trigrams are first sorted as packed integers, with a hash in the high bits and the start index in the low
    bits. Only those with a duplicate hash are sorted again by their text, which keeps the result exact.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def find_duplicates(entries: Column, key_fn: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
            def is_duplicate(entry: Column, index: Column) -> Column:
                prev_key, next_key = (
                    key_fn(F.get(sorted_entries, index + offset)) for offset in (-1, 1)
                )
                return (key_fn(entry) == prev_key) | (key_fn(entry) == next_key)

            return F.filter(sorted_entries, is_duplicate)

        return bind(F.sort_array(entries), keep_adjacent_duplicates)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(_START_INDEX_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(F.lit(3), start - F.get(starts, index - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed_trigrams = F.transform(
        starts,
        lambda start: F.xxhash64(*get_trigram(start)).bitwiseAND(~_START_INDEX_MASK)
        + start,
    )
    candidates = F.transform(
        find_duplicates(
            packed_trigrams, lambda packed: packed.bitwiseAND(~_START_INDEX_MASK)
        ),
        unpack_trigram,
    )
    repeated_starts = F.sort_array(
        find_duplicates(candidates, lambda trigram: trigram["text"])["start"]
    )
    return F.when(
        F.size(words) >= 3, bind(repeated_starts, count_covered_words)
    ).otherwise(0)
