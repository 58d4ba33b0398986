"""Score briefs and compare the language models that generated them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.once import bind
from weekglass.functions.text import NOT_SET, SPACE, REDACTED_VALUES, contains_any
from weekglass.operators.briefs import COST_COLUMN_TYPES, RUN_KEY, get_latest_runs
from weekglass.operators.replies import SECTIONS, TRACKING_OWNER, extract_texts
from weekglass.operators.validation import PASSED

SCORES_SCHEMA = """
    payload_id bigint, model string, run_no int, status string, attempts int, first_try_pass boolean,
    invented_numbers_first_try bigint, format_failures int, tracking_flag_respected boolean,
    action_on_placeholder boolean, calendar_used boolean, latency_s double, prompt_tokens bigint,
    completion_tokens bigint
"""


def score_runs(runs: DataFrame) -> DataFrame:
    """Score each finished run on factual accuracy, format compliance and use of context.

    A flag is null when it does not apply, i.e. the payload has no tracking flag or no retail event.
    """
    addresses_tracking = F.array_contains(
        "brief.actions.owner", TRACKING_OWNER
    ) | _concat_section_text("data_caveats").contains("track")
    placeholders = [text.lower() for text in (NOT_SET, *REDACTED_VALUES)]
    return runs.filter("status != 'error'").select(
        *RUN_KEY,
        "status",
        "attempts",
        F.expr(f"attempt_log[0].outcome = '{PASSED}' AS first_try_pass"),
        F.col("invented_first_try").alias("invented_numbers_first_try"),
        F.expr(
            "size(filter(attempt_log, attempt -> attempt.invalid IS NULL)) AS format_failures"
        ),
        F.when(F.col("tracking_flagged"), addresses_tracking).alias(
            "tracking_flag_respected"
        ),
        bind(
            _concat_section_text("actions"),
            lambda prose: contains_any(prose, placeholders),
        ).alias("action_on_placeholder"),
        F.when(
            F.array_size("occasions") > 0,
            bind(_concat_section_text(*SECTIONS), _mentions_retail_event),
        ).alias("calendar_used"),
        *COST_COLUMN_TYPES,
    )


def _concat_section_text(*sections: str) -> Column:
    """Join the strings in the given sections with newlines and lowercase the result."""
    return F.lower(F.array_join(extract_texts("brief", sections)["text"], "\n"))


def _mentions_retail_event(prose: Column) -> Column:
    def is_mentioned(event: Column) -> Column:
        first_word = F.lower(
            F.regexp_extract(event, f"^[^:]*+:{SPACE}*+([^{SPACE}]++)", 1)
        )
        return (first_word != "") & prose.contains(first_word)

    return F.exists("occasions", is_mentioned)


def summarise_models(scores: DataFrame) -> DataFrame:
    """Aggregate scores by model, using the model's latest scored run for each payload."""

    def percent_true(condition: str, name: str) -> Column:
        return F.expr(f"avg(int({condition})) * 100 AS {name}")

    return (
        get_latest_runs(scores)
        .groupBy("model")
        .agg(
            F.count("*").alias("weeks"),
            percent_true("status = 'validated'", "validated_pct"),
            percent_true("first_try_pass", "first_try_pass_pct"),
            F.avg("invented_numbers_first_try").alias("invented_first_try_avg"),
            F.count_if(F.col("status") != "validated").alias("fallbacks"),
            F.sum("format_failures").alias("format_failures"),
            percent_true("tracking_flag_respected", "tracking_flags_respected_pct"),
            F.count_if("action_on_placeholder").alias("actions_on_placeholders"),
            percent_true("calendar_used", "calendar_used_pct"),
            *(F.avg(cost).alias(f"avg_{cost}") for cost in COST_COLUMN_TYPES),
        )
    )


def rank_models(summary: DataFrame) -> DataFrame:
    """Rank models by highest validation rate, then by fewest hallucinated numbers on the first attempt."""
    rank_window = Window.orderBy(
        F.desc("validated_pct"), F.asc_nulls_last("invented_first_try_avg"), "model"
    )
    rank = F.row_number().over(rank_window)
    return summary.select(
        "model",
        rank.alias("model_rank"),
        "weeks",
        "validated_pct",
        "invented_first_try_avg",
        (rank == 1).alias("is_primary"),
    )


def select_published_briefs(runs: DataFrame) -> DataFrame:
    """Return the latest finished runs of the top-ranked model. `runs` is read twice."""
    primary_model = (
        rank_models(summarise_models(score_runs(runs)))
        .filter("is_primary")
        .select("model")
    )
    return get_latest_runs(runs.filter(F.col("model") == primary_model.scalar()))
