"""Resolve runs to validated or fallback briefs, and prepare the briefs for display.

A *run* is one model's sequence of attempts for one payload; a higher run_no is a later rerun.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.dates import run_id
from weekglass.functions.once import with_pushdown_barrier
from weekglass.operators.fallback import with_fallback_briefs
from weekglass.operators.headlines import build_headline
from weekglass.operators.joins import join_hot_keys
from weekglass.operators.marts import TOTAL
from weekglass.operators.ranking import collect_sorted_list, top_n_per_group
from weekglass.operators.replies import extract_texts
from weekglass.operators.validation import (
    INVALID_NUMBERS_TYPE,
    PASSED,
    count_claims,
    parse_draft_briefs,
    extract_numeric_passages,
    validate_draft,
    with_allowed_numbers,
)
from weekglass.sources.archive import (
    filter_valid_payloads,
    with_sections,
    nullify_malformed_payloads,
)
from weekglass.sources.spread import spread

RUN_KEY = ("payload_id", "model", "run_no")
MAX_ATTEMPTS = 3
MAX_CAVEATS_SHOWN = 5
MAX_RISKS_SHOWN = 5

BRIEF_SCHEMA = """struct<
    headline: string, executive_summary: array<string>,
    what_changed: array<struct<title: string, detail: string, severity: string>>,
    likely_drivers: array<string>, risks: array<string>,
    actions: array<struct<action: string, why: string, owner: string, priority: string, evidence: string>>,
    data_caveats: array<string>
>"""
ATTEMPT_LOG_SCHEMA = f"array<struct<reply_id: bigint, outcome: string, bad_fields: string, invalid: {INVALID_NUMBERS_TYPE}>>"
COST_COLUMN_TYPES = {
    "latency_s": "double",
    "prompt_tokens": "bigint",
    "completion_tokens": "bigint",
}
RUN_COLUMNS = (
    *RUN_KEY,
    "status",
    "attempts",
    "chosen_reply_id",
    "headline",
    "numbers_checked",
    *COST_COLUMN_TYPES,
)


def resolve_runs(replies: DataFrame, archive: DataFrame) -> DataFrame:
    """Determine the outcome of each run in a reply log.

    status is 'validated' if one of the run's first three replies passes every check; that reply becomes the
    brief and later ones are ignored. It is 'fallback' if all three fail. It is 'error', with no brief,
    if the payload is missing or unreadable or if the run stopped early. `reason` holds the cause of the
    error, or 'rejected' for a fallback.

    Replies are aggregated by run before the payload join, so nothing is grouped by payload_id alone.
    """
    drafts = parse_draft_briefs(select_first_replies(spread(replies, *RUN_KEY)))
    draft_struct = F.struct(
        "reply_id", "json_status", "bad_fields", "brief", "passages", *COST_COLUMN_TYPES
    )
    drafts_by_run = drafts.groupBy(*RUN_KEY).agg(
        collect_sorted_list(draft_struct, "position").alias("drafts")
    )
    runs = join_hot_keys(
        drafts_by_run, _extract_payload_context(archive), "payload_id", "left"
    )
    validated = with_pushdown_barrier(
        runs,
        "verdicts",
        F.transform("drafts", lambda draft: validate_draft(draft, F.col("allowed"))),
    )

    status = (
        F.when(F.isnotnull("winner"), "validated")
        .when(
            F.isnotnull("allowed") & (F.array_size("drafts") == MAX_ATTEMPTS),
            "fallback",
        )
        .otherwise("error")
    )
    resolved = validated.withColumn(
        "winner",
        F.expr(f"int(nullifzero(array_position(verdicts.outcome, '{PASSED}')))"),
    )
    resolved = resolved.withColumns(
        {"status": status, "attempts": F.coalesce("winner", F.array_size("drafts"))}
    )
    is_fallback = F.col("status") == "fallback"
    accepted_draft = F.get("drafts", F.col("winner") - 1)
    brief = F.when(is_fallback, F.col("fallback")).otherwise(accepted_draft["brief"])
    numbers_checked = F.when(
        is_fallback, count_claims(extract_numeric_passages(extract_texts("fallback")))
    ).otherwise(F.get("verdicts.numbers_checked", F.col("winner") - 1))
    attempt_log = F.expr(
        "arrays_zip(drafts.reply_id, verdicts.outcome, drafts.bad_fields, verdicts.invalid)"
    ).cast(ATTEMPT_LOG_SCHEMA)
    reason = (
        F.when(F.isnull("saved"), "missing_payload")
        .when(F.isnull("allowed"), "unreadable_payload")
        .when(F.col("status") == "error", "stopped")
        .when(is_fallback, "rejected")
    )
    return resolved.select(
        *RUN_KEY,
        "status",
        reason.alias("reason"),
        F.lit(None).cast("string").alias("call_failure"),
        "attempts",
        accepted_draft["reply_id"].alias("chosen_reply_id"),
        brief["headline"].alias("headline"),
        numbers_checked.alias("numbers_checked"),
        *(
            _sum_attempt_costs(name, data_type)
            for name, data_type in COST_COLUMN_TYPES.items()
        ),
        "site_id",
        "week_start",
        run_id("week_start").alias("run_id"),
        F.expr("bigint(array_size(verdicts[0].invalid)) AS invented_first_try"),
        brief.alias("brief"),
        F.slice(attempt_log, 1, F.col("attempts")).alias("attempt_log"),
        "tracking_flagged",
        "occasions",
        "quality_notes",
    )


def select_first_replies(replies: DataFrame) -> DataFrame:
    """Return each run's first three deduplicated replies with their `position`. Reply text is shuffled once, by run."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("attempt", "reply_id")
    first_replies = replies.withColumn(
        "position", F.dense_rank().over(run_window)
    ).filter(F.col("position") <= MAX_ATTEMPTS)
    is_duplicate = F.lag("position").over(run_window).eqNullSafe(F.col("position"))
    return (
        first_replies.withColumn("is_copy", is_duplicate)
        .filter("NOT is_copy")
        .drop("is_copy")
    )


def _sum_attempt_costs(column: str, data_type: str) -> Column:
    costs_sql = f"slice(drafts.{column}, 1, attempts)"
    return F.expr(
        f"aggregate({costs_sql}, {data_type}(0), (total, one) -> total + zeroifnull(one)) AS {column}"
    )


def _extract_payload_context(archive: DataFrame) -> DataFrame:
    """Extract only the payload fields needed to resolve runs. `allowed` is null for an unreadable payload."""
    sections = ("calendar_events", "anomalies", "products", "data_quality")
    payloads = with_sections(nullify_malformed_payloads(archive), *sections)
    tracking_flags = F.concat(
        "anomalies.risks.check_tracking",
        "anomalies.opportunities.check_tracking",
        "products.high_interest_low_conversion.check_tracking",
    )
    return with_fallback_briefs(with_allowed_numbers(payloads)).select(
        "payload_id",
        "site_id",
        "week_start",
        F.lit(True).alias("saved"),
        "allowed",
        "fallback",
        F.array_contains(tracking_flags, True)
        .eqNullSafe(True)
        .alias("tracking_flagged"),
        F.col("calendar_events.this_week").alias("occasions"),
        F.coalesce("data_quality.notes", F.array()).alias("quality_notes"),
    )


def get_latest_runs(runs: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the latest finished run for each payload and model. An 'error' run never supersedes an earlier run."""
    finished = runs.filter("status != 'error'")
    return top_n_per_group(
        finished, ["payload_id", "model"], [F.desc("run_no"), *tie_breakers], 1
    ).drop("position")


def build_report_caveats(runs: DataFrame) -> DataFrame:
    """Return the caveats displayed under each finished run's brief, numbered from 1."""
    caveats = runs.select(
        "payload_id", "model", F.posexplode(merge_caveats()).alias("place", "caveat")
    )
    return caveats.selectExpr("payload_id", "model", "place + 1 AS position", "caveat")


def merge_caveats() -> Column:
    """Concatenate a run's caveats and its payload's data-quality notes, deduplicated and capped for display."""
    return F.slice(
        F.array_distinct(F.concat("brief.data_caveats", "quality_notes")),
        1,
        MAX_CAVEATS_SHOWN,
    )


def build_week_overview(archive: DataFrame, published: DataFrame) -> DataFrame:
    """Build each week's dashboard overview from its published brief, falling back to its signals if it has none."""
    payloads = with_sections(
        filter_valid_payloads(archive), "kpis", "anomalies"
    ).select(
        "payload_id",
        "site_id",
        "week_start",
        build_headline().alias("signal_headline"),
        F.transform(F.slice("anomalies.risks", 1, MAX_RISKS_SHOWN), _risk_title).alias(
            "risk_titles"
        ),
    )
    return payloads.join(
        published.select("payload_id", "status", "brief"), "payload_id", "left"
    ).selectExpr(
        "payload_id",
        "site_id",
        "week_start",
        "coalesce(status, 'signals') AS origin",
        "coalesce(brief.headline, signal_headline) AS headline",
        "concat_ws('|', coalesce(brief.what_changed.title, risk_titles)) AS changes",
        "zeroifnull(array_size(brief.actions)) AS action_count",
    )


def _risk_title(risk: Column) -> Column:
    segment = F.format_string("(%s: %s)", risk["dimension"], risk["dimension_value"])
    return F.concat_ws(
        " ", risk["metric_label"], F.when(risk["dimension"] != TOTAL, segment)
    )
