"""Queries that validate, score and publish briefs from saved payloads and logged model replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.functions import json_text
from weekglass.functions.numbers import (
    extract_allowed_numbers,
    strip_dates,
    parse_numbers,
)
from weekglass.jobs.briefs import (
    AuditTrail,
    BriefStore,
    ModelEvaluation,
    read_logged_runs,
    scan_payloads,
)
from weekglass.jobs.failures import FailureLog
from weekglass.operators import briefs, evaluation, replies, validation
from weekglass.operators.fallback import with_fallback_briefs
from weekglass.operators.headlines import build_headline
from weekglass.sources.archive import (
    filter_valid_payloads,
    with_sections,
    nullify_malformed_payloads,
)
from weekglass.sources.inputs import read_input
from weekglass.sources.scratch import checkpoint, new_scratch_path
from weekglass.sources.spread import spread


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract key metrics from each archived payload, flagging and quarantining malformed payloads."""
    return scan_payloads(spark, data_dir, new_scratch_path(spark, "payload-scan"))


def weekly_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-line headline for each saved week."""
    payloads = with_sections(_read_payloads(spark, data_dir), "kpis", "anomalies")
    return payloads.select(
        "payload_id", "site_id", "week_start", build_headline().alias("headline")
    )


def allowed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbers that a brief may quote from each payload."""
    return _read_payloads(spark, data_dir).select(
        "payload_id", F.explode(extract_allowed_numbers("payload_json")).alias("value")
    )


def fallback_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text fields of each payload's rule-based fallback brief, excluding actions."""
    sections = tuple(name for name in replies.SECTIONS if name != "actions")
    return with_fallback_briefs(_read_payloads(spark, data_dir)).select(
        "payload_id", F.inline(replies.extract_texts("fallback", sections))
    )


def fallback_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payload's top risks into actions with an owner and a priority."""
    fallbacks = with_fallback_briefs(_read_payloads(spark, data_dir))
    actions = fallbacks.select(
        "payload_id", F.posexplode("fallback.actions").alias("position", "item")
    )
    return actions.select("payload_id", "position", "item.*")


def reply_json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON object from each reply, or report why extraction failed."""
    return replies.extract_json_objects(
        _read_replies(spark, data_dir), "raw_text"
    ).select(
        "reply_id",
        F.col("json_status").alias("status"),
        F.array_join(F.sort_array(json_text.member_names("marked_object")), ",").alias(
            "member_names"
        ),
        json_text.unmark("marked_object").alias("object_json"),
    )


def brief_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every text field in the normalised briefs with its path."""
    return replies.with_normalised_briefs(_read_replies(spark, data_dir)).select(
        "reply_id", F.inline(replies.extract_texts("brief"))
    )


def brief_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw and normalised value of every owner, priority and severity."""
    return replies.list_normalised_terms(
        replies.with_normalised_briefs(_read_replies(spark, data_dir))
    )


def brief_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each normalised brief against the schema and list its invalid sections."""
    drafts = replies.with_normalised_briefs(_read_replies(spark, data_dir)).filter(
        "json_status = 'ok'"
    )
    return drafts.selectExpr("reply_id", "bad_fields = '' AS valid", "bad_fields")


def number_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every number from the briefs, excluding dates and years."""
    return brief_texts(spark, data_dir).select(
        "reply_id", "path", F.inline(parse_numbers(strip_dates("text")))
    )


def number_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the numbers in each well-formed brief that are not found in its payload."""
    return _load_checked_replies(spark, data_dir).selectExpr(
        "reply_id",
        "payload_id",
        "numbers_checked",
        "bigint(size(invalid)) AS invalid_count",
        "array_join(sort_array(invalid.token), '|') AS invalid_tokens",
        "size(invalid) = 0 AS passed",
    )


def invented_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each number not found in the payload, with its path and surrounding text, as retry feedback."""
    return _load_checked_replies(spark, data_dir).select(
        "reply_id", "payload_id", F.inline("invalid")
    )


def generate_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and store one brief per logged run: the first valid reply, otherwise the fallback."""
    return BriefStore(spark, new_scratch_path(spark, "briefs")).store(
        checkpoint(read_logged_runs(spark, data_dir))
    )


def brief_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each completed run on invented numbers, format, tracking flags, placeholders and calendar events."""
    return evaluation.score_runs(read_logged_runs(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scores of all runs and summarise them by model."""
    return _load_evaluation(spark, data_dir).summarise()


def pick_primary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by their stored scores and record the primary model, whose briefs are published."""
    return _load_evaluation(spark, data_dir).choose_primary()


def insight_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the initial runs, then the reruns, and return the resulting audit trail."""
    runs = checkpoint(read_logged_runs(spark, data_dir).drop("brief", "attempt_log"))
    audit_trail = AuditTrail(spark, new_scratch_path(spark, "audit"))
    audit_trail.apply(runs.filter("run_no <= 1"))
    audit_trail.apply(runs.filter("run_no > 1"))
    return audit_trail.records.read()


def failed_brief_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why runs failed and which need a rerun.

    Runs are loaded in three batches: one model's initial runs, the other models' initial runs, then the reruns.
    """
    runs = checkpoint(read_logged_runs(spark, data_dir).drop("brief"))
    is_first_run = F.col("run_no") <= 1
    is_first_model = F.col("model") == runs.agg(F.min("model")).first()[0]
    failure_log = FailureLog(spark, new_scratch_path(spark, "failures"))
    for batch_filter in (
        is_first_run & is_first_model,
        is_first_run & ~is_first_model,
        ~is_first_run,
    ):
        failure_log.record(runs.filter(batch_filter))
    return failure_log.read().drop("messages")


def report_caveats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each current brief's caveats, followed by its payload's data quality notes."""
    return briefs.build_report_caveats(
        briefs.get_latest_runs(read_logged_runs(spark, data_dir))
    )


def brief_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each current brief as an HTML page with KPIs, the site's full revenue history and caveats."""
    archive = read_input(spark, data_dir, "saved_payloads")
    pages = BriefStore(spark, new_scratch_path(spark, "reports")).store_reports(
        read_logged_runs(spark, data_dir), archive
    )
    return pages.drop("caveats")


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_payloads(read_input(spark, data_dir, "saved_payloads"))


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    reply_log = read_input(spark, data_dir, "brief_replies")
    return spread(
        reply_log.select("reply_id", "payload_id", "raw_text"), "reply_id"
    ).dropDuplicates(["reply_id"])


def _load_checked_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    reply_payload_ids = (
        read_input(spark, data_dir, "brief_replies").select("payload_id").distinct()
    )
    archive = read_input(spark, data_dir, "saved_payloads").join(
        reply_payload_ids, "payload_id", "left_semi"
    )
    payloads_with_numbers = validation.with_allowed_numbers(
        nullify_malformed_payloads(archive)
    )
    return validation.review_replies(
        _read_replies(spark, data_dir), payloads_with_numbers
    ).filter("invalid IS NOT NULL")


def _load_evaluation(spark: SparkSession, data_dir: str) -> ModelEvaluation:
    model_evaluation = ModelEvaluation(spark, new_scratch_path(spark, "evaluation"))
    model_evaluation.store_scores(read_logged_runs(spark, data_dir))
    return model_evaluation
