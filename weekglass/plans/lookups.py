"""Queries that answer dashboard requests and assistant questions from saved results."""

from pyspark.sql import DataFrame, SparkSession

from weekglass.jobs.assistant import audit_logged_turns
from weekglass.jobs.briefs import read_published_briefs
from weekglass.operators import assistant, briefs, lookups
from weekglass.sources.archive import filter_valid_payloads
from weekglass.sources.inputs import read_input
from weekglass.sources.scratch import new_scratch_path


def asof_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's free-form date to a saved week."""
    requests = (
        read_input(spark, data_dir, "lookup_requests")
        .select("request_id", "site_id", "week_text")
        .distinct()
    )
    resolved = lookups.resolve_weeks(
        requests, filter_valid_payloads(_read_archive(spark, data_dir))
    )
    return resolved.select("request_id", "match_kind", "week_start", "payload_id")


def get_week_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for a week's KPIs, funnel and retail calendar events."""
    return _answer_lookup_requests(spark, data_dir, "get_week_kpis")


def get_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for a site's revenue, risk counts and headlines over its full history."""
    return _answer_lookup_requests(spark, data_dir, "get_revenue_trend")


def get_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for saved anomaly signals."""
    return _answer_lookup_requests(spark, data_dir, "get_anomalies")


def get_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for a week's channels, devices, countries or campaigns."""
    return _answer_lookup_requests(spark, data_dir, "get_segments")


def get_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for a week's purchaser mix and customer segments."""
    return _answer_lookup_requests(spark, data_dir, "get_customers")


def get_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for a week's product lists."""
    return _answer_lookup_requests(spark, data_dir, "get_products")


def get_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests for a week's brief from the primary model."""
    return _answer_lookup_requests(
        spark, data_dir, "get_brief", read_published_briefs(spark, data_dir)
    )


def week_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each week's dashboard overview from its published brief, falling back to its signals."""
    return briefs.build_week_overview(
        _read_archive(spark, data_dir), read_published_briefs(spark, data_dir)
    )


def assistant_plan_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid tool calls that the model planned for each question, with resolved weeks."""
    turns = read_input(spark, data_dir, "assistant_turns")
    return assistant.plan_calls(
        turns, filter_valid_payloads(_read_archive(spark, data_dir))
    ).drop("site_id", "payload_id")


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each logged question, store it with the retrieved data and return its outcome."""
    audited_turns = audit_logged_turns(
        spark, data_dir, new_scratch_path(spark, "assistant")
    )
    return audited_turns.select(
        "turn_id", "status", "calls", "attempts", "answer", "numbers_checked"
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "saved_payloads")


def _answer_lookup_requests(
    spark: SparkSession, data_dir: str, tool: str, published: DataFrame | None = None
) -> DataFrame:
    return lookups.answer_requests(
        tool,
        read_input(spark, data_dir, "lookup_requests"),
        _read_archive(spark, data_dir),
        published,
    )
