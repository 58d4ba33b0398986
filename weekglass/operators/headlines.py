"""Headlines and summary metrics for archived payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.measures import format_signed_percent
from weekglass.functions.once import bind
from weekglass.functions.text import look_up, index_in
from weekglass.operators.anomalies import SEVERITIES
from weekglass.operators.joins import join_hot_keys
from weekglass.operators.marts import TOTAL
from weekglass.sources.archive import (
    get_latest_weeks,
    with_sections,
    nullify_malformed_payloads,
)

# Headline tags and templates.
RISK_TAGS = {"critical": "CRITICAL RISK", "warning": "WARNING", "watch": "WATCH"}
UPSIDE_TAGS = {
    "critical": "MAJOR UPSIDE",
    "warning": "NOTABLE UPSIDE",
    "watch": "UPSIDE",
}
SIGNAL_HEADLINE = "%s: %s %s vs previous week"
STABLE_HEADLINE = "Stable week: revenue %s vs previous week"
REVERSION_NOTE = "(returning to normal after an unusual week)"
TRACKING_NOTE = "- check tracking before acting"


def build_headline() -> Column:
    """Build a headline for the week's most severe signal from the `anomalies` and `kpis` sections. Risks win ties."""
    risk = F.get("anomalies.risks", 0)
    upside = F.get("anomalies.opportunities", 0)
    use_upside = risk.isNull() | (
        index_in(upside["severity"], SEVERITIES)
        < index_in(risk["severity"], SEVERITIES)
    )
    top_signal = F.when(
        use_upside, upside.withField("tag", look_up(upside["severity"], UPSIDE_TAGS))
    ).otherwise(risk.withField("tag", look_up(risk["severity"], RISK_TAGS)))
    stable_headline = F.format_string(
        STABLE_HEADLINE, format_signed_percent(F.col("kpis.revenue.change_pct"))
    )
    return F.coalesce(bind(top_signal, _format_signal_headline), stable_headline)


def _format_signal_headline(signal: Column) -> Column:
    parts = (
        F.format_string(
            SIGNAL_HEADLINE,
            signal["tag"],
            signal["metric_label"],
            format_signed_percent(signal["change_pct"]),
        ),
        F.when(
            signal["dimension"] != TOTAL,
            F.format_string("[%s: %s]", signal["dimension"], signal["dimension_value"]),
        ),
        F.when(signal["rule"] == "reverting_to_baseline", REVERSION_NOTE),
        F.when(signal["check_tracking"], TRACKING_NOTE),
    )
    return F.when(signal.isNotNull(), F.concat_ws(" ", *parts))


def with_summary_metrics(payloads: DataFrame) -> DataFrame:
    """Add run summary columns derived from the `calendar_events`, `kpis` and `anomalies` sections."""
    return payloads.withColumn("headline", build_headline()).selectExpr(
        "*",
        "kpis.revenue.current AS revenue",
        "kpis.revenue.change_pct AS revenue_change_pct",
        "try_cast(kpis.sessions.current AS bigint) AS sessions",
        "kpis.conversion_rate.current AS conversion_rate",
        *(
            f"zeroifnull(anomalies.counts.risks.{severity}) AS n_{severity}"
            for severity in SEVERITIES
        ),
        " + ".join(
            f"zeroifnull(anomalies.counts.opportunities.{severity})"
            for severity in SEVERITIES
        )
        + " AS upside_signals",
        "array_join(calendar_events.this_week, ', ') AS events",
    )


def scan_archive(archive: DataFrame) -> DataFrame:
    """Return one typed summary row per payload. Malformed payloads are kept, with null metrics."""
    validated = nullify_malformed_payloads(archive).withColumn(
        "readable", F.isnotnull("payload_json")
    )
    return with_summary_metrics(
        with_sections(validated, "calendar_events", "kpis", "funnel", "anomalies")
    ).select(
        "payload_id",
        "site_id",
        "week_start",
        "readable",
        "revenue",
        "revenue_change_pct",
        "sessions",
        "conversion_rate",
        F.col("funnel.biggest_leak.step").alias("biggest_leak"),
        F.array_size("anomalies.risks").alias("risks"),
        F.array_size("anomalies.opportunities").alias("opportunities"),
    )


def flag_latest(summaries: DataFrame) -> DataFrame:
    """Flag each site's latest valid payload in the output of `scan_archive`. The input is read twice."""
    latest_weeks = get_latest_weeks(summaries.filter("readable")).withColumnRenamed(
        "week_start", "latest_week"
    )
    metadata_columns = summaries.columns[:4]
    metric_columns = summaries.columns[4:]
    return join_hot_keys(summaries, latest_weeks, "site_id", "left").select(
        *metadata_columns,
        F.expr("readable AND week_start = latest_week AS is_latest"),
        *metric_columns,
    )
