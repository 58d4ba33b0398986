"""Queries that build the shop's weekly report from raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.jobs.warehouse import build_scratch_tables
from weekglass.jobs.weekly import WeeklyAnalysis
from weekglass.operators import anomalies, kpis, weeks
from weekglass.operators.joins import join_weeks
from weekglass.operators.marts import SEGMENT_KEY, TOTAL, build_weekly_segments
from weekglass.plans.models import complete_weeks, mart_weekly_dimensions, stg_sessions
from weekglass.session import rebind_to_session
from weekglass.sources.archive import with_sections
from weekglass.sources.inputs import read_events, read_input
from weekglass.sources.scratch import checkpoint, new_scratch_path
from weekglass.sources.spread import with_small_partitions


def weekly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each headline KPI with the previous complete week."""
    totals = build_weekly_segments(stg_sessions(spark, data_dir), [TOTAL])
    return kpis.compare_kpis(kpis.with_default_property_id(totals)).drop("property_id")


def calendar_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the retail calendar events in each reported week and its comparison week."""
    occasions = weeks.with_occasions(
        complete_weeks(spark, data_dir), read_input(spark, data_dir, "retail_calendar")
    )
    return occasions.withColumns(
        {name: F.array_join(name, ", ") for name in ("this_week", "previous_week")}
    )


def weekly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's ranked risks and opportunities with display labels."""
    segments = checkpoint(
        with_small_partitions(mart_weekly_dimensions(spark, data_dir))
    )
    signals = anomalies.detect(
        kpis.with_default_property_id(rebind_to_session(spark, segments))
    )
    return signals.select(
        "week_start",
        *SEGMENT_KEY,
        "metric",
        *anomalies.SIGNAL_DETAIL_COLUMNS,
        "metric_label",
        "change_abs",
        "in_payload"
    )


def weekly_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each reported week's payload and return it with summary fields parsed from the JSON."""
    analysis = WeeklyAnalysis(spark, data_dir, new_scratch_path(spark, "payloads"))
    payloads = analysis.write_payloads(
        build_scratch_tables(read_events(spark, data_dir))
    )
    return with_sections(
        payloads, "run", "kpis", "funnel", "anomalies", "channels", "products"
    ).selectExpr(
        "week_start",
        "date(run.previous_week_start) AS previous_week_start",
        "kpis.revenue.current AS revenue",
        "funnel.biggest_leak.step AS biggest_leak",
        "size(anomalies.risks) AS risks",
        "size(anomalies.opportunities) AS opportunities",
        "get(channels, 0).name AS top_channel",
        "get(products.top_gainers, 0).item_name AS top_gainer",
        "payload_json",
    )


def replay_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reported weeks and return the summary with unrounded revenue change and conversion rate."""
    analysis = WeeklyAnalysis(spark, data_dir, new_scratch_path(spark, "replay"))
    analysis.run("replay")
    summary = analysis.history.read_summary()
    unrounded_rates = (
        kpis.compare_kpis(
            kpis.with_default_property_id(analysis.warehouse.weekly.read())
        )
        .groupBy("week_start")
        .agg(
            F.expr(
                "max(change_pct) FILTER (WHERE metric = 'revenue') AS revenue_change_pct"
            ),
            F.expr(
                "max(current_value) FILTER (WHERE metric = 'conversion_rate') AS conversion_rate"
            ),
        )
    )
    return join_weeks(
        summary.drop("revenue_change_pct", "conversion_rate"), unrounded_rates
    ).select(*summary.columns)
