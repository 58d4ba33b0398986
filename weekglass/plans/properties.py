"""KPI and anomaly queries over pre-aggregated weekly metrics for multiple properties."""

from pyspark.sql import DataFrame, SparkSession

from weekglass.jobs.history import History
from weekglass.operators import anomalies, baselines, kpis
from weekglass.operators.anomalies import (
    SIGNAL_DETAIL_COLUMNS,
    SIGNAL_KEY,
    is_divergence,
)
from weekglass.operators.marts import SEGMENT_KEY
from weekglass.sources.inputs import read_input
from weekglass.sources.scratch import new_scratch_path


def kpi_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight standard rates for each weekly segment row."""
    return kpis.with_rates(_read_property_weeks(spark, data_dir)).select(
        *kpis.PROPERTY_WEEK_KEY, *SEGMENT_KEY, *kpis.RATES
    )


def kpi_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each property's ten headline KPIs with its previous complete week."""
    return kpis.compare_kpis(_read_property_weeks(spark, data_dir))


def funnel_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three funnel steps with the previous complete week and identify the biggest funnel leak."""
    return kpis.compare_funnel(_read_property_weeks(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each week's revenue change into traffic, order rate and order value effects."""
    return kpis.build_revenue_bridge(_read_property_weeks(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top channels, devices, countries and campaigns, with their metric changes."""
    return kpis.get_top_segments(_read_property_weeks(spark, data_dir))


def metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each reported week's metrics in long format and read them back."""
    history = History(spark, new_scratch_path(spark, "history"))
    history.store_snapshots(_read_property_weeks(spark, data_dir))
    return history.snapshots.read()


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly trends for each property's main metrics, relative to their peak values."""
    return kpis.compute_trends(kpis.snapshots(_read_property_weeks(spark, data_dir)))


def metric_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for each segment's weekly metrics against a trailing four-week baseline."""
    score_columns = (
        "current_value",
        "previous_value",
        "baseline_n",
        "baseline_mean",
        "z_score",
        "z_prev",
    )
    return (
        _compute_changes(spark, data_dir)
        .filter(~is_divergence())
        .select(*SIGNAL_KEY, *score_columns)
    )


def anomaly_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric changes that pass the noise filters."""
    change_columns = (
        "change_pct",
        "total_change_pct",
        "gap_vs_total_pts",
        "segment_share_pct",
    )
    return (
        anomalies.filter_candidates(_compute_changes(spark, data_dir))
        .filter(~is_divergence())
        .select(*SIGNAL_KEY, *change_columns)
    )


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the material changes with their severity, before any cap is applied."""
    severity_columns = (
        "change_pct",
        "z_score",
        "z_prev",
        "severity",
        "rule",
        "direction",
        "check_tracking",
    )
    return (
        _grade_anomalies(spark, data_dir)
        .filter(~is_divergence())
        .select(*SIGNAL_KEY, *severity_columns)
    )


def traffic_revenue_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments whose traffic grew without matching revenue growth."""
    detail_columns = (
        "current_value",
        "previous_value",
        "change_pct",
        "sessions_change_pct",
        "segment_share_pct",
        "severity",
    )
    return (
        _grade_anomalies(spark, data_dir)
        .filter(is_divergence())
        .select(*kpis.PROPERTY_WEEK_KEY, *SEGMENT_KEY, *detail_columns)
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect, rank and cap the risks and opportunities for each property and week."""
    return anomalies.detect(_read_property_weeks(spark, data_dir)).select(
        *SIGNAL_KEY, *SIGNAL_DETAIL_COLUMNS
    )


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each property's weekly risks and opportunities by severity."""
    property_weeks = _read_property_weeks(spark, data_dir)
    return anomalies.count_signals(property_weeks, anomalies.detect(property_weeks))


def signal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the metrics that moved in the same direction for two or more consecutive weeks."""
    return anomalies.detect_streaks(_read_property_weeks(spark, data_dir))


def signals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all signals, then return each property's history of critical and warning risks."""
    history = History(spark, new_scratch_path(spark, "history"))
    history.store_signals(_read_property_weeks(spark, data_dir))
    return anomalies.filter_signal_history(history.signals.read())


def _read_property_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "property_weeks")


def _compute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.compute_changes(_read_property_weeks(spark, data_dir))


def _grade_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.classify_signals(
        anomalies.filter_candidates(_compute_changes(spark, data_dir))
    )
