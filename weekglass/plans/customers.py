"""Customer queries: purchaser mix, RFM segmentation and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.operators import customers, rfm
from weekglass.operators.profiling import max_event_date
from weekglass.plans.models import complete_weeks, fct_transactions, stg_sessions
from weekglass.sources.inputs import read_events
from weekglass.sources.scratch import checkpoint


def weekly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly purchasers and revenue, split by new and returning customers."""
    return customers.compute_purchaser_mix(fct_transactions(spark, data_dir))


def customer_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the eight purchaser metrics with the previous complete week."""
    return customers.compare_purchasers(
        fct_transactions(spark, data_dir), complete_weeks(spark, data_dir)
    )


def rfm_users(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute each customer's recency, frequency, spend and segment, by default as of the export's last Sunday."""
    last_sunday = F.next_day(
        F.date_sub(max_event_date(read_events(spark, data_dir)), 7), "Sun"
    )
    return rfm.segment_customers_as_of(
        fct_transactions(spark, data_dir), as_of or last_sunday
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the seven RFM segments as of the end of each complete week."""
    return rfm.summarise_segments(
        rfm.segment_customers_weekly(
            fct_transactions(spark, data_dir), complete_weeks(spark, data_dir)
        )
    )


def rfm_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each RFM segment's size since the previous complete week."""
    calendar = checkpoint(complete_weeks(spark, data_dir))
    segments = rfm.summarise_segments(
        rfm.segment_customers_weekly(fct_transactions(spark, data_dir), calendar)
    )
    return rfm.compute_segment_movement(segments, calendar)


def rfm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between RFM segments from one complete week to the next."""
    calendar = checkpoint(complete_weeks(spark, data_dir))
    return rfm.count_segment_transitions(fct_transactions(spark, data_dir), calendar)


def approx_spend_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's high-value spend threshold in a single pass."""
    return rfm.estimate_thresholds(fct_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, purchasers and cumulative value per user for weekly acquisition cohorts."""
    return customers.compute_cohort_retention(stg_sessions(spark, data_dir))
