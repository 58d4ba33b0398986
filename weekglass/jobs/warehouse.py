"""Build the seven analytics tables from the raw export."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.functions.measures import money_sum
from weekglass.operators import marts, quality, sessions
from weekglass.operators.payload import ShopTables
from weekglass.operators.weeks import WEEK_DAYS_SCHEMA, days_per_week
from weekglass.session import run_concurrently
from weekglass.sources.inputs import read_events
from weekglass.sources.schemas import WEEKLY_SEGMENTS_SCHEMA
from weekglass.sources.scratch import checkpoint_concurrently, materialise_as_parquet
from weekglass.sources.spread import with_small_partitions
from weekglass.sources.store import WEEK_PARTITION_COLUMNS, Table

_PRODUCT_DAYS_SCHEMA = f"{marts.PRODUCT_DAYS_SCHEMA}, week_start date"


class Warehouse:
    """The analytics tables for one shop, stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.sessions = Table(spark, folder, "stg_sessions", sessions.SESSIONS_SCHEMA)
        self.orders = Table(spark, folder, "fct_transactions", sessions.ORDERS_SCHEMA)
        self.users = Table(spark, folder, "dim_users", marts.USERS_SCHEMA)
        self.daily_metrics = Table(
            spark, folder, "mart_daily_metrics", marts.DAILY_METRICS_SCHEMA
        )
        self.product_days = Table(
            spark,
            folder,
            "mart_product_daily",
            _PRODUCT_DAYS_SCHEMA,
            WEEK_PARTITION_COLUMNS,
        )
        self.completeness = Table(
            spark, folder, "dq_field_completeness", quality.COMPLETENESS_SCHEMA
        )
        self.weekly = Table(
            spark,
            folder,
            "mart_weekly_dimensions",
            WEEKLY_SEGMENTS_SCHEMA,
            WEEK_PARTITION_COLUMNS,
        )
        self._week_days = Table(spark, folder, "built_weeks", WEEK_DAYS_SCHEMA)

    def is_built(self) -> bool:
        """Return whether the last build completed, based on built_weeks, which is populated as the final step."""
        return self._week_days.is_complete() and not self._week_days.read().isEmpty()

    def build(self, events: DataFrame, weekly_only: bool = False) -> None:
        """Overwrite the tables: first the three built directly from the export, then those derived from them.

        `weekly_only` skips the users and daily metrics tables, since the weekly analysis reads neither.
        """
        if self._week_days.exists():
            self._week_days.replace(self._week_days.empty())
        events = with_small_partitions(events)
        run_concurrently(
            self.spark,
            lambda: self.sessions.replace(sessions.build_sessions(events)),
            lambda: self.orders.replace(sessions.build_orders(events)),
            lambda: self.product_days.replace(_product_days(events)),
        )
        sessions_df = replace(self.sessions, spark=events.sparkSession).read()
        optional_builds = (
            lambda: self.users.replace(marts.build_users(sessions_df)),
            lambda: self.daily_metrics.replace(marts.build_daily_metrics(sessions_df)),
        )
        run_concurrently(
            self.spark,
            lambda: self.weekly.replace(marts.build_weekly_segments(sessions_df)),
            lambda: self.completeness.replace(
                quality.compute_field_completeness(
                    sessions_df, self.product_days.read()
                )
            ),
            *(() if weekly_only else optional_builds),
        )
        self._week_days.replace(days_per_week(self.weekly.read()).repartition(1))

    def tables(self) -> ShopTables:
        """Return the input tables for the weekly analysis."""
        input_tables = (
            self.weekly,
            self.orders,
            self.product_days,
            self.completeness,
            self._week_days,
        )
        return ShopTables(*(table.read() for table in input_tables))

    def report(self) -> DataFrame:
        """Return row count and revenue per table. Session, user and daily revenue match; weekly is five times that."""
        revenue = money_sum("revenue")
        table_revenues = [
            (self.sessions, revenue),
            (self.orders, revenue),
            (self.users, revenue),
            (self.daily_metrics, revenue),
            (self.product_days, money_sum("item_revenue")),
            (self.completeness, F.lit(None).cast("double")),
            (self.weekly, revenue),
        ]
        summary_dfs = (
            table.read().agg(
                F.lit(table.name).alias("table_name"),
                F.count("*").alias("row_count"),
                total_revenue.alias("revenue"),
            )
            for table, total_revenue in table_revenues
        )
        return reduce(DataFrame.unionByName, summary_dfs)


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Rebuild the tables in `target` from events in a yyyyMMdd date range, and return a summary of each table."""
    warehouse = Warehouse(spark, target)
    warehouse.build(read_events(spark, source, first_day, last_day))
    return warehouse.report()


def build_scratch_tables(events: DataFrame) -> ShopTables:
    """Build only the inputs to the weekly analysis, for an ad hoc run that does not persist a warehouse."""
    sessions_df, orders, product_days = run_concurrently(
        events.sparkSession,
        lambda: materialise_as_parquet(sessions.build_sessions(events), "sessions"),
        lambda: materialise_as_parquet(sessions.build_orders(events), "orders"),
        lambda: materialise_as_parquet(_product_days(events), "product-days"),
    )
    weekly_df, completeness = checkpoint_concurrently(
        events.sparkSession,
        lambda: marts.build_weekly_segments(sessions_df),
        lambda: quality.compute_field_completeness(sessions_df, product_days),
    )
    return ShopTables(
        weekly_df, orders, product_days, completeness, days_per_week(weekly_df)
    )


def _product_days(events: DataFrame) -> DataFrame:
    return marts.with_week_start(marts.build_product_days(events), "date")
