"""Incrementally merge event batches into stored tables without a full rebuild.

Batch IDs must increase. Merges are idempotent: a completed or interrupted batch can be replayed safely.
All batch IDs for a folder must come from one source: either a single stream or the caller.
"""

from collections.abc import Collection
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.functions.dates import truncate_to_week
from weekglass.functions.measures import round_to_cents
from weekglass.operators import marts, quality, sessions
from weekglass.operators.payload import ShopTables
from weekglass.operators.weeks import WEEK_DAYS_SCHEMA, days_per_week
from weekglass.session import run_concurrently
from weekglass.sources.ledger import Change, UpsertTable
from weekglass.sources.schemas import WEEKLY_SEGMENTS_SCHEMA
from weekglass.sources.store import WEEK_PARTITION_COLUMNS, Table


class SessionPartitioning(NamedTuple):
    """The partitioning scheme of a session store. It must not change for the lifetime of the store.

    A late-arriving event can change a session's date but never its ID, so sessions are partitioned into blocks
    of consecutive IDs. Trackers use the start time in seconds as the ID, so each block covers one `span` of time.
    Each batch scans the blocks it touches for matching sessions, so `span` should roughly match the batch
    interval. Block numbers wrap around after `limit` spans. Other ID schemes produce the same result,
    but are slower.
    """

    span: timedelta = timedelta(hours=12)
    limit: int = 4096

    def of_session(self) -> Column:
        """Return the block number for session_id, or -1 for the session of events that have no user."""
        return F.expr(
            f"int(coalesce(pmod(session_id div {int(self.span.total_seconds())}, {self.limit}), -1))"
        )


DEFAULT_PARTITIONING = SessionPartitioning()


class SessionStore:
    """The session table and its weekly aggregate, updated incrementally with each batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: SessionPartitioning = DEFAULT_PARTITIONING,
    ):
        self._block = partitioning.of_session()
        schema = f"{sessions.SUMMARIES_SCHEMA}, block int"
        self._summaries = UpsertTable(
            spark,
            folder,
            "live_sessions",
            schema,
            sessions.SESSION_KEY_COLUMNS,
            ["block"],
        )
        self.weekly = Table(
            spark,
            folder,
            "live_weekly_dimensions",
            WEEKLY_SEGMENTS_SCHEMA,
            WEEK_PARTITION_COLUMNS,
        )

    def read_sessions(self) -> DataFrame:
        """Return the sessions for all events merged so far."""
        return sessions.finalise_sessions(self._summaries.read())

    def read_weeks(self, weeks: Collection[date]) -> DataFrame:
        """Return the sessions in `weeks`, which must not be empty."""
        # The range predicate can be pushed down to file statistics, unlike the exact week filter.
        in_range = F.col("session_date").between(
            min(weeks), max(weeks) + timedelta(days=6)
        )
        return self.read_sessions().filter(
            in_range & truncate_to_week("session_date").isin(*weeks)
        )

    def merge_sessions(self, events: DataFrame, batch_id: int) -> Change:
        """Upsert only the sessions that a batch creates or changes."""

        def merge_summaries(summaries: DataFrame) -> DataFrame:
            return sessions.combine_summaries(summaries).withColumn(
                "block", self._block
            )

        batch_summaries = sessions.summarise_events(events).withColumn(
            "block", self._block
        )
        return self._summaries.upsert(
            batch_summaries, batch_id, merge_summaries, precombined=True
        )

    def merge(self, events: DataFrame, batch_id: int) -> list[date]:
        """Upsert the sessions, recompute the aggregates for their old and new weeks, and return those weeks."""
        before, after = self.merge_sessions(events, batch_id)
        weeks = self.weekly.partitions_of(
            before.unionByName(after).withColumn(
                "week_start", truncate_to_week("session_date")
            )
        )
        if weeks:
            self.weekly.replace_partitions(
                marts.build_weekly_segments(self.read_weeks(weeks)), weeks
            )
        return weeks


class ProductStore:
    """The daily product funnel, partitioned by date and updated incrementally with each batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._days = UpsertTable(
            spark,
            folder,
            "live_product_daily",
            marts.PRODUCT_DAYS_SCHEMA,
            marts.PRODUCT_DAY_KEY,
            ["date"],
        )

    def read(self) -> DataFrame:
        """Return the funnel for all merged events. Sums are stored unrounded, so only the final total is rounded."""
        return self._days.read().withColumn(
            "item_revenue", round_to_cents("item_revenue")
        )

    def merge(self, events: DataFrame, batch_id: int) -> Change:
        """Add a batch to the totals for the dates and products it contains."""
        return self._days.upsert(
            marts.add_product_days(marts.item_lines(events)),
            batch_id,
            marts.add_product_days,
        )


class IncrementalWarehouse:
    """All inputs to the weekly analysis, updated incrementally so the weekly job scans no old events or sessions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: SessionPartitioning = DEFAULT_PARTITIONING,
    ):
        self.sessions = SessionStore(spark, folder, partitioning)
        self.products = ProductStore(spark, folder)
        self._orders = Table(
            spark,
            folder,
            "order_deliveries",
            f"{sessions.ORDERS_SCHEMA}, delivery bigint",
            ("delivery",),
        )
        self._days = Table(
            spark, folder, "live_week_days", WEEK_DAYS_SCHEMA, WEEK_PARTITION_COLUMNS
        )
        self._counts = Table(
            spark,
            folder,
            "live_completeness",
            f"{quality.FIELD_COUNTS_SCHEMA}, week_start date",
            WEEK_PARTITION_COLUMNS,
        )

    def merge(self, events: DataFrame, batch_id: int) -> list[date]:
        """Merge a batch into all tables and return the affected weeks, which may need restating."""
        session_weeks, product_changes = run_concurrently(
            events.sparkSession,
            lambda: self.sessions.merge(events, batch_id),
            lambda: self.products.merge(events, batch_id),
        )
        self._orders.upsert_partitions(
            sessions.build_orders(events).withColumn("delivery", F.lit(batch_id))
        )
        weeks = sorted(
            {
                *session_weeks,
                *self._counts.partitions_of(
                    marts.with_week_start(product_changes.after, "date")
                ),
            }
        )
        if weeks:
            sessions_df = marts.with_week_start(
                self.sessions.read_weeks(weeks), "session_date"
            )
            product_days = self._product_days().filter(F.col("week_start").isin(*weeks))
            self._counts.replace_partitions(
                quality.count_fields(sessions_df, product_days, "week_start"), weeks
            )
            self._days.replace_partitions(
                days_per_week(self.sessions.weekly.read_partitions(weeks)), weeks
            )
        return weeks

    def tables(self) -> ShopTables:
        """Return the tables as of the latest batch."""
        orders = self._orders.read().drop("delivery")
        completeness = quality.merge_field_counts(self._counts.read())
        return ShopTables(
            self.sessions.weekly.read(),
            orders,
            self._product_days(),
            completeness,
            self._days.read(),
        )

    def _product_days(self) -> DataFrame:
        return marts.with_week_start(self.products.read(), "date")
