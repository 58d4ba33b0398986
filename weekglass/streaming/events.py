"""Build sessions, orders and the product funnel from a stream of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weekglass.jobs.incremental import (
    DEFAULT_PARTITIONING,
    IncrementalWarehouse,
    ProductStore,
    SessionPartitioning,
    SessionStore,
)
from weekglass.operators.sessions import ORDERS_SCHEMA, build_orders
from weekglass.sources.store import Table
from weekglass.streaming.feeds import merge_batches, build_stream_writer


def keep_sessions(
    events: DataFrame,
    target: str,
    every: str | None = None,
    blocks: SessionPartitioning = DEFAULT_PARTITIONING,
) -> StreamingQuery:
    """Start a streaming query that updates the sessions in a `SessionStore`."""
    store = SessionStore(events.sparkSession, target, blocks)
    return merge_batches(events, store.merge_sessions, target, "sessions", every)


def keep_product_days(
    events: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates a `ProductStore`."""
    return merge_batches(
        events,
        ProductStore(events.sparkSession, target).merge,
        target,
        "product_daily",
        every,
    )


def keep_warehouse(
    events: DataFrame,
    target: str,
    every: str | None = None,
    blocks: SessionPartitioning = DEFAULT_PARTITIONING,
) -> StreamingQuery:
    """Start a streaming query that updates an entire `IncrementalWarehouse`. Use it instead of the per-table streams."""
    return merge_batches(
        events,
        IncrementalWarehouse(events.sparkSession, target, blocks).merge,
        target,
        "warehouse",
        every,
    )


def order_table(spark: SparkSession, target: str) -> Table:
    """Return the table that `append_orders` writes to."""
    return Table(
        spark, target, "live_transactions", ORDERS_SCHEMA, ("transaction_date",)
    )


def append_orders(
    events: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append purchases, partitioned by transaction date. The file sink's commit log guarantees exactly-once writes."""
    table = order_table(events.sparkSession, target)
    writer = build_stream_writer(build_orders(events), target, "transactions", every)
    return (
        writer.format(table.file_format)
        .partitionBy(*table.partition_by)
        .start(table.path)
    )
