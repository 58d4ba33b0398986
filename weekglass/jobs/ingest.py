"""Ingest events into a date-partitioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.functions.events import purchase_revenue
from weekglass.functions.measures import money_sum
from weekglass.functions.text import to_safe_folder_name
from weekglass.session import run_concurrently
from weekglass.sources.inputs import filter_date_range
from weekglass.sources.schemas import WEB_EVENTS_SCHEMA
from weekglass.sources.scratch import materialise_as_parquet
from weekglass.sources.shards import LOADED, parse_lines
from weekglass.sources.spread import spread
from weekglass.sources.store import Table

# Matches the input table name, so every other job can use a load's target as its data folder.
EVENT_TABLE = "web_events.parquet"


def write_partitioned_by_day(events: DataFrame, target: str) -> Table:
    """Write a full export to the by_day data folder, partitioned by event_date to enable partition pruning."""
    table = Table(
        events.sparkSession,
        target,
        f"by_day/{EVENT_TABLE}",
        WEB_EVENTS_SCHEMA,
        ("event_date",),
    )
    table.replace(events)
    return table


def compute_daily_volumes(
    table: Table, first_day: str | None, last_day: str | None
) -> DataFrame:
    """Count events, distinct users, parameter entries and line items for each stored day in a date range."""
    return (
        filter_date_range(table.read(), first_day, last_day)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_pseudo_id").alias("users"),
            F.zeroifnull(F.sum(F.array_size("event_params.key"))).alias(
                "param_entries"
            ),
            F.zeroifnull(F.sum(F.array_size("items.quantity"))).alias("item_lines"),
        )
    )


class ShardLoader:
    """Loads daily JSON shards into an event table and writes rejected lines to a quarantine table.

    Both tables are partitioned by shard, so reloading a shard overwrites the data from its previous load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        shard_schema = "shard string, shard_folder string"
        self.spark = spark
        self.events = Table(
            spark,
            folder,
            EVENT_TABLE,
            f"{WEB_EVENTS_SCHEMA}, {shard_schema}",
            ("event_date", "shard_folder"),
        )
        self.quarantine = Table(
            spark,
            folder,
            "quarantined_lines",
            f"line_id bigint, raw_line string, outcome string, {shard_schema}",
            ("shard_folder",),
        )

    def load(self, lines: DataFrame) -> None:
        """Load the lines of one or more complete shards, parsing them once for both tables."""
        is_loaded = F.col("outcome") == LOADED
        parsed_df = parse_lines(spread(lines)).select(
            "line_id",
            "shard",
            to_safe_folder_name("shard").alias("shard_folder"),
            "outcome",
            F.when(~is_loaded, F.col("raw_line")).alias("raw_line"),
            "event.*",
        )
        parsed_df = materialise_as_parquet(parsed_df, "parsed-lines")
        shards = self.quarantine.partitions_of(parsed_df)
        run_concurrently(
            self.spark,
            lambda: self.events.replace_partitions(parsed_df.filter(is_loaded), shards),
            lambda: self.quarantine.replace_partitions(
                parsed_df.filter(~is_loaded), shards
            ),
        )

    def report(self) -> DataFrame:
        """Return the stored record count, line item count and revenue by shard and outcome."""
        loaded_df = self.events.read().select(
            "shard",
            F.lit(LOADED).alias("outcome"),
            F.array_size("items.quantity").alias("item_lines"),
            purchase_revenue().alias("revenue"),
        )
        return (
            loaded_df.unionByName(
                self.quarantine.read().select("shard", "outcome"),
                allowMissingColumns=True,
            )
            .groupBy("shard", "outcome")
            .agg(
                F.count("*").alias("lines"),
                F.zeroifnull(F.sum("item_lines")).alias("item_lines"),
                money_sum("revenue").alias("revenue"),
            )
        )
