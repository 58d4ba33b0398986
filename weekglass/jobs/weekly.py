"""Weekly analysis job: builds signals, payloads and run history from the analytics tables."""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import UTC, date, datetime
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.jobs.history import History
from weekglass.jobs.warehouse import Warehouse
from weekglass.operators.anomalies import detect
from weekglass.operators.kpis import with_default_property_id
from weekglass.operators.payload import ShopTables, build_payloads, build_weekly_facts
from weekglass.operators.rules import DEFAULT_RULES, DetectionRules
from weekglass.operators.weeks import DAYS_IN_WEEK, build_calendar, filter_calendar
from weekglass.session import run_concurrently
from weekglass.sources.inputs import read_events, read_input
from weekglass.sources.scratch import checkpoint

log = logging.getLogger(__name__)

Mode = Literal["replay", "latest", "single"]


class AnalysisResult(NamedTuple):
    """The weeks a run analysed and the requested weeks it skipped."""

    analysed: list[date]
    skipped: list[date]


class WeeklyAnalysis:
    """Weekly analysis for one shop. Reads data from `source` and stores tables and history in `target`."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        rules: DetectionRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.source = source
        self.rules = rules
        self.warehouse = Warehouse(spark, target)
        self.history = History(spark, target)

    def run(
        self,
        mode: Mode,
        weeks: Collection[date] | None = None,
        refresh: bool = False,
        first_day: str | None = None,
        last_day: str | None = None,
    ) -> AnalysisResult:
        """Run `analyse` on the stored analytics tables.

        If the tables are missing or `refresh` is set, first build the required ones from the events between
        `first_day` and `last_day` (yyyyMMdd). All days are used by default.
        """
        _validate_mode(mode, weeks)
        if refresh or not self.warehouse.is_built():
            self.warehouse.build(
                read_events(self.spark, self.source, first_day, last_day),
                weekly_only=True,
            )
        return self.analyse(self.warehouse.tables(), mode, weeks)

    def analyse(
        self, tables: ShopTables, mode: Mode, weeks: Collection[date] | None = None
    ) -> AnalysisResult:
        """Analyse the selected weeks in a single batch and write the results to the history.

        'replay' resets the history and processes every reportable week unless `weeks` is given. 'latest'
        processes the most recent reportable week and 'single' the weeks starting on the given Mondays; both
        leave all other weeks unchanged.
        """
        _validate_mode(mode, weeks)
        complete_weeks = get_complete_weeks(tables)
        reportable = complete_weeks[1:]
        if weeks is None:
            weeks = reportable[-1:] if mode == "latest" else reportable
        result = AnalysisResult(
            sorted(set(weeks) & set(reportable)), sorted(set(weeks) - set(reportable))
        )
        for week in result.skipped:
            log.warning(
                "Skipping %s: not the Monday of a complete week that follows another one",
                week,
            )
        if mode == "replay":
            self.history.reset()
        if result.analysed:
            self._record(
                filter_tables_for_weeks(
                    tables, complete_weeks, result.analysed, self.rules
                ),
                result.analysed,
                mode,
            )
        return result

    def write_payloads(self, tables: ShopTables) -> DataFrame:
        """Write only the payloads for all reportable weeks, and return the stored payload table."""
        facts, signals = run_concurrently(
            self.spark,
            lambda: self._facts(tables, build_calendar(tables.week_days)),
            lambda: checkpoint(
                detect(with_default_property_id(tables.weekly), self.rules)
            ),
        )
        self._store_payloads(facts, signals)
        return self.history.payloads.read()

    def _record(self, tables: ShopTables, weeks: list[date], mode: Mode) -> None:
        """Store the results for `weeks`. Run records go last, so a new week is visible only once fully written."""
        weekly = with_default_property_id(tables.weekly)
        facts, _, _ = run_concurrently(
            self.spark,
            lambda: self._facts(
                tables, filter_calendar(build_calendar(tables.week_days), weeks)
            ),
            lambda: self.history.store_signals(weekly, weeks, self.rules),
            lambda: self.history.store_snapshots(weekly, weeks),
        )
        self._store_payloads(facts, self.history.signals.read_partitions(weeks))
        self.history.store_runs(weeks, mode)

    def _facts(self, tables: ShopTables, calendar: DataFrame) -> DataFrame:
        return build_weekly_facts(
            tables, calendar, read_input(self.spark, self.source, "retail_calendar")
        )

    def _store_payloads(self, facts: DataFrame, signals: DataFrame) -> None:
        self.history.payloads.upsert_partitions(
            build_payloads(facts, signals, self.source, datetime.now(UTC))
        )


def get_complete_weeks(tables: ShopTables) -> list[date]:
    """Return the complete weeks in ascending order. All but the first can be analysed."""
    return sorted(
        week
        for week, num_days in tables.week_days.collect()
        if num_days >= DAYS_IN_WEEK
    )


def filter_tables_for_weeks(
    tables: ShopTables,
    complete_weeks: list[date],
    weeks: Collection[date],
    rules: DetectionRules,
) -> ShopTables:
    """Filter the tables to `weeks` plus a lookback: the baseline weeks for weekly metrics, and one week for products.

    Orders are not filtered, because a customer's segment depends on their full purchase history.
    """

    def filter_with_lookback(df: DataFrame, lookback: int) -> DataFrame:
        required_weeks = {
            w
            for week in weeks
            for w in complete_weeks[: complete_weeks.index(week) + 1][-lookback - 1 :]
        }
        return df.filter(F.col("week_start").isin(*sorted(required_weeks)))

    weekly = filter_with_lookback(tables.weekly, rules.baseline_weeks)
    return replace(
        tables, weekly=weekly, product_days=filter_with_lookback(tables.product_days, 1)
    )


def _validate_mode(mode: Mode, weeks: Collection[date] | None) -> None:
    if mode not in get_args(Mode):
        raise ValueError(f"Unknown mode {mode!r}")
    if mode != "replay" and (mode == "single") == (weeks is None):
        raise ValueError("Mode 'single' needs weeks, and mode 'latest' takes none")
