"""Build the weekly payload: one JSON document with every computed fact that a brief or an answer may cite."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekglass.functions.dates import week_end
from weekglass.functions.json_text import drop_null_members, strip_trailing_zeros
from weekglass.functions.text import look_up, index_in
from weekglass.operators import customers, kpis, products, quality, rfm
from weekglass.operators.anomalies import SEVERITIES
from weekglass.operators.joins import join_weeks
from weekglass.operators.ranking import collect_sorted_list
from weekglass.operators.weeks import with_occasions
from weekglass.sources.archive import (
    OPTIONAL_MEMBERS,
    SECTION_TYPES,
    SEGMENT_SECTIONS,
    build_payload_schema,
)
from weekglass.sources.scratch import checkpoint, checkpoint_concurrently

SIGNAL_LISTS = {"risks": "down", "opportunities": "up"}
PRODUCT_LISTS = ("top_gainers", "top_decliners", "high_interest_low_conversion")
PROVENANCE_NOTE = "Every figure in this document was computed from the event export."


@dataclass(frozen=True)
class ShopTables:
    """Input tables for a payload. Each is read several times, so pass materialised DataFrames.

    product_days also has a week_start column, and week_days holds days_in_data for every week.
    """

    weekly: DataFrame
    orders: DataFrame
    product_days: DataFrame
    completeness: DataFrame
    week_days: DataFrame


def build_weekly_facts(
    tables: ShopTables, calendar: DataFrame, retail_calendar: DataFrame
) -> DataFrame:
    """Return one row per report week in the calendar, with all payload facts except the signals.

    Each section is reduced to a few rows by a distributed top-k before it is aggregated by week.
    """
    weekly = kpis.with_default_property_id(tables.weekly)
    product_weeks = products.build_product_weeks(tables.product_days)
    calendar = checkpoint(calendar)
    weeks, data_quality, *sections = checkpoint_concurrently(
        calendar.sparkSession,
        partial(with_occasions, calendar, retail_calendar),
        partial(_build_data_quality_section, tables.completeness),
        partial(_build_kpi_and_funnel_sections, weekly),
        partial(_build_segment_sections, weekly),
        partial(_build_purchaser_section, tables.orders, calendar),
        partial(_build_customer_segment_section, tables.orders, calendar),
        partial(_build_product_sections, product_weeks, calendar),
        partial(_build_category_section, product_weeks, calendar),
    )
    facts = reduce(partial(join_weeks, how="left"), sections, weeks)
    return facts.withColumn("data_quality", data_quality.scalar())


def build_payloads(
    facts: DataFrame, signals: DataFrame, data_source: str, generated_at: datetime
) -> DataFrame:
    """Return week_start and payload_json for every week in the output of `build_weekly_facts`."""
    run_metadata = F.struct(
        F.col("week_start").cast("string").alias("week_start"),
        week_end("week_start").cast("string").alias("week_end"),
        F.col("previous_week_start").cast("string").alias("previous_week_start"),
        F.lit(data_source).alias("data_source"),
        F.lit(generated_at.isoformat(timespec="seconds")).alias("generated_at"),
        F.lit(PROVENANCE_NOTE).alias("note"),
    )
    signal_counts = F.struct(
        *(
            F.coalesce(f"{name}_counts", F.create_map()).alias(name)
            for name in SIGNAL_LISTS
        )
    )
    customer_section = F.struct(
        F.col("purchasers").alias("this_week"),
        "rfm_high_value_threshold",
        _array_or_empty("rfm_segments"),
    )
    payloads = join_weeks(facts, _signals(signals), "left").select(
        "week_start",
        run_metadata.alias("run"),
        F.struct("this_week", "previous_week").alias("calendar_events"),
        "kpis",
        "funnel",
        F.struct(
            signal_counts.alias("counts"), *map(_array_or_empty, SIGNAL_LISTS)
        ).alias("anomalies"),
        *map(_array_or_empty, SEGMENT_SECTIONS.values()),
        customer_section.alias("customers"),
        F.struct(*map(_array_or_empty, (*PRODUCT_LISTS, "categories"))).alias(
            "products"
        ),
        "data_quality",
    )
    return _serialize_payloads(payloads)


def _serialize_payloads(payloads: DataFrame) -> DataFrame:
    """Serialize payloads to JSON. The schema selects and orders the fields, and its decimal types do all rounding."""
    schema_ddl = build_payload_schema(amount="decimal(38, 2)", percent="decimal(38, 1)")
    members = []
    for name in SECTION_TYPES:
        section_json = drop_null_members(
            F.to_json(name, {"ignoreNullFields": "false"}),
            OPTIONAL_MEMBERS.get(name, ()),
        )
        members.append(F.concat(F.lit(f'"{name}":'), section_json))
    payload_json = strip_trailing_zeros(
        F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    )
    conformed = payloads.to(StructType.fromDDL(f"week_start date, {schema_ddl}"))
    return conformed.select("week_start", payload_json.alias("payload_json"))


def _array_or_empty(name: str) -> Column:
    return F.coalesce(name, F.array()).alias(name)


def _collect_ordered_rows(
    df: DataFrame, order_by: Column | str = "position", only_if: Column | None = None
) -> Column:
    return collect_sorted_list(F.struct(*df.columns), order_by, only_if)


def _build_comparison_map(name: str, keys: tuple[str, ...]) -> Column:
    comparison = F.expr(
        "struct(current_value AS current, previous_value AS previous, change_pct, change_points)"
    )
    return F.map_from_entries(
        collect_sorted_list(
            F.struct(name, comparison), index_in(name, keys), F.col(name).isin(*keys)
        )
    )


def _build_kpi_and_funnel_sections(weekly: DataFrame) -> DataFrame:
    comparisons = kpis.with_funnel_steps(
        kpis.compare_kpis(weekly, (*kpis.HEADLINE_KPIS, *kpis.FUNNEL_STEPS))
    )
    steps = _build_comparison_map("step", tuple(kpis.FUNNEL_STEPS.values()))
    biggest_leak = F.max(F.when(F.col("biggest_leak"), F.struct("step", "change_pct")))
    return comparisons.groupBy("week_start").agg(
        _build_comparison_map("metric", kpis.HEADLINE_KPIS).alias("kpis"),
        F.struct(steps.alias("steps"), biggest_leak.alias("biggest_leak")).alias(
            "funnel"
        ),
    )


def _signals(signals: DataFrame) -> DataFrame:
    aggregates = []
    for name, direction in SIGNAL_LISTS.items():
        matches_direction = F.col("direction") == direction
        counts = F.array(
            *(
                F.count_if(matches_direction & (F.col("severity") == severity))
                for severity in SEVERITIES
            )
        )
        nonzero_counts = F.map_filter(
            F.map_from_arrays(F.lit(list(SEVERITIES)), counts),
            lambda _, count: count > 0,
        )
        aggregates.append(nonzero_counts.alias(f"{name}_counts"))
        aggregates.append(
            _collect_ordered_rows(
                signals, "direction_rank", matches_direction & F.col("in_payload")
            ).alias(name)
        )
    signals_with_nullable_flag = signals.withColumn(
        "check_tracking", F.nullif("check_tracking", F.lit(False))
    )
    return signals_with_nullable_flag.groupBy("week_start").agg(*aggregates)


def _build_segment_sections(weekly: DataFrame) -> DataFrame:
    top_segments = kpis.get_top_segments(weekly).withColumnRenamed(
        "dimension_value", "name"
    )
    return top_segments.groupBy("week_start").agg(
        *(
            _collect_ordered_rows(
                top_segments, only_if=F.col("dimension") == dimension
            ).alias(section)
            for dimension, section in SEGMENT_SECTIONS.items()
        )
    )


def _build_purchaser_section(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    measures = _build_comparison_map("metric", customers.PURCHASER_MEASURES)
    return (
        customers.compare_purchasers(orders, calendar)
        .groupBy("week_start")
        .agg(measures.alias("purchasers"))
    )


def _build_customer_segment_section(
    orders: DataFrame, calendar: DataFrame
) -> DataFrame:
    segments = rfm.summarise_segments(rfm.segment_customers_weekly(orders, calendar))
    description = look_up("segment", rfm.SEGMENT_DESCRIPTIONS)
    movement = rfm.compute_segment_movement(segments, calendar).withColumn(
        "description", description
    )
    return movement.groupBy("week_start").agg(
        F.max("high_value_threshold").alias("rfm_high_value_threshold"),
        _collect_ordered_rows(movement, index_in("segment", rfm.SEGMENT_RULES)).alias(
            "rfm_segments"
        ),
    )


def _build_product_sections(product_weeks: DataFrame, calendar: DataFrame) -> DataFrame:
    comparisons = checkpoint(products.compare_products(product_weeks, calendar))
    low_conversion = products.get_low_conversion_products(comparisons).withColumn(
        "list_name", F.lit("high_interest_low_conversion")
    )
    entries = products.get_top_movers(comparisons).unionByName(
        low_conversion, allowMissingColumns=True
    )
    return entries.groupBy("week_start").agg(
        *(
            _collect_ordered_rows(entries, only_if=F.col("list_name") == name).alias(
                name
            )
            for name in PRODUCT_LISTS
        )
    )


def _build_category_section(product_weeks: DataFrame, calendar: DataFrame) -> DataFrame:
    categories = products.get_top_categories(product_weeks, calendar)
    return categories.groupBy("week_start").agg(
        _collect_ordered_rows(categories).alias("categories")
    )


def _build_data_quality_section(completeness: DataFrame) -> DataFrame:
    fields = _collect_ordered_rows(
        completeness, F.struct(F.negative("unusable_pct"), "field")
    )
    notes = quality.build_quality_notes(completeness).agg(
        collect_sorted_list(F.col("note"), "position")
    )
    return completeness.agg(fields.alias("fields")).select(
        F.struct("fields", notes.scalar().alias("notes"))
    )
