"""Weekly product performance: top gainers and decliners, low-conversion products and top categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.dates import truncate_to_week
from weekglass.functions.measures import round_to_cents, money_sum, percent_of
from weekglass.functions.text import NOT_SET, PLACEHOLDERS
from weekglass.operators.joins import join_weeks
from weekglass.operators.marts import PRODUCT_MEASURES
from weekglass.operators.quantiles import exact_quantile
from weekglass.operators.ranking import top_n_per_group
from weekglass.operators.weeks import assign_to_report_weeks

MAX_PRODUCTS_LISTED = 5
MAX_CATEGORIES_LISTED = 8
MIN_MOVER_REVENUE = 200
MIN_VIEWS = 200
HIGH_INTEREST_QUANTILE = 0.9
SUSPECT_CART_ADDITIONS = 50


def build_product_weeks(product_days: DataFrame) -> DataFrame:
    """Roll up the daily product funnel by week, item name and category."""
    product_weeks = product_days.groupBy(
        truncate_to_week("date").alias("week_start"), "item_name", "item_category"
    ).agg(*(F.sum(name).alias(name) for name in PRODUCT_MEASURES))
    return product_weeks.withColumn("item_revenue", round_to_cents("item_revenue"))


def compare_products(product_weeks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each report week with its previous week by product name, using 0 where a product is absent from one."""
    count_cols = ("views", "adds_to_cart", "purchase_lines", "units")
    return (
        _assign_named_products_to_reports(product_weeks, calendar)
        .groupBy("week_start", "item_name")
        .agg(
            money_sum(_current("item_revenue")).alias("item_revenue_cur"),
            money_sum(_previous_week_value("item_revenue")).alias("item_revenue_prev"),
            *(F.sum(_current(name)).alias(f"{name}_cur") for name in count_cols),
        )
    )


def get_top_movers(
    comparisons: DataFrame, limit: int = MAX_PRODUCTS_LISTED
) -> DataFrame:
    """Return the top revenue gainers and decliners among products that reach MIN_MOVER_REVENUE in either week."""
    delta = F.col("revenue_delta")
    movers = (
        comparisons.filter(
            F.greatest("item_revenue_cur", "item_revenue_prev") >= MIN_MOVER_REVENUE
        )
        .withColumn(
            "revenue_delta",
            round_to_cents(F.expr("item_revenue_cur - item_revenue_prev")),
        )
        .filter(delta != 0)
        .withColumn(
            "list_name", F.when(delta > 0, "top_gainers").otherwise("top_decliners")
        )
    )
    return top_n_per_group(
        movers, ["week_start", "list_name"], [F.abs(delta).desc(), "item_name"], limit
    ).select(
        "week_start",
        "list_name",
        "position",
        "item_name",
        "item_revenue_cur",
        "item_revenue_prev",
        "revenue_delta",
        "views_cur",
        "units_cur",
    )


def get_low_conversion_products(
    comparisons: DataFrame, limit: int = MAX_PRODUCTS_LISTED
) -> DataFrame:
    """Return the highly viewed products with the lowest view-to-purchase rate. Reads `comparisons` three times.

    Many cart additions without a single purchase suggest broken tracking rather than weak demand.
    """
    thresholds = exact_quantile(
        comparisons, "week_start", "views_cur", HIGH_INTEREST_QUANTILE
    )
    high_interest = (
        join_weeks(comparisons, thresholds)
        .filter(F.col("views_cur") >= F.greatest("quantile", F.lit(MIN_VIEWS)))
        .withColumn(
            "view_to_purchase_pct", percent_of("purchase_lines_cur", "views_cur")
        )
    )
    is_tracking_suspect = (F.col("adds_to_cart_cur") >= SUSPECT_CART_ADDITIONS) & (
        F.col("purchase_lines_cur") == 0
    )
    return top_n_per_group(
        high_interest, ["week_start"], ["view_to_purchase_pct", "item_name"], limit
    ).select(
        "week_start",
        "position",
        "item_name",
        "views_cur",
        "adds_to_cart_cur",
        "purchase_lines_cur",
        "view_to_purchase_pct",
        is_tracking_suspect.alias("check_tracking"),
    )


def get_top_categories(
    product_weeks: DataFrame, calendar: DataFrame, limit: int = MAX_CATEGORIES_LISTED
) -> DataFrame:
    """Return the top categories by revenue for each report week, with their previous week's revenue."""
    categories = (
        _assign_named_products_to_reports(product_weeks, calendar)
        .groupBy(
            "week_start",
            F.coalesce("item_category", F.lit(NOT_SET)).alias("item_category"),
        )
        .agg(
            money_sum(_current("item_revenue")).alias("revenue_cur"),
            money_sum(_previous_week_value("item_revenue")).alias("revenue_prev"),
        )
    )
    top_categories = top_n_per_group(
        categories, ["week_start"], [F.desc("revenue_cur"), "item_category"], limit
    )
    return top_categories.select(
        "week_start", "position", "item_category", "revenue_cur", "revenue_prev"
    )


def _assign_named_products_to_reports(
    product_weeks: DataFrame, calendar: DataFrame
) -> DataFrame:
    return assign_to_report_weeks(
        product_weeks.filter(~F.col("item_name").isin(*PLACEHOLDERS)), calendar
    )


def _current(measure: str) -> Column:
    return F.expr(f"if(is_current, {measure}, 0)")


def _previous_week_value(measure: str) -> Column:
    return F.expr(f"if(is_current, 0, {measure})")
