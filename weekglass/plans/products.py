"""Weekly product performance queries."""

from pyspark.sql import DataFrame, SparkSession

from weekglass.operators import products
from weekglass.plans.models import complete_weeks, mart_product_daily
from weekglass.sources.scratch import checkpoint


def weekly_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product funnel metrics by week, product name and category."""
    return products.build_product_weeks(mart_product_daily(spark, data_dir))


def product_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue gain and by revenue loss for each reported week."""
    return products.get_top_movers(_compare_weekly_products(spark, data_dir))


def high_interest_low_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five high-traffic products with the lowest view-to-purchase rate for each reported week."""
    return products.get_low_conversion_products(
        checkpoint(_compare_weekly_products(spark, data_dir))
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported week's top eight categories by revenue, with previous-week values."""
    return products.get_top_categories(
        weekly_products(spark, data_dir), complete_weeks(spark, data_dir)
    )


def _compare_weekly_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.compare_products(
        weekly_products(spark, data_dir), complete_weeks(spark, data_dir)
    )
