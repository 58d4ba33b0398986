"""Arithmetic and aggregate expressions for business metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(amount: Column | str) -> Column:
    """Round a monetary amount to two decimals, with halves rounded away from zero."""
    return F.round(amount, 2)


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts and round to cents; 0 if there are no non-null values."""
    return round_to_cents(F.zeroifnull(F.sum(amount)))


def percent_of(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`; null if `denominator` is 0."""
    return F.try_divide(numerator, denominator) * 100


def percent_change(current: Column, previous: Column) -> Column:
    """Return the change as a percentage of the signed (not absolute) previous value; null if `previous` is 0."""
    return percent_of(current - previous, previous)


def format_signed_percent(change: Column) -> Column:
    """Format a percent change for display: +4.0%, -12.5% or n/a."""
    return F.when(change.isNull(), "n/a").otherwise(
        F.format_string("%+.1f%%", F.round(change, 1))
    )


def earliest_non_null(value_col: str, timestamp_col: str) -> Column:
    """Aggregate to an (at, value) struct for the earliest non-null value, breaking ties by the lowest value.

    Partial aggregates combine by taking their minimum, which allows late-arriving data to be merged.
    """
    return F.expr(
        f"min(struct({timestamp_col} AS at, {value_col} AS value)) FILTER (WHERE {value_col} IS NOT NULL)"
    )
