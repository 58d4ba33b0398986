"""Accessors for the nested fields of an exported event."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _get_parameter_field(key: str, field: str) -> Column:
    """Return a typed value field of the first `event_params` entry with this key, or null.

    Unlike a higher-order function over the array, this supports codegen and nested column pruning.
    """
    return F.expr(
        f"get(event_params.value.{field}, int(array_position(event_params.key, '{key}')) - 1)"
    )


def int_parameter(key: str) -> Column:
    """Return the integer value of an event parameter."""
    return _get_parameter_field(key, "int_value")


def string_parameter(key: str) -> Column:
    """Return the string value of an event parameter."""
    return _get_parameter_field(key, "string_value")


def parameter_as_text(key: str) -> Column:
    """Return an event parameter as a string, whether the tracker sent a string or an integer."""
    return F.coalesce(string_parameter(key), int_parameter(key).cast("string"))


def is_event(name: str) -> Column:
    """Check whether the event has exactly this name."""
    return F.col("event_name") == name


def purchase_revenue() -> Column:
    """Return the reported revenue of a purchase event; 0 for other events or missing revenue."""
    return F.zeroifnull(
        F.when(is_event("purchase"), F.col("ecommerce.purchase_revenue"))
    )


def session_key(user_id: Column | str, session_id: Column) -> Column:
    """Build a composite key, since session IDs are unique only within a user. Null if either ID is null."""
    return F.concat(user_id, F.lit("-"), session_id.cast("string"))
