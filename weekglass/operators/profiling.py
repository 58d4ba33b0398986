"""Profile an event export: its size, events, parameters, fields and audience."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from weekglass.functions.dates import parse_export_date
from weekglass.functions.events import is_event, purchase_revenue
from weekglass.functions.measures import money_sum
from weekglass.operators.ranking import top_n_per_group
from weekglass.sources.scratch import checkpoint

USER_MIX_LIMIT = 20
MAX_EVENT_NAMES_PER_PARAMETER = 6


def overview(events: DataFrame) -> DataFrame:
    """Return a one-row summary: date range, events, users, purchases and revenue."""
    per_user = events.groupBy("user_pseudo_id").agg(
        F.expr("min(int(event_date)) AS first_day"),
        F.expr("max(int(event_date)) AS last_day"),
        F.count("*").alias("events"),
        F.count_if(is_event("purchase")).alias("purchase_events"),
        F.sum(purchase_revenue()).alias("revenue"),
    )
    return per_user.agg(
        F.expr("lpad(string(min(first_day)), 8, '0') AS first_day"),
        F.expr("lpad(string(max(last_day)), 8, '0') AS last_day"),
        F.zeroifnull(F.sum("events")).alias("events"),
        F.count("user_pseudo_id").alias("users"),
        F.zeroifnull(F.sum("purchase_events")).alias("purchase_events"),
        money_sum("revenue").alias("revenue"),
    )


def max_event_date(events: DataFrame) -> Column:
    """Return the export's latest event_date as a scalar subquery."""
    return events.agg(F.max(parse_export_date("event_date"))).scalar()


def event_inventory(events: DataFrame) -> DataFrame:
    """Count events and distinct users for each event name."""
    return events.groupBy("event_name").agg(
        F.count("*").alias("events"), F.count_distinct("user_pseudo_id").alias("users")
    )


def profile_parameters(events: DataFrame) -> DataFrame:
    """Return each parameter key with its frequency, most common value type and example event names."""
    value_fields = {
        "as_string": "string_value",
        "as_int": "int_value",
        "as_double": "double_value",
    }
    per_event_name = checkpoint(
        events.select("event_name", F.inline("event_params"))
        .groupBy(F.col("key").alias("param_key"), "event_name")
        .agg(
            F.count("*").alias("occurrences"),
            *(
                F.count(f"value.{field}").alias(name)
                for name, field in value_fields.items()
            ),
        )
    )
    example_events = top_n_per_group(
        per_event_name, ["param_key"], ["event_name"], MAX_EVENT_NAMES_PER_PARAMETER
    )
    return (
        per_event_name.drop("event_name")
        .unionByName(
            example_events.select("param_key", "event_name"), allowMissingColumns=True
        )
        .groupBy("param_key")
        .agg(
            *(F.sum(name).alias(name) for name in ("occurrences", *value_fields)),
            F.collect_list("event_name").alias("names"),
        )
        .selectExpr(
            "param_key",
            "occurrences",
            *value_fields,
            """CASE greatest(as_string, as_int, as_double)
               WHEN as_string THEN 'string' WHEN as_int THEN 'int' ELSE 'double' END AS stored_in""",
            "array_join(sort_array(names), ', ') AS seen_on",
        )
    )


def schema_profile(events: DataFrame, field_notes: DataFrame) -> DataFrame:
    """List every field, including nested ones, with its type, populated count and description."""
    profile = reduce(DataFrame.unionByName, _count_populated_fields(events))
    return profile.join(field_notes, "field_path", "left")


def _count_populated_fields(
    df: DataFrame, array_path: str | None = None
) -> Iterator[DataFrame]:
    """Yield one aggregation over `df` and one over each nested array of structs. No column is read twice."""
    counts = (
        [] if array_path is None else [(array_path, "REPEATED RECORD", F.count("*"))]
    )
    for path, data_type, column in _iter_fields(
        df.schema, f"{array_path}." if array_path else "", ""
    ):
        if not isinstance(data_type, ArrayType):
            counts.append((path, _type_name(data_type), F.count(column)))
        elif isinstance(data_type.elementType, StructType):
            yield from _count_populated_fields(df.select(F.inline(column)), path)
        else:
            counts.append(
                (path, _type_name(data_type), F.zeroifnull(F.sum(F.array_size(column))))
            )
    if counts:
        entries = F.array(
            *(
                F.struct(F.lit(path), F.lit(type_name), count)
                for path, type_name, count in counts
            )
        )
        yield df.agg(entries.alias("entries")).select(
            F.inline("entries").alias("field_path", "field_type", "filled")
        )


def _iter_fields(
    schema: StructType, path_prefix: str, column_prefix: str
) -> Iterator[tuple[str, DataType, str]]:
    """Yield the path, type and quoted column name of each field, recursing into structs but not arrays."""
    for field in schema:
        path = path_prefix + field.name
        column = f"{column_prefix}`{field.name}`"
        yield path, field.dataType, column
        if isinstance(field.dataType, StructType):
            yield from _iter_fields(field.dataType, f"{path}.", f"{column}.")


def _type_name(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"REPEATED {_type_name(data_type.elementType)}"
    for base_type, name in (
        (StructType, "RECORD"),
        (IntegralType, "INTEGER"),
        (FractionalType, "FLOAT"),
    ):
        if isinstance(data_type, base_type):
            return name
    return data_type.typeName().upper()


def aggregate_daily_purchases(events: DataFrame) -> DataFrame:
    """Return the purchase count and revenue for every day that has events."""
    daily_totals = events.groupBy("event_date").agg(
        F.count_if(is_event("purchase")).alias("purchases"),
        money_sum(purchase_revenue()).alias("revenue"),
    )
    return daily_totals.select(
        parse_export_date("event_date").alias("day"), "purchases", "revenue"
    )


def get_top_user_segments(
    events: DataFrame, fields: Mapping[str, str], limit: int = USER_MIX_LIMIT
) -> DataFrame:
    """Return the value combinations of `fields`, given as {column name: path}, with the most distinct users."""
    user_counts = events.groupBy(
        *(F.col(path).alias(name) for name, path in fields.items())
    ).agg(F.count_distinct("user_pseudo_id").alias("users"))
    return top_n_per_group(user_counts, [], [F.desc("users"), *fields], limit).select(
        "position", *fields, "users"
    )
