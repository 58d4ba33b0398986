"""Build sessions and orders from events.

Sessions are built from *summaries*: partial aggregates (minimums and sums) over any subset of their events.
Summaries can be merged in any order, so the same three steps (summarise, combine, finalise) handle full builds,
late-arriving data and streaming. Map-side aggregation also absorbs skew from users with very many events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.dates import parse_export_date
from weekglass.functions.events import (
    int_parameter,
    is_event,
    parameter_as_text,
    purchase_revenue,
    session_key,
    string_parameter,
)

SESSIONS_SCHEMA = """
    session_key string, user_pseudo_id string, session_date date, session_start_ts timestamp,
    session_number bigint, source string, medium string, campaign string, source_scope string, device string,
    country string, landing_page string, events bigint, pageviews bigint, viewed_item boolean,
    added_to_cart boolean, began_checkout boolean, purchased boolean, transactions bigint, revenue double,
    engaged int, engagement_seconds double
"""
ORDERS_SCHEMA = """
    transaction_date date, transaction_ts timestamp, user_pseudo_id string, session_key string,
    transaction_id string, revenue double, items bigint, device string, country string
"""

# min() over text forces a sort-based aggregate. Putting the numeric id first avoids most string comparisons.
SESSION_KEY_COLUMNS = ("session_id", "user_pseudo_id")
_FIRST_VALUE_COLUMNS = (
    "source",
    "medium",
    "campaign",
    "first_touch_source",
    "first_touch_medium",
    "first_touch_campaign",
    "device",
    "country",
    "landing_page",
)
_EVENT_COUNTS = {
    "pageviews": "page_view",
    "item_views": "view_item",
    "cart_additions": "add_to_cart",
    "checkouts": "begin_checkout",
    "transactions": "purchase",
}
_MIN_COLUMN_TYPES = {
    "session_date": "date",
    "session_start_ts": "timestamp",
    "session_number": "bigint",
    **dict.fromkeys(_FIRST_VALUE_COLUMNS, "struct<at: timestamp, value: string>"),
}
_SUM_COLUMN_TYPES = {
    "events": "bigint",
    **dict.fromkeys(_EVENT_COUNTS, "bigint"),
    "engaged_events": "bigint",
    "revenue": "double",
    "engagement_msec": "double",
}
SUMMARIES_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in {
        "user_pseudo_id": "string",
        "session_id": "bigint",
        **_MIN_COLUMN_TYPES,
        **_SUM_COLUMN_TYPES,
    }.items()
)

# Order-preserving 9-byte timestamp encoding: a not-null flag, then epoch microseconds with the sign bit flipped.
_SIGN_BIT = "shiftleft(1L, 63)"
_TIMESTAMP_PREFIX_SQL = f"unhex(coalesce('01' || lpad(hex(unix_micros(event_ts) ^ {_SIGN_BIT}), 16, '0'), repeat('00', 9)))"
_DECODE_TIMESTAMP_SQL = f"""if(
    substr({{0}}, 1, 1) = x'00', NULL, timestamp_micros(bigint(conv(hex(substr({{0}}, 2, 8)), 16, -10)) ^ {_SIGN_BIT})
) AS at"""
_DECODE_VALUE_SQL = "string(substr({0}, 10)) AS value"


def flatten_parameters(events: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Flatten the event parameters used by the models into typed columns, keeping one row per event."""
    return events.select(
        parse_export_date("event_date").alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        "event_name",
        "user_pseudo_id",
        *(
            int_parameter(key).alias(key)
            for key in ("ga_session_id", "ga_session_number", "engagement_time_msec")
        ),
        *(
            string_parameter(key).alias(key)
            for key in ("source", "medium", "campaign", "page_location")
        ),
        parameter_as_text("session_engaged").alias("session_engaged"),
        *extra_columns,
    )


def build_sessions(events: DataFrame) -> DataFrame:
    """Build one row per user and session id, with traffic source, landing page, funnel flags and revenue."""
    return finalise_sessions(
        _decode_first_values(_build_encoded_summaries(events), _DECODE_VALUE_SQL)
    )


def select_session_events(events: DataFrame) -> DataFrame:
    """Return the flattened events that belong to a session, with their session_id.

    Events without a session id are dropped. Those without a user id are indistinguishable, so they form a
    single session with a null key.
    """
    context_fields = {
        "first_touch_source": "traffic_source.source",
        "first_touch_medium": "traffic_source.medium",
        "first_touch_campaign": "traffic_source.name",
        "device": "device.category",
        "country": "geo.country",
    }
    flattened = flatten_parameters(
        events,
        purchase_revenue().alias("revenue"),
        *(F.expr(f"{path} AS {name}") for name, path in context_fields.items()),
    )
    return flattened.filter("ga_session_id IS NOT NULL").selectExpr(
        "*",
        "if(user_pseudo_id IS NULL, NULL, ga_session_id) AS session_id",
        "if(event_name = 'page_view', page_location, NULL) AS landing_page",
    )


def summarise_events(events: DataFrame) -> DataFrame:
    """Aggregate the given events into one summary per session."""
    return _decode_first_values(
        _build_encoded_summaries(events), _DECODE_TIMESTAMP_SQL, _DECODE_VALUE_SQL
    )


def _decode_first_values(summaries: DataFrame, *field_templates: str) -> DataFrame:
    """Decode timestamp-prefixed values into structs, using one SQL template per field."""
    struct_template = f"if({{0}} IS NULL, NULL, struct({', '.join(field_templates)}))"
    return summaries.withColumns(
        {name: F.expr(struct_template.format(name)) for name in _FIRST_VALUE_COLUMNS}
    )


def _build_encoded_summaries(events: DataFrame) -> DataFrame:
    """Build summaries with first values as timestamp-prefixed binary, avoiding min(struct)'s per-event copy."""
    return (
        select_session_events(events)
        .withColumn("stamp", F.expr(_TIMESTAMP_PREFIX_SQL))
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(
            F.min("event_date").alias("session_date"),
            F.min("event_ts").alias("session_start_ts"),
            F.min("ga_session_number").alias("session_number"),
            *(
                F.expr(f"min(concat(stamp, binary({name}))) AS {name}")
                for name in _FIRST_VALUE_COLUMNS
            ),
            F.count("*").alias("events"),
            *(
                F.expr(f"count_if(event_name = '{event}') AS {name}")
                for name, event in _EVENT_COUNTS.items()
            ),
            F.expr("count_if(session_engaged = '1') AS engaged_events"),
            F.sum("revenue").alias("revenue"),
            F.expr("sum(double(zeroifnull(engagement_time_msec))) AS engagement_msec"),
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per session."""
    return summaries.groupBy(*SESSION_KEY_COLUMNS).agg(
        *(F.min(name).alias(name) for name in _MIN_COLUMN_TYPES),
        *(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES),
    )


def finalise_sessions(summaries: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert combined summaries to sessions. A missing source falls back to the user's first-touch source."""
    return summaries.withColumn(
        "session_key", session_key("user_pseudo_id", F.col("session_id"))
    ).selectExpr(
        "session_key",
        "user_pseudo_id",
        "session_date",
        "session_start_ts",
        "session_number",
        "coalesce(source.value, first_touch_source.value) AS source",
        "coalesce(medium.value, first_touch_medium.value) AS medium",
        "coalesce(campaign.value, first_touch_campaign.value) AS campaign",
        "if(source IS NULL, 'first_touch', 'session') AS source_scope",
        "device.value AS device",
        "country.value AS country",
        "landing_page.value AS landing_page",
        "events",
        "pageviews",
        "item_views > 0 AS viewed_item",
        "cart_additions > 0 AS added_to_cart",
        "checkouts > 0 AS began_checkout",
        "transactions > 0 AS purchased",
        "transactions",
        "revenue",
        "int(engaged_events > 0) AS engaged",
        "engagement_msec / 1000 AS engagement_seconds",
        *extra_columns,
    )


def build_orders(events: DataFrame) -> DataFrame:
    """Build one order per purchase event. Duplicates are kept so that reconciliation can measure them."""
    return events.filter(is_event("purchase")).select(
        parse_export_date("event_date").alias("transaction_date"),
        F.timestamp_micros("event_timestamp").alias("transaction_ts"),
        "user_pseudo_id",
        session_key("user_pseudo_id", int_parameter("ga_session_id")).alias(
            "session_key"
        ),
        "ecommerce.transaction_id",
        F.zeroifnull("ecommerce.purchase_revenue").alias("revenue"),
        F.col("ecommerce.total_item_quantity").alias("items"),
        F.col("device.category").alias("device"),
        "geo.country",
    )
