"""Read-only batch lookups for the dashboard and the assistant.

A *request* has a request_id, a site_id, a tool, a week_text and the filters severity, dimension and
direction. Each payload is flattened once into a tool's result rows, which are then joined to requests.
These joins are skewed on busy sites and popular weeks, so requests are never grouped or windowed by those keys.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.dates import parse_leading_date
from weekglass.functions.text import index_in
from weekglass.operators.anomalies import SEVERITIES
from weekglass.operators.headlines import with_summary_metrics
from weekglass.operators.joins import join_hot_keys
from weekglass.operators.kpis import SEGMENT_METRICS
from weekglass.operators.ranking import collect_sorted_list, top_n_per_group
from weekglass.operators.replies import extract_texts
from weekglass.sources.archive import (
    SEGMENT_SECTIONS,
    filter_valid_payloads,
    with_sections,
)
from weekglass.sources.scratch import checkpoint

MAX_SIGNALS_RETURNED = 12
BRIEF_SECTIONS_RETURNED = ("headline", "executive_summary", "actions", "data_caveats")

_SIGNAL_COLUMNS = (
    "week_start",
    "severity",
    "direction",
    "dimension",
    "dimension_value",
    "metric_label",
    "current_value",
    "previous_value",
    "change_pct",
    "check_tracking",
)
_COMPARISON_EXPRS = (
    "name",
    "figures.current AS current_value",
    "figures.previous AS previous_value",
    "figures.change_pct",
    "figures.change_points",
)


def resolve_weeks(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Resolve each request's week_text to a week_start, payload_id and match_kind.

    Matches the site's week starting on the requested date ('exact'), falling back to the closest prior week
    ('earlier'), then the earliest week ('first'). A missing or unparseable date gives 'latest', and a site with
    no payloads gives 'none'. Each site's weeks are collected into one array, so the as-of lookup is an
    equi-join with no fan-out.
    """
    weeks_by_site = (
        payloads.groupBy("site_id", "week_start")
        .agg(F.max("payload_id").alias("payload_id"))
        .groupBy("site_id")
        .agg(F.collect_list(F.struct("week_start", "payload_id")).alias("saved"))
    )
    parsed_requests = join_hot_keys(
        requests, weeks_by_site, "site_id", "left"
    ).withColumn("asked", parse_leading_date("week_text"))
    match_expr = "coalesce(array_max(filter(saved, week -> asked IS NULL OR week.week_start <= asked)), array_min(saved))"
    return parsed_requests.withColumn("match", F.expr(match_expr)).selectExpr(
        *requests.columns,
        """CASE WHEN match IS NULL THEN 'none'
                WHEN asked IS NULL THEN 'latest'
                WHEN match.week_start = asked THEN 'exact'
                WHEN match.week_start < asked THEN 'earlier'
                ELSE 'first' END AS match_kind""",
        "match.*",
    )


def week_kpis(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the requested week's KPIs and funnel steps, with its retail calendar events."""
    metrics = payloads.selectExpr(
        "payload_id",
        "week_start",
        "funnel.biggest_leak.step AS leak",
        "concat_ws(', ', calendar_events.this_week) AS occasions",
        "stack(2, 'kpi', kpis, 'funnel', funnel.steps) AS (section, members)",
    ).selectExpr("*", "explode(members) AS (name, figures)")
    rows = metrics.selectExpr(
        "payload_id",
        "week_start",
        "section",
        *_COMPARISON_EXPRS,
        "section = 'funnel' AND name <=> leak AS biggest_leak",
        "occasions",
    )
    return _join_requests_to_rows(requests, rows, "payload_id")


def revenue_trend(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return revenue, risk counts and the headline for each of the site's archived weeks."""
    rows = with_summary_metrics(payloads).select(
        "site_id",
        "week_start",
        "revenue",
        "revenue_change_pct",
        "n_critical",
        "n_warning",
        "headline",
    )
    return _join_requests_to_rows(requests, rows, "site_id")


def anomalies(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the first MAX_SIGNALS_RETURNED signals that match each request's filters.

    Searches the requested week, or all of the site's weeks if week_text is null or empty.
    """
    scope = F.expr(
        "struct(site_id, if(week_text != '', payload_id, NULL) AS searched_payload)"
    )
    filter_expr = """filter(signals, signal ->
        coalesce(severity, '') IN ('', signal.severity)
        AND coalesce(dimension, '') IN ('', signal.dimension)
        AND if(direction IN ('up', 'down'), direction = signal.direction, true)
    )"""
    return (
        join_hot_keys(
            requests.withColumn("scope", scope), _signals_by_scope(payloads), "scope"
        )
        .selectExpr(
            "request_id",
            f"posexplode(slice({filter_expr}, 1, {MAX_SIGNALS_RETURNED})) AS (place, signal)",
        )
        .selectExpr("request_id", "place + 1 AS position", "signal.*")
    )


def _signals_by_scope(payloads: DataFrame) -> DataFrame:
    """Collect a sorted array of candidate signals per payload and per site.

    For any combination of filters, a returned signal ranks in the top MAX_SIGNALS_RETURNED of its (severity,
    dimension, direction) group. Keeping only those bounds the array size regardless of a site's history.
    """
    stack_expr = "stack(2, 'down', anomalies.risks, 'up', anomalies.opportunities) AS (direction, listed)"
    sort_key = F.struct(
        "week_start",
        index_in("severity", SEVERITIES),
        "direction",
        "place",
        "payload_id",
    )
    signals = (
        payloads.selectExpr("payload_id", "site_id", "week_start", stack_expr)
        .selectExpr("* EXCEPT (listed)", "posexplode(listed) AS (place, signal)")
        .selectExpr(
            "*", "signal.*", "explode(array(payload_id, NULL)) AS searched_payload"
        )
        .fillna(False, ["check_tracking"])
        .withColumns(
            {"scope": F.struct("site_id", "searched_payload"), "rank": sort_key}
        )
    )
    candidates = top_n_per_group(
        signals,
        ["scope", "severity", "dimension", "direction"],
        ["rank"],
        MAX_SIGNALS_RETURNED,
    )
    return candidates.groupBy("scope").agg(
        collect_sorted_list(F.struct(*_SIGNAL_COLUMNS), "rank").alias("signals")
    )


def segments(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the week's top segments for the requested dimension, defaulting to channel if missing or unknown."""
    map_args = ", ".join(
        f"'{dimension}', {section}" for dimension, section in SEGMENT_SECTIONS.items()
    )
    rows = (
        payloads.selectExpr(
            "payload_id",
            "week_start",
            f"explode(map({map_args})) AS (dimension, listed)",
        )
        .selectExpr("*", "posexplode(listed) AS (place, segment)")
        .selectExpr(
            "payload_id",
            "place + 1 AS position",
            "week_start",
            "dimension",
            "segment.name",
            *(f"segment.{metric}" for metric in SEGMENT_METRICS),
            *(f"segment.{metric}_change_pct" for metric in SEGMENT_METRICS),
            "segment.revenue_change_pct IS NOT NULL AS charted",
        )
    )
    resolved_dimension = F.when(
        F.col("dimension").isin(*SEGMENT_SECTIONS), F.col("dimension")
    ).otherwise("channel")
    return _join_requests_to_rows(
        requests.withColumn("dimension", resolved_dimension),
        rows,
        "payload_id",
        "dimension",
    )


def customers(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the week's purchaser mix and RFM customer segments."""
    weeks = payloads.selectExpr("payload_id", "week_start", "customers.*")
    threshold_expr = "rfm_high_value_threshold AS high_value_threshold"
    measures = weeks.selectExpr(
        "*", "explode(this_week) AS (name, figures)"
    ).selectExpr(
        "payload_id",
        "week_start",
        "'measure' AS section",
        *_COMPARISON_EXPRS,
        threshold_expr,
    )
    rfm_segments = weeks.selectExpr("*", "inline(rfm_segments)").selectExpr(
        "payload_id",
        "week_start",
        "'rfm' AS section",
        "segment AS name",
        "double(customers) AS current_value",
        "double(customers_previous_week) AS previous_value",
        "NULL AS change_pct",
        "NULL AS change_points",
        "description",
        "customers_change",
        "revenue_to_date",
        "avg_spend",
        "avg_recency_days",
        threshold_expr,
    )
    return _join_requests_to_rows(
        requests,
        rfm_segments.unionByName(measures, allowMissingColumns=True),
        "payload_id",
    )


def products(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the week's top gainers, top decliners, low-conversion products and categories in a common schema."""

    def explode_product_list(list_name: str, **column_mapping: str) -> DataFrame:
        return (
            payloads.selectExpr(
                "payload_id",
                "week_start",
                f"posexplode(products.{list_name}) AS (place, entry)",
            )
            .selectExpr(
                "payload_id",
                "week_start",
                f"'{list_name}' AS list_name",
                "place + 1 AS position",
                "entry.*",
            )
            .withColumnsRenamed(column_mapping)
        )

    item_renames = {
        "item_name": "name",
        "item_revenue_cur": "revenue_cur",
        "item_revenue_prev": "revenue_prev",
    }
    rows = (
        explode_product_list("top_gainers", **item_renames)
        .unionByName(explode_product_list("top_decliners", **item_renames))
        .unionByName(
            explode_product_list("high_interest_low_conversion", item_name="name"),
            allowMissingColumns=True,
        )
        .unionByName(
            explode_product_list("categories", item_category="name"),
            allowMissingColumns=True,
        )
    )
    return _join_requests_to_rows(requests, rows, "payload_id")


def brief(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the headline, summary, actions and caveats of the week's published brief, if any."""
    rows = payloads.select(
        "payload_id",
        "week_start",
        "status",
        F.inline(extract_texts("brief", BRIEF_SECTIONS_RETURNED)),
    )
    return _join_requests_to_rows(requests, rows, "payload_id")


def _join_requests_to_rows(
    requests: DataFrame, rows: DataFrame, id_column: str, *extra_keys: str
) -> DataFrame:
    """Join requests to their result rows, replacing `id_column` with request_id in the output."""
    join_keys = [id_column, *extra_keys]
    joined = requests.select("request_id", *join_keys).join(rows, join_keys)
    return joined.select(
        "request_id", *(name for name in rows.columns if name != id_column)
    )


class Tool(NamedTuple):
    """A lookup function, the payload sections it reads, and its description for the language model."""

    answer: Callable[[DataFrame, DataFrame], DataFrame]
    sections: tuple[str, ...]
    purpose: str


TOOLS = {
    "get_week_kpis": Tool(
        week_kpis,
        ("calendar_events", "kpis", "funnel"),
        "a week's headline figures and funnel",
    ),
    "get_revenue_trend": Tool(
        revenue_trend,
        ("calendar_events", "kpis", "anomalies"),
        "revenue over all weeks",
    ),
    "get_anomalies": Tool(
        anomalies,
        ("anomalies",),
        "risks (down) and opportunities (up) of one week or of all",
    ),
    "get_segments": Tool(
        segments,
        tuple(SEGMENT_SECTIONS.values()),
        "a week by channel, device, country or campaign",
    ),
    "get_customers": Tool(
        customers, ("customers",), "a week's purchasers and customer segments"
    ),
    "get_products": Tool(
        products, ("products",), "a week's best and worst products and its categories"
    ),
    "get_brief": Tool(brief, (), "a week's published brief"),
}


def load_tool_payloads(
    archive: DataFrame, *tools: str, published: DataFrame | None = None
) -> DataFrame:
    """Load valid payloads, parsing only the sections the given tools read. get_brief requires `published` briefs."""
    sections = dict.fromkeys(
        section for tool in tools for section in TOOLS[tool].sections
    )
    payloads = (
        with_sections(filter_valid_payloads(archive), *sections)
        if sections
        else filter_valid_payloads(archive)
    ).drop("payload_json")
    if published is None:
        return payloads
    return payloads.join(
        published.select("payload_id", "status", "brief"), "payload_id", "left"
    )


def answer_requests(
    tool: str,
    requests: DataFrame,
    archive: DataFrame,
    published: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and answer the requests for one tool in a single pass over the archive."""
    payloads = checkpoint(load_tool_payloads(archive, tool, published=published))
    return TOOLS[tool].answer(
        resolve_weeks(requests.filter(is_tool_request(tool)).distinct(), payloads),
        payloads,
    )


def is_tool_request(tool: str) -> Column:
    """Return a predicate matching requests with exactly this tool name."""
    return F.col("tool") == tool
