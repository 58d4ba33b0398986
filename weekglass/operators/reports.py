"""Render final briefs as self-contained HTML pages, ready to be served or emailed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.measures import format_signed_percent
from weekglass.operators.briefs import merge_caveats
from weekglass.operators.joins import join_hot_keys
from weekglass.sources.archive import filter_valid_payloads, with_sections
from weekglass.sources.scratch import checkpoint

REPORTS_SCHEMA = """
    payload_id bigint, model string, site_id bigint, week_start date, revenue double, share_of_peak double,
    caveats array<string>, subject string, html string
"""
SUBJECT_TEMPLATE = "Marketing brief: week of %s"

# The KPIs shown in a report, as (label, decimals, format).
KPI_FORMATS = {
    "revenue": ("Revenue", 0, "$%s"),
    "transactions": ("Transactions", 0, "%s"),
    "sessions": ("Sessions", 0, "%s"),
    "conversion_rate": ("Conversion rate", 2, "%s%%"),
    "aov": ("Average order value", 2, "$%s"),
    "revenue_per_session": ("Revenue per session", 2, "$%s"),
    "engagement_rate": ("Engagement rate", 2, "%s%%"),
}
_HTML_HEAD = (
    '<!doctype html><meta charset="utf-8">'
    "<style>body{font-family:sans-serif;max-width:48em;margin:auto}td,th{padding:.2em .8em;text-align:left}</style>"
)


def render_reports(
    runs: DataFrame, archive: DataFrame, max_chart_weeks: int | None = None
) -> DataFrame:
    """Render one page per completed run: the brief, its week's KPIs, the site's weekly revenue and the caveats.

    The chart covers the site's full history, unless `max_chart_weeks` limits it to a window ending at
    the report week. In both cases, revenue is shown relative to the peak of the full history.
    All text that could come from a model or a site visitor is HTML-escaped.
    """
    weekly_kpis = checkpoint(
        with_sections(filter_valid_payloads(archive), "kpis").select(
            "payload_id", "site_id", "week_start", "kpis"
        )
    )
    facts = runs.join(weekly_kpis.select("payload_id", "kpis"), "payload_id")
    facts = join_hot_keys(facts, _build_revenue_histories(weekly_kpis), "site_id")
    subject = F.format_string(SUBJECT_TEMPLATE, F.col("week_start").cast("string"))
    chart_history = F.col("history")
    if max_chart_weeks is not None:
        chart_start = F.date_sub("week_start", 7 * (max_chart_weeks - 1))
        chart_history = F.filter(
            chart_history,
            lambda week: week["week_start"].between(chart_start, F.col("week_start")),
        )
    page = F.concat_ws(
        "\n",
        F.lit(_HTML_HEAD),
        _format_html(
            "<title>%s</title><p>%s</p>",
            subject,
            F.concat_ws(" | ", subject, "occasions"),
        ),
        _format_html("<h1>%s</h1>", F.col("brief.headline")),
        _render_bullet_list("Summary", F.col("brief.executive_summary")),
        _table(
            "Key figures",
            ("", "This week", "Week before", "Change"),
            F.array(*map(_render_kpi_row, KPI_FORMATS)),
        ),
        _table(
            "Revenue by week",
            ("Week", "Revenue", "Share of peak"),
            F.transform(chart_history, _render_history_row),
        ),
        _render_item_table(
            "What changed", "what_changed", ("severity", "title", "detail")
        ),
        _render_bullet_list("Possible causes", F.col("brief.likely_drivers")),
        _render_bullet_list("Risks", F.col("brief.risks")),
        _render_item_table(
            "Actions", "actions", ("priority", "action", "why", "evidence", "owner")
        ),
        _render_bullet_list("Caveats", merge_caveats()),
        _render_provenance(),
    )
    revenue = F.col("kpis.revenue.current")
    report_cols = {
        "revenue": revenue,
        "share_of_peak": revenue / F.col("peak"),
        "caveats": merge_caveats(),
        "subject": subject,
    }
    return facts.withColumns(report_cols).select(
        "payload_id", "model", "site_id", "week_start", *report_cols, page.alias("html")
    )


def _build_revenue_histories(weekly_kpis: DataFrame) -> DataFrame:
    """Return each site's weekly revenue `history` and its `peak`, which defaults to 1 if it is 0 or null."""
    history = F.sort_array(F.collect_list(F.struct("week_start", "revenue")))
    return (
        weekly_kpis.groupBy("site_id", "week_start")
        .agg(F.max_by("kpis.revenue.current", "payload_id").alias("revenue"))
        .groupBy("site_id")
        .agg(
            history.alias("history"),
            F.coalesce(F.nullifzero(F.max("revenue")), F.lit(1.0)).alias("peak"),
        )
    )


def _format_html(template: str, *values: Column) -> Column:
    def escape_html(text: Column) -> Column:
        for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(character), F.lit(entity))
        return text

    return F.format_string(template, *map(escape_html, values))


def _render_row(*cells: Column) -> Column:
    return _format_html(f"<tr>{'<td>%s</td>' * len(cells)}</tr>", *cells)


def _render_section(
    title: str, opening_html: str, fragments: Column, closing_html: str
) -> Column:
    body = F.nullif(F.array_join(fragments, ""), F.lit(""))
    return F.concat(F.lit(f"<h2>{title}</h2>{opening_html}"), body, F.lit(closing_html))


def _render_bullet_list(title: str, items: Column) -> Column:
    return _render_section(
        title,
        "<ul>",
        F.transform(items, lambda item: _format_html("<li>%s</li>", item)),
        "</ul>",
    )


def _table(title: str, headings: tuple[str, ...], rows: Column) -> Column:
    header_cells = "".join(f"<th>{heading.capitalize()}</th>" for heading in headings)
    return _render_section(title, f"<table><tr>{header_cells}</tr>", rows, "</table>")


def _render_item_table(title: str, section: str, fields: tuple[str, ...]) -> Column:
    return _table(
        title,
        fields,
        F.transform(
            f"brief.{section}", lambda item: _render_row(*(item[key] for key in fields))
        ),
    )


def _format_metric(metric: str, value: Column) -> Column:
    _, decimals, template = KPI_FORMATS[metric]
    return F.when(value.isNull(), "n/a").otherwise(
        F.format_string(template, F.format_number(value, decimals))
    )


def _render_kpi_row(metric: str) -> Column:
    kpi = F.col(f"kpis.{metric}")
    cells = (
        _format_metric(metric, kpi["current"]),
        _format_metric(metric, kpi["previous"]),
        format_signed_percent(kpi["change_pct"]),
    )
    return F.when(kpi.isNotNull(), _render_row(F.lit(KPI_FORMATS[metric][0]), *cells))


def _render_history_row(week: Column) -> Column:
    share_of_peak = F.zeroifnull(week["revenue"] / F.col("peak"))
    cell_tag = F.when(week["week_start"] == F.col("week_start"), "th").otherwise("td")
    template = (
        '<tr><%1$s>%2$s</%1$s><td>%3$s</td><td><meter value="%4$.3f"></meter></td></tr>'
    )
    return F.format_string(
        template,
        cell_tag,
        week["week_start"].cast("string"),
        _format_metric("revenue", week["revenue"]),
        share_of_peak,
    )


def _render_provenance() -> Column:
    model_template = "<p><small>Worded by %s. All %s of its numbers were found in the computed data.</small></p>"
    fallback_html = "<p><small>No draft passed the checks, so this brief was put together by rule.</small></p>"
    numbers_checked = F.col("numbers_checked").cast("string")
    return F.when(
        F.col("status") == "validated",
        _format_html(model_template, F.col("model"), numbers_checked),
    ).otherwise(fallback_html)
