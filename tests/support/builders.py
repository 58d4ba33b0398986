"""Builders for small input rows with sensible defaults. All data is synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekglass.sources.schemas import INPUT_SCHEMAS

FIRST_MONDAY = date(2020, 11, 2)


def nth_monday(week: int) -> date:
    """Return the Monday `week` weeks after FIRST_MONDAY."""
    return FIRST_MONDAY + timedelta(weeks=week)


def make_arrow_table(table_or_ddl: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table using an input table's schema or a DDL schema string. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(
            StructType.fromDDL(INPUT_SCHEMAS.get(table_or_ddl, table_or_ddl))
        ),
    )


def make_df(spark: SparkSession, table_or_ddl: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame using an input table's schema or a DDL schema string. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_or_ddl, rows),
        StructType.fromDDL(INPUT_SCHEMAS.get(table_or_ddl, table_or_ddl)),
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given input tables to `folder` as Parquet files and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_event(
    name="page_view",
    user="u",
    session=1,
    day=0,
    second=0,
    revenue=None,
    params=(),
    **overrides,
) -> dict:
    """Build an event `day` days after FIRST_MONDAY. `params` are (key, value) pairs appended after the session ID."""
    day_start = datetime.combine(FIRST_MONDAY, datetime.min.time(), UTC) + timedelta(
        days=day
    )
    param_pairs = [
        *([("ga_session_id", session)] if session is not None else []),
        *params,
    ]
    field_by_type = {str: "string_value", int: "int_value", float: "double_value"}
    return {
        "event_date": f"{day_start:%Y%m%d}",
        "event_timestamp": (int(day_start.timestamp()) + second) * 1_000_000,
        "event_name": name,
        "user_pseudo_id": user,
        "event_params": [
            {
                "key": key,
                "value": None if value is None else {field_by_type[type(value)]: value},
            }
            for key, value in param_pairs
        ],
        "ecommerce": {"purchase_revenue": revenue},
        **overrides,
    }


def make_weekly_metrics(
    week: int, segment=("total", "All traffic"), property_id=1, scale=1.0, **overrides
) -> dict:
    """Build a full week of metrics for a healthy segment; `scale` multiplies the default counts and revenue."""
    counts = {
        "users": 8000,
        "new_users": 4000,
        "sessions": 10000,
        "engaged_sessions": 6000,
        "sessions_with_product_view": 4000,
        "sessions_with_add_to_cart": 2000,
        "sessions_with_checkout": 1000,
        "converting_sessions": 400,
        "transactions": 400,
    }
    return {
        "property_id": property_id,
        "week_start": nth_monday(week),
        "dimension": segment[0],
        "dimension_value": segment[1],
        "days_in_data": 7,
        **{name: round(count * scale) for name, count in counts.items()},
        "revenue": round(20000.0 * scale, 2),
        **overrides,
    }


def make_signal(**overrides) -> dict:
    """Build an anomaly signal in the payload format."""
    return {
        "severity": "critical",
        "rule": "large_change",
        "dimension": "total",
        "dimension_value": "All traffic",
        "metric": "revenue",
        "metric_label": "Revenue",
        "current_value": 18240,
        "previous_value": 41370,
        "change_pct": -55.9,
        **overrides,
    }


def make_payload(
    risks=(), opportunities=(), occasions=(), notes=(), **kpi_overrides
) -> dict:
    """Build a minimal payload; each extra keyword argument sets a KPI to (current, previous, change_pct)."""
    default_kpis = {
        "revenue": (18240, 41370, -55.9),
        "sessions": (26480, 30100, -12),
        "conversion_rate": (1.37, 1.6, -14.4),
    }
    return {
        "run": {"week_start": "2020-11-09"},
        "calendar_events": {"this_week": list(occasions), "previous_week": []},
        "kpis": {
            name: dict(zip(("current", "previous", "change_pct"), values, strict=True))
            for name, values in {**default_kpis, **kpi_overrides}.items()
        },
        "funnel": {"steps": {}, "biggest_leak": None},
        "anomalies": {
            "counts": {"risks": {}, "opportunities": {}},
            "risks": list(risks),
            "opportunities": list(opportunities),
        },
        **{name: [] for name in ("channels", "devices", "countries", "campaigns")},
        "customers": {
            "this_week": {},
            "rfm_high_value_threshold": None,
            "rfm_segments": [],
        },
        "products": {
            "top_gainers": [],
            "top_decliners": [],
            "high_interest_low_conversion": [],
            "categories": [],
        },
        "data_quality": {"fields": [], "notes": list(notes)},
    }


def make_archive_row(
    payload_id: int, payload: dict | str | None, site_id=1, week=1
) -> dict:
    """Build a payload archive row."""
    payload_json = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "payload_id": payload_id,
        "site_id": site_id,
        "week_start": nth_monday(week),
        "payload_json": payload_json,
    }


def make_action(**overrides) -> dict:
    """Build a valid action item for a brief."""
    return {
        "action": "Look.",
        "why": "It fell.",
        "owner": "Merchandising",
        "priority": "low",
        "evidence": "-",
        **overrides,
    }


def make_brief_json(**section_overrides) -> str:
    """Build the JSON for a brief with optional section overrides. The default brief is valid and has no numbers."""
    return json.dumps(
        {
            "headline": "A slow week.",
            "executive_summary": ["Revenue fell.", "So did traffic."],
            "what_changed": [
                {"title": "Revenue", "detail": "Down.", "severity": "critical"}
            ],
            "actions": [make_action()],
            **section_overrides,
        }
    )


def make_reply(
    reply_id: int, text: str | None, payload_id=1, model="m", run_no=1, attempt=1, day=0
) -> dict:
    """Build a reply log row."""
    return {
        "reply_id": reply_id,
        "payload_id": payload_id,
        "model": model,
        "run_no": run_no,
        "attempt": attempt,
        "replied_at": datetime(2020, 11, 16, 23, 30) + timedelta(days=day),
        "raw_text": text,
        "latency_s": 1.5,
        "prompt_tokens": 100,
        "completion_tokens": None if attempt == 2 else 10,
    }
