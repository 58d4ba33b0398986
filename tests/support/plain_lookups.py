"""Pure-Python reference implementation of the lookups and the assistant, evaluated one request at a time."""

import re
from contextlib import suppress
from datetime import date
from functools import cached_property, partialmethod

from tests.support.awkward import TOOLS
from tests.support.compare import read_table
from tests.support.plain_briefs import (
    SEVERITIES,
    ReferenceBriefs,
    check_numeric_claims,
    extract_json_object,
    build_headline,
    get_leaf_values,
    extract_magnitudes,
    select_fields,
    filter_texts_by_path,
)

FILTER_FIELDS = ("severity", "dimension", "direction")
ANSWER_FIELDS = ("evidence", "likely_drivers", "recommended_action", "data_used")
ERROR_COLUMNS = ("first_error", "second_error")


def _build_comparison(name: str, metric: dict) -> dict:
    values = {
        "current_value": metric.get("current"),
        "previous_value": metric.get("previous"),
    }
    return {
        "name": name,
        **values,
        **select_fields(metric, "change_pct", "change_points"),
    }


class ReferenceLookups(ReferenceBriefs):
    """Extend `ReferenceBriefs` with the expected rows of each lookup query."""

    @cached_property
    def requests(self) -> list[dict]:
        return list(
            {
                row["request_id"]: row
                for row in read_table(self.data_dir, "lookup_requests")
            }.values()
        )

    def _weeks(self, site_id: int | None) -> list[dict]:
        return sorted(
            (row for row in self.payloads.values() if row["site_id"] == site_id),
            key=lambda row: row["week_start"],
        )

    def _resolve(self, site_id: int | None, week_text: str | None) -> tuple[str, dict]:
        weeks = self._weeks(site_id)
        if not weeks:
            return "none", {}
        with suppress(TypeError, ValueError):
            requested_date = date(
                *map(
                    int, re.findall("^([0-9]{4})-([0-9]{2})-([0-9]{2})|$", week_text)[0]
                )
            )
            for row in reversed(weeks):
                if row["week_start"] <= requested_date:
                    return (
                        "exact" if row["week_start"] == requested_date else "earlier"
                    ), row
            return "first", weeks[0]
        return "latest", weeks[-1]

    def _look_up(self, request: dict) -> list[dict]:
        tool, weeks = request["tool"], self._weeks(request["site_id"])
        if weeks and not (
            tool == "get_revenue_trend"
            or (tool == "get_anomalies" and not request["week_text"])
        ):
            weeks = [self._resolve(request["site_id"], request["week_text"])[1]]
        handler = getattr(self, tool.removeprefix("get"))
        rows = [
            {"week_start": week["week_start"], **row}
            for week in weeks
            for row in handler(week, request)
        ]
        if tool == "get_anomalies":
            rows.sort(
                key=lambda row: (row["week_start"], SEVERITIES.index(row["severity"]))
            )
            return [
                {**row, "position": position}
                for position, row in enumerate(rows[:12], 1)
            ]
        return rows

    def _week_kpis(self, week, request):
        doc = week["doc"]
        for section, metrics in (
            ("kpi", doc["kpis"]),
            ("funnel", doc["funnel"]["steps"]),
        ):
            for name, metric in metrics.items():
                is_biggest_leak = name == (doc["funnel"]["biggest_leak"] or {}).get(
                    "step"
                )
                calendar_events = ", ".join(doc["calendar_events"]["this_week"])
                yield {
                    "section": section,
                    **_build_comparison(name, metric),
                    "biggest_leak": is_biggest_leak,
                    "occasions": calendar_events,
                }

    def _revenue_trend(self, week, request):
        doc = week["doc"]
        risk_counts = {
            f"n_{severity}": doc["anomalies"]["counts"]["risks"].get(severity, 0)
            for severity in SEVERITIES[:2]
        }
        revenue = doc["kpis"]["revenue"]
        yield {
            "revenue": revenue["current"],
            "revenue_change_pct": revenue["change_pct"],
            **risk_counts,
            "headline": build_headline(doc),
        }

    def _anomalies(self, week, request):
        filters = {
            **request,
            "direction": request["direction"] in ("up", "down")
            and request["direction"],
        }
        for category, direction in (("risks", "down"), ("opportunities", "up")):
            for entry in week["doc"]["anomalies"][category]:
                anomaly = {"check_tracking": False, **entry, "direction": direction}
                if all(
                    anomaly[name] == filters[name]
                    for name in FILTER_FIELDS
                    if filters[name]
                ):
                    value_columns = ("current_value", "previous_value", "change_pct")
                    yield select_fields(
                        anomaly,
                        *FILTER_FIELDS,
                        "dimension_value",
                        "metric_label",
                        *value_columns,
                        "check_tracking",
                    )

    def _segments(self, week, request):
        section_by_dimension = {
            "device": "devices",
            "country": "countries",
            "campaign": "campaigns",
        }
        dimension = (
            request["dimension"]
            if request["dimension"] in section_by_dimension
            else "channel"
        )
        for position, entry in enumerate(
            week["doc"][section_by_dimension.get(dimension, "channels")], 1
        ):
            yield {
                **entry,
                "position": position,
                "dimension": dimension,
                "charted": entry["revenue_change_pct"] is not None,
            }

    def _customers(self, week, request):
        customers = week["doc"]["customers"]
        entries = [
            ("measure", name, metric) for name, metric in customers["this_week"].items()
        ] + [
            (
                "rfm",
                entry["segment"],
                {
                    **entry,
                    "current": entry["customers"],
                    "previous": entry["customers_previous_week"],
                },
            )
            for entry in customers["rfm_segments"]
        ]
        for section, name, entry in entries:
            extra_fields = select_fields(
                entry,
                "description",
                "customers_change",
                "revenue_to_date",
                "avg_spend",
                "avg_recency_days",
            )
            threshold = customers["rfm_high_value_threshold"]
            yield {
                "section": section,
                **_build_comparison(name, entry),
                **extra_fields,
                "high_value_threshold": threshold,
            }

    def _products(self, week, request):
        count_columns = (
            "views_cur",
            "units_cur",
            "adds_to_cart_cur",
            "purchase_lines_cur",
        )
        for list_name, entries in week["doc"]["products"].items():
            for position, entry in enumerate(entries, 1):
                normalized = {
                    key.removeprefix("item_").replace("category", "name"): value
                    for key, value in entry.items()
                }
                fields = select_fields(
                    normalized,
                    "name",
                    "revenue_cur",
                    "revenue_prev",
                    "revenue_delta",
                    "view_to_purchase_pct",
                    *count_columns,
                )
                yield {
                    "list_name": list_name,
                    "position": position,
                    **fields,
                    **select_fields(entry, "check_tracking"),
                }

    def _brief(self, week, request):
        run = self.published.get(week["payload_id"], {"texts": {}})
        for path, text in run["texts"].items():
            if path.startswith(
                ("headline", "executive_summary", "actions", "data_caveats")
            ):
                yield {"status": run["status"], "path": path, "text": text}

    def _answers(self, tool: str):
        for request in self.requests:
            if request["tool"] == tool:
                yield from (
                    {"request_id": request["request_id"], **row}
                    for row in self._look_up(request)
                )

    get_week_kpis = partialmethod(_answers, "get_week_kpis")
    get_revenue_trend = partialmethod(_answers, "get_revenue_trend")
    get_anomalies = partialmethod(_answers, "get_anomalies")
    get_segments = partialmethod(_answers, "get_segments")
    get_customers = partialmethod(_answers, "get_customers")
    get_products = partialmethod(_answers, "get_products")
    get_brief = partialmethod(_answers, "get_brief")

    def asof_week(self):
        for request in self.requests:
            match_kind, week = self._resolve(request["site_id"], request["week_text"])
            yield {
                "request_id": request["request_id"],
                "match_kind": match_kind,
                **select_fields(week, "week_start", "payload_id"),
            }

    def week_overview(self):
        for payload_id, row in self.payloads.items():
            risk_labels = [
                risk["metric_label"]
                + " ({dimension}: {dimension_value})".format(**risk)
                * (risk["dimension"] != "total")
                for risk in row["doc"]["anomalies"]["risks"][:5]
            ]
            run = self.published.get(
                payload_id,
                {
                    "status": "signals",
                    "headline": build_headline(row["doc"]),
                    "texts": {},
                },
            )
            yield select_fields(row, "payload_id", "site_id", "week_start") | {
                "origin": run["status"],
                "headline": run["headline"],
                "changes": "|".join(
                    filter_texts_by_path(run["texts"], ".*title") or risk_labels
                ),
                "action_count": len(filter_texts_by_path(run["texts"], ".*owner")),
            }

    def _calls(self, turn: dict) -> list[dict]:
        planned_calls = (extract_json_object(turn["plan_text"])[1] or {}).get("calls")
        if type(planned_calls) is not list or not planned_calls:
            planned_calls = [
                {"tool": tool, "args": {"week": ""}}
                for tool in ("get_week_kpis", "get_anomalies")
            ]
        calls = []
        for position, call in enumerate(planned_calls[:3], 1):
            if (
                type(call) is dict
                and call.get("tool") in TOOLS
                and self._weeks(turn["site_id"])
            ):
                raw_args = call["args"] if type(call.get("args")) is dict else {}
                args = {
                    name: value
                    for name, value in raw_args.items()
                    if type(value) is str and value
                }
                week_start = self._resolve(
                    turn["site_id"], args.get("week", turn["selected_week"])
                )[1]["week_start"]
                if call["tool"] == "get_revenue_trend" or (
                    call["tool"] == "get_anomalies" and "week" not in raw_args
                ):
                    week_start = None
                calls.append(
                    {
                        "position": position,
                        "tool": call["tool"],
                        "week_start": week_start,
                        **select_fields(args, *FILTER_FIELDS),
                    }
                )
        return calls

    def assistant_plan_calls(self):
        for turn in read_table(self.data_dir, "assistant_turns"):
            yield from (
                {"turn_id": turn["turn_id"], **call} for call in self._calls(turn)
            )

    def answer_questions(self):
        for turn in read_table(self.data_dir, "assistant_turns"):
            outcome = (
                self._judge(turn)
                if self._weeks(turn["site_id"])
                else {"status": "no_data", "attempts": 0}
            )
            outcome |= {"turn_id": turn["turn_id"], "calls": len(self._calls(turn))}
            yield select_fields(
                outcome,
                "turn_id",
                "status",
                "calls",
                "attempts",
                "answer",
                "numbers_checked",
            )

    def answer_questions_with_model(self):
        """Simulate a model by replaying the logged replies, treating a missing reply as a failed call."""
        for turn in read_table(self.data_dir, "assistant_turns"):
            outcome = {
                "status": "no_data",
                "attempts": 0,
                "turn_id": turn["turn_id"],
                "calls": len(self._calls(turn)),
            }
            if weeks := self._weeks(turn["site_id"]):
                outcome |= self._judge(
                    {
                        **turn,
                        "answer_texts": [*(turn["answer_texts"] or []), None, None],
                    }
                )
                outcome |= {
                    "first_week": weeks[0]["week_start"],
                    "last_week": weeks[-1]["week_start"],
                }
                outcome |= select_fields(
                    self._resolve(turn["site_id"], turn["selected_week"])[1],
                    "week_start",
                )
            base_columns = (
                "turn_id",
                "status",
                "calls",
                "attempts",
                "answer",
                "numbers_checked",
            )
            yield select_fields(
                outcome,
                *base_columns,
                "first_week",
                "last_week",
                "week_start",
                *ANSWER_FIELDS,
                *ERROR_COLUMNS,
            )

    def _judge(self, turn: dict) -> dict:
        tool_results = [
            {**row, "position": None, "path": None}
            for call in self._calls(turn)
            for row in self._look_up(
                {
                    **call,
                    "site_id": turn["site_id"],
                    "week_text": str(call["week_start"] or ""),
                }
            )
        ]
        texts = (turn["answer_texts"] or [])[:2]
        errors = {}
        for attempt, text in enumerate(texts, 1):
            parsed = extract_json_object(text)[1]
            response = select_fields(parsed or {}, "answer", *ANSWER_FIELDS)
            numbers_checked, invalid_tokens = check_numeric_claims(
                response, extract_magnitudes(tool_results)
            )
            error_conditions = {
                "call failed": text is None,
                "no object": parsed is None,
                "empty answer": type(response["answer"]) is not str
                or not response["answer"],
                f"unverified numbers: {', '.join(invalid_tokens[:6])}": invalid_tokens,
            }
            if not any(error_conditions.values()):
                flattened = {
                    name: "|".join(
                        leaf
                        for leaf in get_leaf_values(response[name])
                        if type(leaf) is str
                    )
                    for name in response
                }
                return {
                    "status": "answered",
                    "attempts": attempt,
                    "numbers_checked": numbers_checked,
                    **flattened,
                    **errors,
                }
            errors[ERROR_COLUMNS[attempt - 1]] = next(
                message for message, applies in error_conditions.items() if applies
            )
        return {"status": "data_only", "attempts": len(texts), **errors}
