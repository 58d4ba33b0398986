"""Pure-Python reference implementation of the reply and brief logic, used to verify the Spark jobs."""

import json
import re
from collections import Counter, defaultdict
from functools import cached_property
from statistics import mean

from tests.support.compare import read_table
from weekglass.operators.fallback import METRIC_OWNERS
from weekglass.operators.replies import (
    ITEM_FIELDS,
    MAX_ITEMS,
    MIN_ITEMS,
    OWNER_KEYWORDS,
    VOCABULARIES,
)

SEVERITIES = ["critical", "warning", "watch"]
COST_COLUMNS = ("latency_s", "prompt_tokens", "completion_tokens")
_DAY = "[0-9]{1,2}(st|nd|rd|th)?"
_MONTH = "(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*"
_DATE_PATTERNS = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    rf"{_DAY}\s+{_MONTH}",
    rf"{_MONTH}\s+{_DAY}",
    "(19|20)[0-9]{2}",
)
_NUMBER_PATTERN = r"(?<![\w.])[-+]?[$£€]?(?P<digits>([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?)\s*(?P<suffix>%|[kKmM]\b|)"


def select_fields(row: dict, *names: str) -> dict:
    return {name: row.get(name) for name in names}


def parse_strict_object(text: str | None, **options) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=int, **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_json_object(text: str | None) -> tuple[str, dict | None]:
    sentinel_statuses = {
        "__EMPTY_OUT_OF_TOKENS__": "out_of_tokens",
        "__EMPTY__": "empty",
        None: "empty",
    }
    if text in sentinel_statuses:
        return sentinel_statuses[text], None
    text = "".join(re.split("(?s)<think>.*?</think>", text))
    if not {"{", "}"} <= set(text):
        return "no_object", None
    match parsed := parse_strict_object(
        text[text.index("{") : text.rindex("}") + 1]
    ), list((parsed or {}).values()):
        case None, _:
            return "bad_json", None
        case _, [dict() as inner]:
            return "ok", inner
    return "ok", parsed


def extract_numbers(text: str) -> list[dict]:
    text = re.sub("[−–]", "-", text)
    for pattern in _DATE_PATTERNS:
        text = re.sub(rf"(?i)\b{pattern}\b", " ", text)
    return [
        {
            "position": position,
            "token": match[0].rstrip(),
            "value": float(match["digits"].replace(",", "")),
            "decimals": len(match["digits"].partition(".")[2]),
            "suffix": match["suffix"].lower(),
        }
        for position, match in enumerate(re.finditer(_NUMBER_PATTERN, text), 1)
    ]


def get_leaf_values(value: object) -> list:
    if isinstance(value, dict | list):
        return [
            leaf
            for child in (value.values() if isinstance(value, dict) else value)
            for leaf in get_leaf_values(child)
        ]
    return [value]


def extract_magnitudes(value: object) -> set[float]:
    text_numbers = {
        number["value"]
        for leaf in get_leaf_values(value)
        if type(leaf) is str
        for number in extract_numbers(leaf)
    }
    return text_numbers | {
        float(abs(leaf))
        for leaf in get_leaf_values(value)
        if type(leaf) in (int, float)
    }


def check_numeric_claims(
    texts: object, allowed_values: set[float]
) -> tuple[int, list[str]]:
    """Return the count of numeric claims in the strings of `texts` and the tokens unsupported by `allowed_values`."""

    def is_supported(value: float, decimals: int, suffix: str, **_) -> bool:
        divisor = {"k": 1000, "m": 1000000}.get(suffix, 1)
        rounding_units = [10.0**-decimals]
        if value >= 100 and not decimals and divisor == 1:
            rounding_units += [unit for unit in (10, 100, 1000) if value % unit == 0]
        return any(
            abs(allowed / divisor - value) <= unit / 2 + 1e-9
            for allowed in allowed_values
            for unit in rounding_units
        )

    numbers = [
        number
        for text in get_leaf_values(texts)
        if type(text) is str
        for number in extract_numbers(text)
    ]
    claims = [
        number
        for number in numbers
        if number["value"] > 10 or number["decimals"] or number["suffix"]
    ]
    return len(claims), [
        number["token"] for number in claims if not is_supported(**number)
    ]


def extract_raw_texts(brief: dict) -> dict[str, str]:
    def stringify(value: object) -> str:
        return (
            value
            if type(value) is str
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    texts = {"headline": brief.get("headline")}
    for section, max_items in MAX_ITEMS.items():
        items = brief.get(section)
        items = [items] if type(items) is str else items if type(items) is list else []
        for index, item in enumerate(items[:max_items]):
            if section not in ITEM_FIELDS:
                texts[f"{section}[{index}]"] = " ".join(
                    map(stringify, item.values() if type(item) is dict else [item])
                )
            elif type(item) is dict:
                texts |= {
                    f"{section}[{index}].{key}": item.get(key)
                    for key in ITEM_FIELDS[section]
                }
    return {path: text for path, text in texts.items() if type(text) is str}


def normalize_text(path: str, text: str) -> str:
    field = path.rpartition(".")[2]
    if field == "owner":
        teams = [
            team
            for team, keywords in OWNER_KEYWORDS.items()
            if re.search("|".join(keywords), text.lower())
        ]
        return [*teams, text][0]
    if field in VOCABULARIES:
        normalized = text.lower().strip()
        return [
            *(
                term
                for term, synonyms in VOCABULARIES[field].items()
                if normalized in synonyms
            ),
            normalized,
        ][0]
    return text


def find_invalid_sections(brief: dict, texts: dict[str, str]) -> str:
    invalid_sections = set() if "headline" in texts else {"headline"}
    for section, max_items in MAX_ITEMS.items():
        items = brief.get(section, [])
        item_count = (
            min(len(items), max_items)
            if type(items) is list
            else 1 if type(items) is str else -1
        )
        fields = [
            (key, texts.get(f"{section}[{index}].{key}"))
            for index in range(item_count)
            for key in ITEM_FIELDS.get(section, ())
        ]
        has_invalid_field = any(
            text is None or text not in VOCABULARIES.get(key, [text])
            for key, text in fields
        )
        if has_invalid_field or item_count < MIN_ITEMS.get(section, 0):
            invalid_sections.add(section)
    return ",".join(sorted(invalid_sections))


def build_fallback_texts(payload_json: str) -> dict[str, str]:
    payload = parse_strict_object(payload_json, parse_float=str, parse_int=str)
    revenue, sessions, conversion_rate = (
        payload["kpis"][name] for name in ("revenue", "sessions", "conversion_rate")
    )
    changes, actions, headlines = [], [], []
    for category in ("risks", "opportunities"):
        for anomaly in payload["anomalies"][category]:
            label = anomaly["metric_label"]
            severity = anomaly["severity"]
            segment = (
                "the whole business"
                if anomaly["dimension"] == "total"
                else "{dimension} {dimension_value}".format(**anomaly)
            )
            change_text = "{previous_value} to {current_value} ({change_pct}%).".format(
                **anomaly
            )
            headlines.append(
                f"{label} changed {anomaly['change_pct']}% vs previous week in {segment}."
            )
            changes.append(
                (
                    f"{label} ({segment})",
                    change_text,
                    severity if category == "risks" else "positive",
                )
            )
            owner = (
                "Analytics & tracking"
                if "check_tracking" in anomaly
                else METRIC_OWNERS.get(anomaly["metric"])
            )
            action_and_reason = (
                f"Investigate {label.lower()} in {segment}.",
                f"Flagged {severity} by the anomaly engine.",
            )
            if category == "risks":
                actions.append(
                    (
                        *action_and_reason,
                        owner or "Performance marketing",
                        "high" if severity == "critical" else "medium",
                        f"{label} {change_text}",
                    )
                )
    default_action = (
        "No action needed beyond routine monitoring.",
        "No material risks detected.",
        "Performance marketing",
        "low",
    )
    items = {
        "what_changed": changes[:4]
        or [("Stable week", "No material changes.", "watch")],
        "actions": actions or [(*default_action, f"Revenue {revenue['change_pct']}%.")],
    }
    return extract_raw_texts(
        {
            "headline": [
                *headlines,
                f"Revenue changed {revenue['change_pct']}% vs previous week.",
            ][0],
            "executive_summary": [
                "Revenue {current} vs {previous} ({change_pct}%).".format(**revenue),
                "Sessions {current} ({change_pct}%), conversion rate {rate}%.".format(
                    **sessions, rate=conversion_rate["current"]
                ),
            ],
            "data_caveats": payload["data_quality"]["notes"],
            **{
                name: [
                    dict(zip(ITEM_FIELDS[name], item, strict=True))
                    for item in items[name]
                ]
                for name in items
            },
        }
    )


def build_headline(payload: dict) -> str:
    prefixes = {
        "risks": ["CRITICAL RISK", "WARNING", "WATCH"],
        "opportunities": ["MAJOR UPSIDE", "NOTABLE UPSIDE", "UPSIDE"],
    }
    for level, severity in enumerate(SEVERITIES):
        for category in prefixes:
            for anomaly in payload["anomalies"][category][:1]:
                if anomaly["severity"] == severity:
                    return (
                        f"{prefixes[category][level]}: {anomaly['metric_label']} {_format_signed_percent(anomaly['change_pct'])} vs previous week"
                        + " [{dimension}: {dimension_value}]".format(**anomaly)
                        * (anomaly["dimension"] != "total")
                        + " (returning to normal after an unusual week)"
                        * (anomaly["rule"] == "reverting_to_baseline")
                        + " - check tracking before acting"
                        * ("check_tracking" in anomaly)
                    )
    return f"Stable week: revenue {_format_signed_percent(payload['kpis']['revenue']['change_pct'])} vs previous week"


def _format_signed_percent(change_pct: float | None) -> str:
    return "n/a" if change_pct is None else f"{change_pct:+z.1f}%"


def filter_texts_by_path(texts: dict[str, str], pattern: str) -> list[str]:
    """Return the texts whose path starts with a match for the regex `pattern`."""
    return [text for path, text in texts.items() if re.match(pattern, path)]


class ReferenceBriefs:
    """Compute the expected rows of the brief queries for a data directory, with a method named after each query."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.archive = [
            {**row, "doc": parse_strict_object(row["payload_json"])}
            for row in read_table(data_dir, "saved_payloads")
        ]
        self.payloads = {
            row["payload_id"]: row for row in self.archive if row["doc"] is not None
        }
        self.allowed = {
            payload_id: extract_magnitudes(row["doc"])
            for payload_id, row in self.payloads.items()
        }

    @cached_property
    def replies(self) -> list[dict]:
        rows = list(
            {
                row["reply_id"]: row
                for row in read_table(self.data_dir, "brief_replies")
            }.values()
        )
        for row in rows:
            row["status"], row["found"] = extract_json_object(row["raw_text"])
            row["written"] = extract_raw_texts(row["found"] or {})
            row["texts"] = {
                path: normalize_text(path, text)
                for path, text in row["written"].items()
            }
            row["bad_fields"] = find_invalid_sections(row["found"] or {}, row["texts"])
            if row["bad_fields"]:
                row["outcome"] = (
                    "bad_schema" if row["status"] == "ok" else row["status"]
                )
            elif row["payload_id"] not in self.payloads:
                row["outcome"] = "no_payload"
            else:
                row["numbers_checked"], invalid_tokens = check_numeric_claims(
                    row["texts"], self.allowed[row["payload_id"]]
                )
                row |= {
                    "invalid_count": len(invalid_tokens),
                    "invalid_tokens": "|".join(sorted(invalid_tokens)),
                    "passed": not invalid_tokens,
                }
                row["outcome"] = "invented" if invalid_tokens else "passed"
        return rows

    @cached_property
    def runs(self) -> list[dict]:
        attempts_by_run = defaultdict(list)
        for row in sorted(
            self.replies,
            key=lambda row: (row["run_no"], row["attempt"], row["reply_id"]),
        ):
            attempts = attempts_by_run[row["payload_id"], row["model"], row["run_no"]]
            if len(attempts) < 3 and not any(
                attempt.get("passed") for attempt in attempts
            ):
                attempts.append(row)
        return [self._settle(attempts) for attempts in attempts_by_run.values()]

    def _settle(self, attempts: list[dict]) -> dict:
        last_attempt = attempts[-1]
        payload = self.payloads.get(attempts[0]["payload_id"])
        run = {
            **(payload or {}),
            **select_fields(last_attempt, "payload_id", "model", "run_no"),
            "used": attempts,
            "attempts": len(attempts),
        }
        run |= {
            column: sum(row[column] or 0 for row in attempts) for column in COST_COLUMNS
        }
        if last_attempt.get("passed"):
            run |= {
                "status": "validated",
                "texts": last_attempt["texts"],
                "chosen_reply_id": last_attempt["reply_id"],
            }
        elif payload and len(attempts) == 3:
            run |= {
                "status": "fallback",
                "texts": build_fallback_texts(payload["payload_json"]),
            }
        else:
            return {**run, "status": "error"}
        texts, doc = run["texts"], payload["doc"]
        flagged_entries = [
            *doc["anomalies"]["risks"],
            *doc["anomalies"]["opportunities"],
            *doc["products"]["high_interest_low_conversion"],
        ]
        if any(entry.get("check_tracking") for entry in flagged_entries):
            has_tracking_caveat = any(
                "track" in text.lower()
                for text in filter_texts_by_path(texts, "data_caveats")
            )
            run["tracking_flag_respected"] = (
                has_tracking_caveat
                or "Analytics & tracking" in filter_texts_by_path(texts, ".*owner")
            )
        if calendar_events := doc["calendar_events"]["this_week"]:
            keywords = [
                word.lower() for event in calendar_events for word in event.split()[1:2]
            ]
            run["calendar_used"] = any(
                keyword in text.lower()
                for keyword in keywords
                for text in texts.values()
            )
        return run | {
            "headline": texts["headline"],
            "numbers_checked": check_numeric_claims(texts, set())[0],
            "first_try_pass": attempts[0]["outcome"] == "passed",
            "invented_numbers_first_try": attempts[0].get("invalid_count"),
            "format_failures": sum("passed" not in row for row in attempts),
            "action_on_placeholder": any(
                re.search(r"<other>|\(data deleted\)|\(not set\)", text.lower())
                for text in filter_texts_by_path(texts, "actions")
            ),
        }

    @cached_property
    def current(self) -> dict[tuple, dict]:
        return {
            (run["payload_id"], run["model"]): run
            for run in self.runs
            if run["status"] != "error"
        }

    @cached_property
    def published(self) -> dict[int, dict]:
        primary_models = [row["model"] for row in self.pick_primary_model()[:1]]
        return {
            payload_id: run
            for (payload_id, model), run in self.current.items()
            if model in primary_models
        }

    def payload_scan(self):
        for row in self.archive:
            doc, week_starts = row["doc"], [
                payload["week_start"]
                for payload in self.payloads.values()
                if payload["site_id"] == row["site_id"]
            ]
            yield select_fields(row, "payload_id", "site_id", "week_start") | {
                "readable": doc is not None,
                "is_latest": doc is not None and row["week_start"] == max(week_starts),
                **{
                    name: doc and doc["kpis"][name]["current"]
                    for name in ("revenue", "sessions", "conversion_rate")
                },
                "revenue_change_pct": doc and doc["kpis"]["revenue"]["change_pct"],
                "biggest_leak": doc
                and (doc["funnel"]["biggest_leak"] or {}).get("step"),
                **{
                    name: doc and len(doc["anomalies"][name])
                    for name in ("risks", "opportunities")
                },
            }

    def weekly_headline(self):
        for row in self.payloads.values():
            yield {
                **select_fields(row, "payload_id", "site_id", "week_start"),
                "headline": build_headline(row["doc"]),
            }

    def allowed_numbers(self):
        return [
            {"payload_id": payload_id, "value": value}
            for payload_id, values in self.allowed.items()
            for value in values
        ]

    def fallback_brief(self):
        for payload_id, row in self.payloads.items():
            texts = build_fallback_texts(row["payload_json"])
            yield from (
                {"payload_id": payload_id, "path": path, "text": texts[path]}
                for path in texts
                if "actions" not in path
            )

    def fallback_actions(self):
        for payload_id, row in self.payloads.items():
            texts = build_fallback_texts(row["payload_json"])
            for position in range(len(filter_texts_by_path(texts, ".*owner"))):
                fields = {
                    name: texts[f"actions[{position}].{name}"]
                    for name in ITEM_FIELDS["actions"]
                }
                yield {"payload_id": payload_id, "position": position, **fields}

    def reply_json_extract(self):
        for row in self.replies:
            member_names = (
                None if row["found"] is None else ",".join(sorted(row["found"]))
            )
            yield {
                **select_fields(row, "reply_id", "status"),
                "member_names": member_names,
                "object_json": row["found"],
            }

    def brief_texts(self):
        for row in self.replies:
            yield from (
                {"reply_id": row["reply_id"], "path": path, "text": text}
                for path, text in row["texts"].items()
            )

    def brief_normalise(self):
        for row in self.replies:
            for path, raw_text in row["written"].items():
                if path.endswith(tuple(VOCABULARIES)):
                    yield {
                        "reply_id": row["reply_id"],
                        "path": path,
                        "given": raw_text,
                        "repaired": row["texts"][path],
                    }

    def brief_schema_check(self):
        for row in self.replies:
            if row["status"] == "ok":
                yield {
                    **select_fields(row, "reply_id", "bad_fields"),
                    "valid": not row["bad_fields"],
                }

    def number_extract(self):
        for row in self.brief_texts():
            yield from (
                select_fields(row, "reply_id", "path") | number
                for number in extract_numbers(row["text"])
            )

    def number_validate(self):
        columns = (
            "reply_id",
            "payload_id",
            "numbers_checked",
            "invalid_count",
            "invalid_tokens",
            "passed",
        )
        return [select_fields(row, *columns) for row in self.replies if "passed" in row]

    def reply_tally(self):
        reply_counts = Counter()
        invalid_counts = Counter()
        for row in self.replies:
            key = (row["model"], row["replied_at"].date(), row["outcome"])
            reply_counts[key] += 1
            invalid_counts[key] += row.get("invalid_count", 0)
        columns = ("model", "reply_date", "outcome", "replies", "invented_numbers")
        return [
            dict(
                zip(
                    columns, (*key, reply_counts[key], invalid_counts[key]), strict=True
                )
            )
            for key in reply_counts
        ]

    def generate_briefs(self):
        columns = (
            "payload_id",
            "model",
            "run_no",
            "status",
            "attempts",
            "chosen_reply_id",
            "headline",
            "numbers_checked",
        )
        return [select_fields(run, *columns, *COST_COLUMNS) for run in self.runs]

    def brief_score(self):
        columns = (
            "payload_id",
            "model",
            "run_no",
            "status",
            "attempts",
            "first_try_pass",
            "invented_numbers_first_try",
        )
        quality_columns = (
            "format_failures",
            "tracking_flag_respected",
            "action_on_placeholder",
            "calendar_used",
        )
        return [
            select_fields(run, *columns, *quality_columns, *COST_COLUMNS)
            for run in self.runs
            if run["status"] != "error"
        ]

    def evaluate_models(self):
        def average(runs: list[dict], column: str, scale: int = 1) -> float | None:
            values = [
                run[column] * scale for run in runs if run.get(column) is not None
            ]
            return mean(values) if values else None

        for model in {model for _, model in self.current}:
            runs = [
                {**run, "ok": run["status"] == "validated"}
                for run in self.current.values()
                if run["model"] == model
            ]
            yield {
                "model": model,
                "weeks": len(runs),
                "validated_pct": average(runs, "ok", 100),
                "first_try_pass_pct": average(runs, "first_try_pass", 100),
                "invented_first_try_avg": average(runs, "invented_numbers_first_try"),
                "fallbacks": sum(not run["ok"] for run in runs),
                "format_failures": sum(run["format_failures"] for run in runs),
                "tracking_flags_respected_pct": average(
                    runs, "tracking_flag_respected", 100
                ),
                "actions_on_placeholders": sum(
                    run["action_on_placeholder"] for run in runs
                ),
                "calendar_used_pct": average(runs, "calendar_used", 100),
                **{f"avg_{column}": average(runs, column) for column in COST_COLUMNS},
            }

    def pick_primary_model(self):
        def sort_key(row: dict) -> tuple:
            return (
                -row["validated_pct"],
                row["invented_first_try_avg"] is None,
                row["invented_first_try_avg"],
                row["model"],
            )

        columns = ("model", "weeks", "validated_pct", "invented_first_try_avg")
        ranked = enumerate(sorted(self.evaluate_models(), key=sort_key), 1)
        return [
            {
                **select_fields(row, *columns),
                "model_rank": rank,
                "is_primary": rank == 1,
            }
            for rank, row in ranked
        ]

    def insight_upsert(self):
        columns = (
            "payload_id",
            "model",
            "site_id",
            "week_start",
            "run_no",
            "status",
            "attempts",
            "numbers_checked",
        )
        for run in self.current.values():
            derived_fields = {
                "run_id": f"week_{run['week_start']}",
                "invented_first_try": run["invented_numbers_first_try"],
            }
            yield select_fields(
                run, *columns, "headline", *COST_COLUMNS
            ) | derived_fields

    def failed_brief_runs(self):
        payloads_by_id = {row["payload_id"]: row for row in self.archive}
        for run in (run for run in self.runs if run["status"] != "validated"):
            payload, brief_key = payloads_by_id.get(
                run["payload_id"], {}
            ), select_fields(run, "payload_id", "model")
            reasons = {
                "missing_payload": not payload,
                "unreadable_payload": payload.get("doc") is None,
            }
            reasons |= {"stopped": len(run["used"]) < 3, "rejected": True}
            matching_runs = [
                other
                for other in self.runs
                if select_fields(other, *brief_key) == brief_key
            ]
            completed_run_nos = [
                other["run_no"] for other in matching_runs if other["status"] != "error"
            ]
            resolved_by = min(
                (run_no for run_no in completed_run_nos if run_no > run["run_no"]),
                default=None,
            )
            yield select_fields(run, *brief_key, "run_no", "status") | select_fields(
                payload, "site_id", "week_start"
            ) | {
                "reason": next(
                    reason for reason, applies in reasons.items() if applies
                ),
                "outcomes": "|".join(row["outcome"] for row in run["used"]),
                "invalid_tokens": run["used"][-1].get("invalid_tokens"),
                "resolved_by": resolved_by,
                "needs_rerun": run["status"] == "error" and resolved_by is None,
            }

    def report_caveats(self):
        for run in self.current.values():
            caveats = (
                filter_texts_by_path(run["texts"], "data_caveats")
                + run["doc"]["data_quality"]["notes"]
            )
            for position, caveat in enumerate(
                sorted(set(caveats), key=caveats.index)[:5], 1
            ):
                yield {
                    **select_fields(run, "payload_id", "model"),
                    "position": position,
                    "caveat": caveat,
                }
