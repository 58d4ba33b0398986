"""Brute-force Python reference implementations of the event jobs that are hard to express in SQL."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import read_table, run_sql
from tests.support.plain_briefs import select_fields, parse_strict_object
from weekglass.plans.statements import build_statement
from weekglass.sources.inputs import input_path


def classify_line(text: str) -> str:
    event = parse_strict_object(text)
    if event is None:
        return "malformed" if text else "blank"
    try:
        date.fromisoformat(re.fullmatch("[0-9]{8}", event.get("event_date"))[0])
    except (TypeError, ValueError):
        return "bad_date"
    if (
        type(event.get("event_timestamp")) is not int
        or not -(2**63) <= event["event_timestamp"] < 2**63
    ):
        return "bad_timestamp"
    return (
        "loaded"
        if type(event.get("event_name")) is str and event["event_name"]
        else "no_name"
    )


def find_connected_components(edges: list[tuple]) -> dict[object, set]:
    """Map each node to its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def compute_removal_effects(journeys: list[list[str]]) -> list[dict]:
    """Compute each channel's Markov chain removal effect. A journey lists its channels followed by 'won' or 'lost'."""
    transition_counts = Counter(
        transition
        for journey in journeys
        for transition in pairwise(["start", *journey])
    )
    outgoing_counts = Counter(state for state, _ in transition_counts.elements())

    def compute_conversion_prob(removed_channel: str | None) -> float:
        state_probs, conversion_prob = {"start": 1.0}, 0.0
        while sum(state_probs.values()) > 1e-15:
            next_probs = defaultdict(float)
            for (state, next_state), count in transition_counts.items():
                if state != removed_channel:
                    next_probs[next_state] += (
                        state_probs.get(state, 0.0) * count / outgoing_counts[state]
                    )
            state_probs = next_probs
            conversion_prob = conversion_prob + next_probs["won"]
        return conversion_prob

    baseline_prob = compute_conversion_prob(None)
    probs_after_removal = {
        channel: compute_conversion_prob(channel)
        for channel in outgoing_counts.keys() - {"start"}
    }
    return [
        {
            "channel": channel,
            "journeys": sum(channel in journey for journey in journeys),
            "conversion_all": baseline_prob,
            "conversion_without": prob_after_removal,
            "removal_effect": (
                1 - prob_after_removal / baseline_prob if baseline_prob else 0.0
            ),
        }
        for channel, prob_after_removal in probs_after_removal.items()
    ]


class ReferenceEvents:
    """Compute the expected rows of the event queries for a data directory, with a method named after each query."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def _sql(self, query_name: str) -> list[dict]:
        return run_sql(self.data_dir, build_statement(query_name))

    def load_event_shards(self):
        totals = defaultdict(lambda: Counter(lines=0, item_lines=0, revenue=0))
        for line in read_table(self.data_dir, "event_lines"):
            text = (line["raw_line"] or "").strip()
            total = totals[line["shard"], classify_line(text)]
            total["lines"] += 1
            event = parse_strict_object(text) if classify_line(text) == "loaded" else {}
            total["item_lines"] += (
                len(event["items"]) if type(event.get("items")) is list else 0
            )
            match event:
                case {
                    "event_name": "purchase",
                    "ecommerce": {"purchase_revenue": amount},
                }:
                    total["revenue"] += amount if type(amount) in (int, float) else 0
        return [
            {"shard": shard, "outcome": outcome, **total}
            for (shard, outcome), total in totals.items()
        ]

    def schema_profile(self):
        notes = {
            row["field_path"]: row for row in read_table(self.data_dir, "field_notes")
        }
        type_names = {
            pa.string(): "STRING",
            pa.int64(): "INTEGER",
            pa.float64(): "FLOAT",
        }
        table = pq.read_table(input_path(self.data_dir, "web_events"))
        queue = [("", table.schema, table.to_pylist())]
        for prefix, fields, records in queue:
            for field in fields:
                path = prefix + field.name
                field_type = type_names.get(field.type, "RECORD")
                values = [
                    record[field.name]
                    for record in records
                    if record[field.name] is not None
                ]
                if pa.types.is_list(field.type):
                    field_type, values = "REPEATED RECORD", [
                        entry for entries in values for entry in entries
                    ]
                    queue.append((f"{path}.", field.type.value_type, values))
                elif field_type == "RECORD":
                    queue.append((f"{path}.", field.type, values))
                note = select_fields(notes.get(path, {}), "meaning", "used_for")
                yield {
                    "field_path": path,
                    "field_type": field_type,
                    "filled": len(values),
                    **note,
                }

    def build_data_dictionary(self):
        (overview,) = self._sql("dataset_overview")
        date_range = (
            overview["first_day"]
            and f"{overview['first_day']} to {overview['last_day']}"
        )
        entries = [
            ("overview", date_range, overview["events"], overview["users"], None),
            *(
                ("event", row["event_name"], row["events"], row["users"], None)
                for row in self._sql("event_inventory")
            ),
            *(
                (
                    "parameter",
                    row["param_key"],
                    row["occurrences"],
                    None,
                    row["stored_in"],
                )
                for row in self._sql("param_inventory")
            ),
            *(
                ("field", row["field_path"], row["filled"], None, row["meaning"])
                for row in self.schema_profile()
            ),
        ]
        return [
            dict(
                zip(
                    ("section", "entry", "total", "users", "detail"), entry, strict=True
                )
            )
            for entry in entries
        ]

    def identity_stitching(self):
        identity_rows = run_sql(
            self.data_dir,
            "SELECT DISTINCT user_pseudo_id, user_id FROM web_events WHERE user_pseudo_id NOTNULL",
        )
        pairs = [
            (("cookie", row["user_pseudo_id"]), row["user_id"]) for row in identity_rows
        ]
        components = find_connected_components(
            [
                (cookie, ("account", account) if account else cookie)
                for cookie, account in pairs
            ]
        )
        for component in {
            id(component): component for component in components.values()
        }.values():
            cookies = sorted(
                node_id for node_type, node_id in component if node_type == "cookie"
            )
            counts = {
                "cookies": len(cookies),
                "accounts": len(component) - len(cookies),
            }
            yield from (
                {"user_pseudo_id": cookie, "person_key": cookies[0], **counts}
                for cookie in cookies
            )

    def channel_removal_attribution(self):
        sessions = [
            row
            for row in self._sql("session_segments")
            if row["dimension"] == "channel" and row["session_key"]
        ]
        converted_journeys = []
        open_journeys = defaultdict(list)
        for session in sorted(
            sessions, key=lambda row: (row["session_start_ts"], row["session_key"])
        ):
            open_journeys[session["user_pseudo_id"]].append(session["dimension_value"])
            if session["purchased"]:
                converted_journeys.append(
                    [*open_journeys.pop(session["user_pseudo_id"]), "won"]
                )
        return compute_removal_effects(
            converted_journeys
            + [[*journey, "lost"] for journey in open_journeys.values()]
        )
