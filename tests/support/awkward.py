"""Edge-case input rows. All data is synthetic, and the malformed strings are intentional."""

import json
from datetime import datetime
from itertools import product

from tests.support.builders import (
    make_action,
    make_brief_json,
    make_payload,
    make_event,
    make_weekly_metrics,
    make_reply,
    make_archive_row,
    make_signal,
)

BASE_ID = 9_000_000
SITE, EMPTY_SITE = BASE_ID + 1, BASE_ID + 2
TOOLS = (
    "get_week_kpis",
    "get_revenue_trend",
    "get_anomalies",
    "get_segments",
    "get_customers",
    "get_products",
    "get_brief",
)


def web_events() -> list[dict]:
    item = {
        "item_id": None,
        "item_name": " (not set)",
        "item_category": None,
        "price": 2.5,
        "quantity": 3,
    }
    order = {"purchase_revenue": 40.0, "transaction_id": "twice"}
    return [
        make_event(
            user="",
            params=[("source", ""), ("session_engaged", 1), ("ga_session_number", 1)],
        ),
        make_event(user="a-", session=1),
        make_event(user="a", session=-1),
        make_event(
            user="ties",
            params=[
                ("source", "\U0001f600"),
                ("medium", None),
                ("medium", "second entry"),
            ],
        ),
        make_event(user="ties", params=[("source", "￮"), ("campaign", " <Other>　")]),
        make_event(
            user="ties",
            second=-5,
            params=[("ga_session_id", 99), (None, 1.5), ("source", 7)],
        ),
        make_event(user="midnight", day=6, second=86_399),
        make_event(
            "purchase", user="midnight", day=7, revenue=12.5, items=[item, item]
        ),
        make_event(
            "purchase",
            user=None,
            session=None,
            revenue=-3.0,
            items=[{**item, "price": None}],
        ),
        make_event("purchase", user="refund", day=8, ecommerce=order),
        make_event(
            "purchase",
            user="refund",
            session=2,
            day=15,
            ecommerce={**order, "purchase_revenue": -40.0},
        ),
        make_event("Purchase", user="shouting", revenue=1000.0, items=[item]),
        make_event("purchase", user="bare", event_params=None, ecommerce=None),
        make_event(user="text-id", session="17"),
        *(
            make_event(user=f"chain{n + offset}", user_id=f"chain{n}")
            for n in range(6)
            for offset in (0, 1)
        ),
        make_event(user=None, user_id="chain0"),
        make_event(user="loner", user_id=""),
    ]


def event_lines() -> list[dict]:
    valid_event = {
        "event_date": "20201102",
        "event_timestamp": 5,
        "event_name": "purchase",
    }
    purchase = {
        **valid_event,
        "ecommerce": {"purchase_revenue": 10},
        "items": [{"item_id": "a"}],
    }
    variants = [
        {"event_date": 20201102},
        {"event_date": "20210229"},
        {"event_date": "20201102\n"},
        {"event_date": "00001102"},
        {"event_date": "٢٠٢٠١١٠٢"},
        {"event_timestamp": 5.0},
        {"event_timestamp": "5"},
        {"event_timestamp": True},
        {"event_timestamp": 2**63},
        {"event_timestamp": -(2**63)},
        {"event_name": 5},
        {"event_name": ""},
        {"event_name": {"is": "purchase"}},
        {"ecommerce": {"purchase_revenue": "NaN"}},
        {"ecommerce": [{"purchase_revenue": 10}], "device": "phone", "user_id": 12},
        {"items": {"item_id": "a"}},
        {"items": [1, {"item_id": 2, "price": "x"}, None, [{"item_id": "nested"}]]},
    ]
    lines = [json.dumps({**variant, **purchase, **variant}) for variant in variants]
    valid_line = json.dumps(purchase)
    lines += [
        f" {valid_line}\t",
        valid_line + valid_line,
        valid_line + "]",
        f"[{valid_line}]",
        "null",
        " ",
        valid_line.replace('"', "'"),
    ]
    lines.append(valid_line[:-1] + ', "event_name": "refund"}')
    return [
        {"line_id": BASE_ID + n, "shard": f"odd/{n}" if n else "", "raw_line": line}
        for n, line in enumerate(lines)
    ]


def property_weeks() -> list[dict]:
    sparse_segment = ("device", "tablet")
    return [
        *(
            make_weekly_metrics(week, property_id=BASE_ID, revenue=0.1)
            for week in range(4)
        ),
        make_weekly_metrics(4, property_id=BASE_ID, days_in_data=6),
        make_weekly_metrics(6, property_id=BASE_ID, revenue=-500.0, days_in_data=8),
        make_weekly_metrics(7, property_id=BASE_ID, scale=1.25),
        make_weekly_metrics(8, property_id=BASE_ID, scale=0),
        *(
            make_weekly_metrics(week, sparse_segment, BASE_ID, scale=0.5 + week / 7)
            for week in (0, 1, 3, 4, 5, 6, 7, 8)
        ),
        make_weekly_metrics(0, sparse_segment, BASE_ID + 1),
    ]


def saved_payloads() -> list[dict]:
    extreme_signal = make_signal(
        current_value=12345678.9,
        previous_value=0.00001,
        change_pct=-0.04,
        check_tracking=True,
    )
    quoted_signal = make_signal(
        severity="watch",
        dimension="country",
        dimension_value='50% "off", \\ 7.50',
        metric="aov",
    )
    complex_payload = make_payload(
        risks=[extreme_signal, quoted_signal, *[quoted_signal] * 12],
        opportunities=[make_signal(change_pct=1234)],
        occasions=["2020-11-09: Stocktake: Last Call", "2020-11-10: "],
        notes=["Same.", "Same.", "same.", "Up 1,250 on 3 May 2020.", "x", "y", "z"],
        revenue=(None, 41370, None),
    )
    texts = [
        json.dumps(make_payload()),
        " \n" + json.dumps(complex_payload, indent=1),
        json.dumps(make_payload(revenue=(1, 0, None))),
        json.dumps(
            make_payload(
                risks=[quoted_signal],
                opportunities=[
                    make_signal(rule="reverting_to_baseline", change_pct=60)
                ],
            )
        ),
        json.dumps(make_payload()) + " and more",
    ]
    malformed_texts = ["", "null", "[{}]", "{'kpis': 1}", '{"kpis": NaN}']
    return [
        *(
            make_archive_row(BASE_ID + n, text, SITE, week=2 * n)
            for n, text in enumerate(texts)
        ),
        *(
            make_archive_row(BASE_ID + 10 + n, text, EMPTY_SITE, week=n)
            for n, text in enumerate(malformed_texts)
        ),
    ]


def brief_replies() -> list[dict]:
    sentences = [
        "Down 56% to 18.2k, or $18,240.0, from 41,000; 0.02m; 26,500 and 26,400 visits; 3 actions, 10 more, 11 too.",
        "On 2020-11-09, 25th December, Dec 26, 25 marketing, in 1999 and 2100: −55.9 % and –12%.",
        "v1.2 x²5 é5 é5 _5 .5 1,23 1,2345 12,345,678.90 5km 5 k 5Ké £-4.5 +€7M ٣٤ 5 2020% 3.2x",
        "word " * 20_000 + "777.7",
    ]
    texts = [
        *(make_brief_json(headline=sentence) for sentence in sentences),
        make_brief_json(
            risks=[
                {"z": "first", "a": [1.5, {"k": "v"}], "n": None},
                12345678.9,
                None,
                '{"a": 1}',
                "cut",
            ]
        ),
        make_brief_json(
            risks=[True, [], {}, ["~x", "12", 12]],
            data_caveats="One.",
            likely_drivers='["a"]',
        ),
        make_brief_json(
            executive_summary="Only one.",
            likely_drivers=None,
            risks={"a": "b"},
            headline=12,
        ),
        make_brief_json(
            what_changed=["text", {"title": 1, "detail": "", "severity": " HIGH "}],
            actions=make_action(),
        ),
        make_brief_json(
            actions=[
                make_action(owner="Paid DATA team", priority=" P1"),
                make_action(),
                make_action(),
                "ignored",
            ]
        ),
        make_brief_json(
            actions=[
                make_action(owner="Nobody", priority="Soon "),
                make_action(owner=None),
            ]
        ),
        make_brief_json(
            actions=[make_action(why="Drop <OTHER>.")],
            headline="The STOCKTAKE: done.",
            data_caveats=["Same.", "Track it."],
        ),
        make_brief_json()[:-1]
        + ', "headline": "Last wins.", "risks": [{"a": "old", "b": "kept", "a": "new"}]}',
        f'{{"w": 1, "w": {make_brief_json()}}}',
        f'{{"outer": {{"inner": {make_brief_json()}}}}}',
        json.dumps({"brief": make_brief_json()}),
        f"<think>{{</think>{make_brief_json()}<think>\n}}</think> <THINK>ok</THINK> <think> never closed",
        make_brief_json(headline="a<think>b</think>c"),
        make_brief_json() + make_brief_json(),
        make_brief_json() + '], {"seal": "0"}',
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": "line\nbreak"}',
        "{}",
        "}{",
        "{",
        " __EMPTY__",
    ]
    rows = [
        make_reply(
            BASE_ID + 100 * payload_offset + n,
            text,
            BASE_ID + payload_offset,
            run_no=n // 4,
            attempt=n % 2,
            model=' odd, "m"\n',
        )
        for payload_offset, (n, text) in product((0, 1, 4), enumerate(texts))
    ]
    return [
        *rows,
        rows[0],
        make_reply(
            BASE_ID + 999, make_brief_json(headline="Up 99%."), BASE_ID, model=""
        ),
    ]


def lookup_requests() -> list[dict]:
    weeks = [
        None,
        "",
        "2020-11-16",
        "2020-11-17x",
        " 2020-11-16",
        "2020-02-30",
        "0000-01-01",
        "1999-01-01",
        "2020-1-16",
    ]
    filters = [
        (None, None, None),
        ("", "country", "UP"),
        ("watch", "", "down"),
        ("Watch", "device", "up"),
    ]
    requests = [
        *((SITE, tool, week, *filters[0]) for tool, week in product(TOOLS, weeks)),
        *(
            (SITE, tool, week, *filter_values)
            for tool, week, filter_values in product(TOOLS[2:4], weeks[1:3], filters)
        ),
        *(
            (site, tool, None, *filters[0])
            for site, tool in product((None, EMPTY_SITE), TOOLS)
        ),
    ]
    columns = ("site_id", "tool", "week_text", "severity", "dimension", "direction")
    return [
        {
            "request_id": BASE_ID + n,
            "requested_at": datetime(2021, 1, 1),
            **dict(zip(columns, values, strict=True)),
        }
        for n, values in enumerate(requests)
    ]


def assistant_turns() -> list[dict]:
    plans = [
        None,
        '{"calls": "get_brief"}',
        '{"calls": [null, "get_brief", {"tool": ["get_brief"]}, {"tool": "get_brief"}]}',
        '{"calls": [{"tool": "get_anomalies"}, {"tool": "get_anomalies", "args": {"week": null, "severity": 1}}]}',
        '{"calls": [{"tool": "get_anomalies", "args": "week"}, {"tool": "get_segments", "args": {"week": 20201116}}]}',
        '{"plan": {"calls": [{"tool": "get_revenue_trend", "args": {"week": "2020-11-16", "direction": "up"}}]}}',
    ]
    answers = [
        None,
        [None, '{"answer": "Fine, 3 things."}', '{"answer": "Unused."}'],
        [
            '{"answer": 5}',
            '{"answer": "18,240.", "evidence": {"deep": [["55.9%"], 77]}, "other": "77"}',
        ],
        [
            '{"answer": "x", "data_used": [{"a": "77"}]}',
            '{"answer": ""}',
            '{"answer": "Too late."}',
        ],
    ]
    return [
        {
            "turn_id": BASE_ID + n,
            "site_id": site,
            "asked_at": datetime(2021, 1, 1),
            "selected_week": "2020-11-02",
            "plan_text": plan,
            "answer_texts": texts,
        }
        for n, (site, plan, texts) in enumerate(
            product((SITE, EMPTY_SITE, None), plans, answers)
        )
    ]


TABLE_BUILDERS = {
    builder.__name__: builder
    for builder in (
        web_events,
        event_lines,
        property_weeks,
        saved_payloads,
        brief_replies,
        lookup_requests,
        assistant_turns,
    )
}
