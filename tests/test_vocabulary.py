"""Tests for term normalisation and brief structure, using hard-coded cases and synthetic replies."""

from pyspark.sql import functions as F

from tests.support.builders import (
    make_action,
    make_brief_json,
    make_payload,
    make_df,
    make_reply,
    make_archive_row,
    make_signal,
)
from tests.support.compare import collect_rows
from weekglass.operators.fallback import with_fallback_briefs
from weekglass.operators.replies import normalise_term, with_normalised_briefs

SYNONYM_CASES = {
    ("owner", "Analytics & tracking"): [
        "Tracking",
        "web analytics",
        "DATA team",
        "paid email data",
    ],
    ("owner", "CRM & retention"): ["CRM", "retention", "loyalty", "email content"],
    ("owner", "SEO & content"): ["seo", "product content"],
    ("owner", "Merchandising"): ["merch", "product checkout"],
    ("owner", "E-commerce & CRO"): ["CRO", "e-commerce", "ecommerce", "paid checkout"],
    ("owner", "Performance marketing"): ["paid", "performance", "Media"],
    ("owner", " Finance "): [" Finance "],
    ("priority", "high"): ["critical", " URGENT ", "p1", "High"],
    ("priority", "medium"): ["normal", "P2"],
    ("priority", "low"): ["p3", "minor"],
    ("severity", "critical"): ["high", "severe", "major"],
    ("severity", "warning"): ["medium", "moderate"],
    ("severity", "watch"): ["low", "info", "minor", "neutral"],
    ("severity", "positive"): ["good", "upside", "opportunity", "gain"],
    ("severity", "odd"): [" Odd"],
}


def test_synonyms_are_normalised_to_canonical_terms(spark):
    cases = [
        (field, synonym, term)
        for (field, term), synonyms in SYNONYM_CASES.items()
        for synonym in synonyms
    ]
    (actual,) = (
        spark.range(1)
        .select(*(normalise_term(field, F.lit(synonym)) for field, synonym, _ in cases))
        .collect()
    )
    assert list(actual) == [term for _, _, term in cases]


def test_long_lists_are_truncated_and_short_lists_are_flagged(spark):
    text_fields = dict.fromkeys(
        ("executive_summary", "likely_drivers", "risks", "data_caveats"), ["x"] * 9
    )
    long_brief = make_brief_json(
        **text_fields,
        what_changed=[{"title": "a", "detail": "b", "severity": "watch"}] * 9,
        actions=[make_action()] * 9
    )
    short_brief = make_brief_json(
        executive_summary=["x"], what_changed=[], actions=[], risks=[]
    )
    replies = make_df(
        spark,
        "brief_replies",
        [
            make_reply(1, long_brief),
            make_reply(2, short_brief),
            make_reply(3, make_brief_json()),
        ],
    )
    rows = collect_rows(with_normalised_briefs(replies).orderBy("reply_id"))
    sizes = {
        name: len(items)
        for name, items in rows[0]["brief"].items()
        if name != "headline"
    }
    assert sizes == dict.fromkeys(text_fields, 4) | {"what_changed": 5, "actions": 3}
    assert [row["bad_fields"] for row in rows] == [
        "",
        "actions,executive_summary,what_changed",
        "",
    ]


def test_fallback_brief_assigns_owner_by_metric(spark):
    funnel_metrics = (
        "view_to_cart_rate",
        "cart_to_checkout_rate",
        "checkout_to_purchase_rate",
    )
    owners = {
        "aov": "Merchandising",
        "engagement_rate": "SEO & content",
        **dict.fromkeys(
            ("conversion_rate", "revenue_per_session", *funnel_metrics),
            "E-commerce & CRO",
        ),
        **dict.fromkeys(
            ("revenue", "sessions", "users", "transactions"), "Performance marketing"
        ),
    }
    payloads = [
        make_archive_row(payload_id, make_payload(risks=[make_signal(metric=metric)]))
        for payload_id, metric in enumerate(owners)
    ]
    rows = collect_rows(
        with_fallback_briefs(make_df(spark, "saved_payloads", payloads)).orderBy(
            "payload_id"
        )
    )
    assert [row["fallback"]["actions"][0]["owner"] for row in rows] == list(
        owners.values()
    )
