"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.support import documents, make_random_text
from weekglass.llm.pii.examples import generate_labelled_examples
from weekglass.llm.pii.model import default_model
from weekglass.llm.pii.redaction import find_spans, redact
from weekglass.llm.queries import personal_data
from weekglass.sources.scratch import materialise_as_parquet


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


# Deliberately simple reference (regex, validator) pairs for the formats that always count as PII.
HIGH_CONFIDENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_high_confidence_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return default_model(spark)


def test_detects_high_confidence_spans_and_secrets_in_sample_without_flagging_prose(
    spark, sample_dir, sample_texts
):
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        text = sample_texts[row.doc_id]
        high_confidence_spans = find_high_confidence_spans(text)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in high_confidence_spans)
            for kind in HIGH_CONFIDENCE_DETECTORS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in high_confidence_spans).encode()
            ).hexdigest()
        )
        extra_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', text)
        ]
        extra_spans += [
            ("card", *match.span())
            for match in re.finditer(r"(?<![0-9] )\b[0-9]{16}\b(?! [0-9])", text)
        ]
        assert {
            "%s:%d:%d" % span for span in high_confidence_spans + extra_spans
        } <= set(row.spans.split(","))
        assert not row.spans or re.search(
            "[0-9]{3}|@|(?i:token)|[0-9][.][0-9]+[.][0-9]", text
        )


def test_high_confidence_spans_match_reference_on_fuzzed_text(spark, model):
    rng = random.Random(5)
    fragments = [
        *"0123456789" * 2,
        *"..--  @@+()_\n\U0001f600é",
        "ab",
        "a@b.c",
        "255.9.",
        "0001.2.",
    ]
    fragments += ["4111 1111 1111 1111", "+49 30"]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "256.1.1.1.1"]
    actual = (
        find_spans(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    spans = [
        [(span.kind, span.start, span.end) for span in row.spans if span.certain]
        for row in actual
    ]
    assert spans == [find_high_confidence_spans(text) for text in texts]
    assert (
        min(
            Counter(span[0] for doc_spans in spans for span in doc_spans)[kind]
            for kind in HIGH_CONFIDENCE_DETECTORS
        )
        > 10
    )


def test_precision_recall_and_calibration_on_held_out_examples(spark, model):
    examples_df = materialise_as_parquet(
        generate_labelled_examples(spark, 3000, seed=1), "examples"
    )
    ground_truth = {
        (row.doc_id, *span) for row in examples_df.collect() for span in row.spans
    }
    predictions = {
        (row.doc_id, span.kind, span.start, span.end): span
        for row in find_spans(examples_df, model).collect()
        for span in row.spans
    }
    model_probabilities = {
        span_key: span.probability
        for span_key, span in predictions.items()
        if not span.certain
    }
    precision = len(ground_truth & model_probabilities.keys()) / len(
        model_probabilities
    )
    assert len(ground_truth & predictions.keys()) / len(ground_truth) > 0.95
    assert precision > 0.95
    assert sum(model_probabilities.values()) / len(
        model_probabilities
    ) == pytest.approx(precision, abs=0.04)


def test_context_disambiguates_pii_from_similar_values(spark, model):
    cases = {
        "You can call me at 415-555-0132 after six.": "You can call me at [PHONE] after six.",
        "Your order number is 415-555-0132, thanks.": None,
        "Schreib an zoë.müller@example.org.": "Schreib an [EMAIL].",
        "Both +1 (415) 555-0132 4111111111111111 count": "Both [PHONE] [CARD] count",
        "My SSN is 536-90-4399.": "My SSN is [SSN].",
        "Paid with card 4111 1111 1111 1112 today": "Paid with card [CARD] today",
        "The tracking number 4111 1111 1111 1112 is new": None,
        "Send it to GB82 WEST 1234 5698 7654 32 please": "Send it to [IBAN] please",
        "Ask jo.doe [at] example [dot] org, or 2001:db8::ff00:42:8329": "Ask [EMAIL], or [IP]",
        "export API_KEY=9f86d081884c7d659a2feaa0c55ad015": "export API_KEY=[SECRET]",
        "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b on 2021-03-04 at 10:15:30.": None,
        "It cost $1 250 000 in 1998-2004, version 4.0. Note: nothing else.": None,
    }
    actual = (
        redact(documents(spark, enumerate(cases)), model).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [
        redacted or original for original, redacted in cases.items()
    ]


def test_redaction_handles_overlaps_long_texts_and_edge_case_rows(spark, model):
    filler = make_random_text(1, 170) + " \U0001f600\n"
    pathological_text = "a" * 200_000 + " @ " + "1 " * 100_000 + "; " + "7" * 200_000
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "a@b.co", "[EMAIL]"),
        *[(4, "root@10.0.0.1 4111111111111111 x", "[EMAIL] [CARD] x")] * 2,
        (5, f"{filler}me@example.com " * 300, f"{filler}[EMAIL] " * 300),
        (6, pathological_text, pathological_text),
    ]
    redacted_df = redact(documents(spark, [case[:2] for case in cases]), model)
    assert Counter(redacted_df.collect()) == Counter(
        documents(spark, [case[::2] for case in cases]).collect()
    )
