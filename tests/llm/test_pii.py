"""Tests for PII detection against reference regular expressions. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from findspot.llm import queries
from findspot.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from findspot.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose
from tests.support import get_physical_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_strict_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def spans_to_tuples(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_personal_data_query_strict_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "é",
        "\n",
        "1",
        "00255",
        "256",
        "1.2.3.4",
        "x.y",
        "٣",
    ]
    fragments += ["4111 1111 1111 1111", "4222222222222", "+1 (555) 010-9999", "12345"]
    texts = dict(
        enumerate(
            [
                None,
                "",
                *(
                    "".join(rng.choices(fragments, k=rng.randrange(25)))
                    for _ in range(600)
                ),
            ]
        )
    )
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.personal_data(spark, str(tmp_path))
    actual = collect_by_id(report_df)
    for doc_id, text in texts.items():
        *counts, digest, all_spans = actual[doc_id]
        expected = [":".join(map(str, span)) for span in find_strict_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in all_spans.split(",") if span in expected] == expected
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(report_df))


def test_model_has_high_precision_and_recall_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1)
    predicted, expected = (
        {
            (doc_id, *span)
            for doc_id, spans in collect_by_id(df).items()
            for span in spans_to_tuples(s for s in spans if not s.get("strict"))
        }
        for df in (
            find_personal_data(examples_df, model),
            examples_df.select("doc_id", "spans"),
        )
    )
    texts = collect_by_id(examples_df.select("doc_id", "text"))
    strict_spans = {
        (doc_id, *span)
        for doc_id, text in texts.items()
        for span in find_strict_spans(text)
    }
    assert len(predicted & expected) >= 0.95 * len(predicted) and len(
        (predicted | strict_spans) & expected
    ) >= 0.95 * len(expected)


def test_redaction_uses_context_and_handles_overlaps_and_long_inputs(spark, model):
    expected_redactions = {
        "😀 jo@example.org é 10.0.0.1.": "😀 [EMAIL] é [IP].",
        "Call me at (212) 555-0142 today": "Call me at [PHONE] today",
        "write to anna [at] example [dot] org, please": "write to [EMAIL], please",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
        "card 1234 5678 9012 3456 expired": "card [CARD] expired",
        "SSN: 000-12-3456": "SSN: [NATIONAL_ID]",
        "x +1 555 010 9999@example.org y": "x [PHONE] y",
        "a@b" + ".c" * 50_000: "[EMAIL]",
        "a@b.cd " * 3000: "[EMAIL] " * 3000,
    }
    unchanged = [
        "order no. 1234 5678 9012 3456 shipped on 2021-03-04 at 10:15:00",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 is version 2.0 (1999), pages 10-12",
        "7" * 100_000,
        generate_prose(200, 0),
        *EDGE_CASE_TEXTS,
    ]
    redacted = collect_by_id(
        redact_personal_data(
            documents(spark, [*expected_redactions, *unchanged]), model
        )
    )
    assert redacted == dict(enumerate([*expected_redactions.values(), *unchanged]))


def test_model_fit_on_empty_data_detects_only_strict_spans(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0), trees=1)
    actual = collect_by_id(
        find_personal_data(
            documents(spark, ["a@b.c or call (212) 555-0142"]), untrained_model
        )
    )
    assert spans_to_tuples(actual[0]) == [("email", 0, 5)]
