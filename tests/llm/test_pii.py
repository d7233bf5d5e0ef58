"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatwise.llm import queries
from heatwise.llm.pii.detector import detect_pii, fit_pii_model, redact
from heatwise.llm.pii.examples import generate_synthetic_examples
from heatwise.llm.pii.spans import find_base_spans
from tests.llm.made_up import (
    make_edge_case_rows,
    make_corpus,
    make_documents,
    get_physical_plan,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ ()é0",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    ".007",
    "4111111111111111",
    "0000 0000",
    "+1 555",
    "٣",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        generate_synthetic_examples(
            make_corpus(spark, make_edge_case_rows(), clashing=True)
        )
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert find_base_spans(text) == reference_pii_spans(text)


def test_precision_and_recall_on_unseen_examples(spark, model, no_docs):
    model_hits = n_predicted = n_expected = base_hits = 0
    for text, spans in generate_synthetic_examples(
        no_docs, n_examples=500, seed=1
    ).collect():
        expected, detected = set(map(tuple, spans)), model.find(text)
        model_spans, base_spans = (
            {span[:3] for span in detected if span[3] == is_base}
            for is_base in (False, True)
        )
        model_hits = model_hits + len(model_spans & expected)
        n_predicted = n_predicted + len(model_spans)
        n_expected = n_expected + len(expected)
        base_hits = base_hits + len(base_spans & expected)
    assert (
        model_hits / n_predicted > 0.93
        and (model_hits + base_hits) / n_expected > 0.96
        and base_hits / n_expected < 0.6
    )


def test_redaction_depends_on_context_and_format(spark, model):
    cases = {
        "🙂 write to jo.7@mail.example.com, or jo [at] example [dot] org": "🙂 write to [EMAIL], or [EMAIL]",
        "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
        "see +1 (843) 555-0172 192.0.2.218 there": "see [PHONE] [IP] there",
        "please call 4155550123 today": "please call [PHONE] today",
        "mine is 219-09-9991 and DE89 3704 0044 0532 0130 00 too": "mine is [SSN] and [IBAN] too",
        "your order 4155550123 left": "your order 4155550123 left",
        "version 4.0. of 2021-03-14 12:30:05 costs 1 250 000": "version 4.0. of 2021-03-14 12:30:05 costs 1 250 000",
        None: "",
    }
    redacted_df = redact(make_corpus(spark, make_documents(list(cases))), model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


@pytest.mark.parametrize("run", ["a", "1", "1.", "1 ", "+1", "a@", "(1", "f:"])
def test_detects_span_after_long_repetitive_prefix(model, run):
    text = run * 50_000 + " and jo@example.org"
    assert ("email", len(text) - 14, len(text), True, 1.0) in model.find(text)


def test_edge_case_rows_pass_through(awkward_docs, no_docs, model):
    detected_df = detect_pii(awkward_docs, model)
    assert (
        detected_df.columns == awkward_docs.columns
        and "Exchange" not in get_physical_plan(detected_df)
    )
    assert [row.spans for row in detected_df.collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert detect_pii(no_docs, model).collect() == []


def test_sample_retains_base_spans_without_flagging_clean_documents(
    spark, small_dir, sample_docs
):
    rows = queries.personal_data(spark, small_dir).collect()
    for row in rows:
        base_spans = reference_pii_spans(sample_docs[row.doc_id].text)
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(base_spans)
    assert len(rows) == len(sample_docs) and any(row.spans for row in rows)
