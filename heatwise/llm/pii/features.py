"""Format and context features for candidate PII spans, encoded as small integers."""

import re
from collections.abc import Sequence

import numpy as np

from heatwise.llm.pii.boosting import N_LEVELS
from heatwise.llm.pii.spans import VALIDATORS, KINDS, Span

CONTEXT_CHARS, CONTEXT_WORDS = 40, 3
# Context keywords that indicate each PII kind (CUES) or a number that is not PII (IMPERSONAL_CUES).
CUES = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "client"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
IMPERSONAL_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "serial",
    "tracking",
    "total",
    "sku",
    "section",
)


def describe(text: str, spans: Sequence[Span]) -> np.ndarray:
    """Return a feature matrix with one row per span."""
    return np.minimum(
        [_extract_features(text, span) for span in spans], N_LEVELS - 1
    ).astype(np.uint8)


def _extract_features(text: str, span: Span) -> list[int]:
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + 3]
    run_lens = [len(digit_run) for digit_run in re.findall("[0-9]+", value)] or [0]
    # A cue applies only to the first number that follows it.
    context_words = set(
        re.findall(r"[^\W\d_]+", re.split("[0-9]", left_context)[-1].lower())[
            -CONTEXT_WORDS:
        ]
    )
    return [
        *(span.kind == kind for kind in KINDS),
        VALIDATORS[span.kind](value),
        len(value),
        *(value.count(char) for char in " -./:(+@"),
        sum(char in value for char in " -./"),
        *(
            sum(run_lens),
            len(run_lens),
            min(run_lens),
            max(run_lens),
            run_lens[0],
            run_lens[-1],
            run_lens[len(run_lens) // 2],
        ),
        "0123456789(+".find(value[0]) + 1,
        bool(re.search(r"\w[-./,]?\Z", left_context)),
        bool(re.match(r"\w|[-./:,]\w", right_context)),
        bool(re.search(r"[0-9]\)? \Z", left_context)),
        bool(re.match(r" \(?[0-9]", right_context)),
        not context_words.isdisjoint(CUES[span.kind]),
        not context_words.isdisjoint(IMPERSONAL_CUES),
    ]
