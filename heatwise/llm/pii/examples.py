"""Generate labelled examples by mixing synthetic PII and hard negatives with words from an unlabelled corpus."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.llm.frames import hash_sample, text_or_empty
from heatwise.llm.pii.features import CUES, IMPERSONAL_CUES
from heatwise.llm.pii.spans import (
    PREFILTER_PATTERN,
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from heatwise.session import create_small_dataframe

# Template placeholders: # is a digit, N a digit from 2 to 8, B a number up to 255, H a hex digit, W a word and C a
# check digit.
FORMATS = {
    "email": [
        "W@W.com",
        "W.W##@W#.W.org",
        "W_W@W.co.uk",
        "W [at] W [dot] net",
        "W.W(at)W.de",
    ],
    "ip": [
        "B.B.B.B",
        "B.B.B.B",
        "2HHH:HHH::HHHH",
        "2HHH:HHHH:HHHH:H:HHHH:HHH:HHHH:HHHH",
        "fe80::HHH:HHHH:HHHH:HHHH",
    ],
    "card": [
        "4##############C",
        "N##############C",
        "5### #### #### ###C",
        "4###-####-####-###C",
        "37## ###### ####C",
    ],
    "phone": [
        "+1 (###) N##-####",
        "+1-N##-N##-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N# ### ### ###",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
    ],
    "ssn": ["N#1-#1-###1", "0#1-#1-###1"],
    "iban": [
        "DECC #### #### #### #### ##",
        "ESCC####################",
        "FRCC #### #### #### #### #### ###",
    ],
}
# Ambiguous formats that count as PII only when preceded by a context cue.
CUED_FORMATS = {
    "phone": ["N#########", "N## N## ####", "0## #######", "N##-####"],
    "ssn": ["N#1#1###1", "N#1 #1 ###1"],
}
HARD_NEGATIVE_FORMATS = [
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20##",
    "20##-0N-2# 1#:N#:0#",
    "19##-20##",
    "#.#",
    "#.##.#",
    "#.#.####.###",
    "N##.9##.B.B",
    "N ### ###",
    "N.9##.###.###",
    "N#####.##",
    "+##.######",
    "978-#-##-######-#",
    "1############",
    "N#######",
    "N###############",
    "#### #### #### ####",
    "B B B B B B B",
    "19## 20## 20##",
    "HH:HH:HH:HH:HH:HH",
    "HHHH#########HHHHHHHHHHH#############HHH",
    "W ::",
    "W@#.##.#",
    "W@W",
    *CUED_FORMATS["phone"],
    *CUED_FORMATS["ssn"],
]
_PUNCTUATION_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    "{},",
    "{}.",
    "({})",
    '"{}"',
    "{}!",
    "<{}>",
    "{}\n",
]
_EXCERPT_CHARS, _VALUES_PER_EXAMPLE = 200, 3


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` with labelled ``spans``, using words from at most ``n_examples`` short excerpts."""
    excerpt = F.make_valid_utf8(F.substring(text_or_empty(), 1, _EXCERPT_CHARS)).alias(
        "excerpt"
    )
    excerpts = hash_sample(docs.select(excerpt), n_examples, seed).collect()
    # Drop words that might be real PII, since they would end up as unlabelled positives.
    words = [
        word
        for row in excerpts
        for word in row.excerpt.split()
        if not re.search(PREFILTER_PATTERN, word)
    ]
    rng = random.Random(seed)
    examples = [_generate_example(rng, words or ["text"]) for _ in range(n_examples)]
    return create_small_dataframe(
        docs.sparkSession,
        examples,
        "text string, spans array<struct<kind string, start int, end int>>",
    )


def _generate_example(rng: random.Random, words: list[str]) -> dict:
    text, spans = "", []
    for _ in range(_VALUES_PER_EXAMPLE):
        kind, cue, value = _sample_entity(rng)
        filler_words = rng.choices(words, k=rng.choice([0, 2, 4, 6]))
        prefix, suffix = rng.choice(_PUNCTUATION_TEMPLATES).split("{}")
        text += (
            "".join(f"{word} " for word in filler_words)
            + (cue and cue + rng.choice([" ", ": ", " is "]))
            + prefix
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value))._asdict())
        text += f"{value}{suffix} "
    return {"text": text, "spans": spans}


def _sample_entity(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample a ``(kind, cue, value)`` tuple. ``kind`` is None for a hard negative, and ``cue`` may be empty."""
    has_cue = rng.random() < 0.4
    if rng.random() < 0.5:
        value = _fill_template(rng, rng.choice(HARD_NEGATIVE_FORMATS))
        if (
            not has_cue
            and len(extract_digits(value)) == 16
            and luhn_remainder(extract_digits(value)) == 0
        ):
            return _sample_entity(rng)
        return None, rng.choice(IMPERSONAL_CUES) if has_cue else "", value
    kind = rng.choice([*FORMATS, "phone", "card"])
    formats = FORMATS[kind] + (CUED_FORMATS.get(kind, []) if has_cue else [])
    return (
        kind,
        rng.choice(CUES[kind]) if has_cue else "",
        _fill_template(rng, rng.choice(formats)),
    )


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 8),
        "B": lambda: rng.randint(0, rng.choice([20, 255, 255])),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(2, 9))),
    }
    value = "".join(
        str(generators[char]()) if char in generators else char for char in template
    )
    if "CC" in value:
        return value.replace(
            "CC", f"{98 - iban_remainder(value.replace('CC', '00')):02}"
        )
    return value.replace("C", str(-luhn_remainder(extract_digits(value) + "0") % 10))
