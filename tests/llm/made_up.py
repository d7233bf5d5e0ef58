"""Small synthetic test corpora that cover edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession

from heatwise.session import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "score",
    "n_tokens",
    "spans",
    "start",
    "count",
    "digest",
    "lot",
    "partition",
    "a.b",
]
SYLLABLES = {
    "en": ["th", "ing", "ou", "wh", "ly", "ed"],
    "de": ["sch", "ung", "ß", "ü", "ei", "tz"],
    "el": ["ος", "πα", "τη", "λι", "και", "μν"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` edits, each replacing a random word with zero to two generated words."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_text(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def make_edge_case_rows() -> list[dict]:
    """Build rows covering nulls in every column, empty and very long texts, ties, duplicate ids and duplicate rows."""
    rng = random.Random(1)
    base_text = generate_text(rng, 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "Émile État",
        "émile état",
        "two\u00a0words \u2003 here\x1c and\x85 there",
        "12 34 ... !!",
        "It's <|endoftext|> e\u0301 🙂 漢字.\n\nİ ΟΔΟΣ\x00, a  b ",
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n"),
        base_text + " more",
        generate_text(rng, 30_000),
        "x" * 20_000,
        *[generate_text(rng, 40, lang) for lang in SYLLABLES],
    ]
    langs = [None, *["en"] * (len(texts) - 4), *SYLLABLES]
    sources = ["web", None, "", "Web", "é"]
    rows = [
        {
            "doc_id": 7 * index - 20,
            "text": text,
            "lang": lang,
            "source": sources[index % len(sources)],
        }
        for index, (text, lang) in enumerate(zip(texts, langs))
    ]
    null_id_rows = [
        rows[10] | {"doc_id": None},
        rows[3] | {"doc_id": None, "text": "nameless"},
    ]
    return [
        *rows,
        rows[11],
        rows[11],
        rows[0],
        rows[5] | {"text": "same id, other text"},
        *null_id_rows,
    ]


def make_corpus(
    spark: SparkSession, rows: list[dict], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame from ``rows``, coalesced to three partitions."""
    extras = dict.fromkeys(CONFLICTING_COLUMNS if clashing else [], "extra")
    columns = [
        "doc_id bigint, text string, lang string, source string",
        *[f"`{name}` string" for name in extras],
    ]
    return create_small_dataframe(
        spark, [row | extras for row in rows], ", ".join(columns)
    ).coalesce(3)


def make_documents(texts: list[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
