"""The corpus operators applied to a folder that holds ``documents.parquet`` and ``pages.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm import url_filter
from heatwise.llm.exact_dedup import exact_duplicates
from heatwise.llm.frames import text_or_empty
from heatwise.llm.jaccard import JaccardJoin, SimilarityConfig
from heatwise.llm.language import fit_language_model, identify_languages
from heatwise.llm.mixing import SourceMix, MixConfig
from heatwise.llm.packing import pack_documents
from heatwise.llm.pii.detector import detect_pii, fit_pii_model
from heatwise.llm.pii.examples import generate_synthetic_examples
from heatwise.llm.pii.spans import BASE_KINDS
from heatwise.llm.token_counts import count_tokens
from heatwise.llm.token_store import TokenStore
from heatwise.llm.tokenizer import tokenizer_file
from heatwise.session import create_scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 2
BYTE_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
TOKEN_LIMIT = 2048
MIX_CONFIG = MixConfig(weights=(5, 2, 1))
NEAR_DUPLICATE_CONFIG = SimilarityConfig(width=4, percent=85)
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Pages whose hostname contains one of these words are labelled as blocked.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, base span digest, and all PII spans as ``kind:start:end``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    annotated_docs = detect_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return annotated_docs.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and the number of words used in a mix with cyclic source weights 5, 2, 1."""
    return SourceMix(read_documents(spark, data_dir), MIX_CONFIG).usage()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    counts = count_tokens(docs, tokenizer_file(WORD_VOCABULARY))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through a token store and return each document's offset, token count and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(
        read_documents(spark, data_dir), tokenizer_file(WORD_VOCABULARY), STORE_END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the third of the corpus that was held out from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member deduplication keeps."""
    return exact_duplicates(read_documents(spark, data_dir))


_ASCII_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_ASCII_LOWER_TEXT_SQL} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Two documents are linked if their four-word shingle sets have a Jaccard similarity of at least 85%.
    """
    return JaccardJoin(
        read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    ).components()


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all({_ASCII_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT node, doc_id, list_distinct([
        concat_ws(' ', run[1], run[2], run[3], run[4])
        FOR run IN list_zip(words, words[2:], words[3:], words[4:])[:greatest(len(words) - 3, 1)]
    ]) AS shingles
    FROM texts
), postings AS MATERIALIZED (
    SELECT node, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.node, b.node, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached AS (
    SELECT node, doc_id AS reached_id FROM sets
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (node)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT node, min(reached_id) AS component_id FROM reached GROUP BY node) USING (node)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to rules mined from known unwanted pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    static_rules = url_filter.create_rule_table(spark, URL_RULES)
    mined_rules = url_filter.mine_rules(
        url_filter.weak_labels(pages, static_rules, BLOCKED_HOST_WORDS)
    )
    return url_filter.classify_urls(pages, static_rules, mined_rules).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in a packed sequence of at most 1024 tokens."""
    chunks = pack_documents(
        read_documents(spark, data_dir), tokenizer_file(BYTE_VOCABULARY), PACKING_END_ID
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
