"""Pipeline that converts raw documents into packed training sequences.

Run ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR`` with ``TOKENIZER_DIR`` set to the vocabulary directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from heatwise.llm.exact_dedup import drop_exact_duplicates
from heatwise.llm.frames import settle
from heatwise.llm.jaccard import JaccardJoin, SimilarityConfig
from heatwise.llm.language import drop_unidentified, fit_language_model
from heatwise.llm.mixing import SourceMix
from heatwise.llm.packing import pack_documents
from heatwise.llm.queries import (
    BYTE_VOCABULARY,
    PACKING_END_ID,
    MIX_CONFIG,
    read_documents,
)
from heatwise.llm.tokenizer import tokenizer_file
from heatwise.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any of the corpus's language labels."""
    return drop_unidentified(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard threshold 0.8, five-word shingles) and keep the smallest id per cluster."""
    return JaccardJoin(docs, SimilarityConfig(width=5, percent=80)).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights."""
    return SourceMix(docs, MIX_CONFIG).documents()


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into chunks that pack into 1024-token sequences."""
    return pack_documents(docs, tokenizer_file(BYTE_VOCABULARY), PACKING_END_ID)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
