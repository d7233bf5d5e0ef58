"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from heatwise.llm.frames import settle
from heatwise.llm.jaccard import SimilarityConfig
from heatwise.llm.queries import BYTE_VOCABULARY, read_documents
from heatwise.llm.tokenizer import Tokenizer, tokenizer_file
from tests.llm.test_duplicates import reference_components, folded


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_each_stage_processes_full_output_of_previous_stage(
    spark, small_dir, awkward_docs, source
):
    docs = read_documents(spark, small_dir) if source == "sample" else awkward_docs
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(settle(stage(spark, results[-1], small_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    input_rows, identified, exact_deduped, fuzzy_deduped, mixed, pieces = (
        result.collect() for result in results
    )

    assert (
        set(input_rows)
        >= set(identified)
        > set(exact_deduped)
        > set(fuzzy_deduped)
        >= set(mixed)
    )
    assert {row for row in input_rows if row.text and row.text.count(" ") > 30} <= set(
        identified
    )
    assert all(any(map(str.isalpha, row.text)) for row in identified)
    assert Counter(map(folded, exact_deduped)) == Counter(set(map(folded, identified)))
    components = {
        row[2:] for row in reference_components(exact_deduped, SimilarityConfig(5, 80))
    }
    assert Counter(row.doc_id for row in fuzzy_deduped) == Counter(
        doc_id for doc_id, _ in components
    )
    assert 1 < max(Counter(mixed).values()) <= 3
    tokenizer = Tokenizer(tokenizer_file(BYTE_VOCABULARY))
    assert sum(piece.length for piece in pieces) == sum(
        len(tokenizer.ids(row.text)) + 1 for row in mixed
    )


def test_empty_corpus_produces_no_pieces(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
