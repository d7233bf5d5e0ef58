"""Tests for token counts and the token store against the tokenizer library's full-text encoding."""

import json
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from heatwise.llm import batches, queries
from heatwise.llm.token_counts import count_tokens, single_token_vocab
from heatwise.llm.token_store import TokenStore
from heatwise.llm.tokenizer import Tokenizer, tokenizer_file
from heatwise.llm.wavelet import WaveletMatrix
from tests.llm.made_up import make_edge_case_rows, get_physical_plan

VOCABULARIES = [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
FRAGMENTS = [
    *" \n.,  \n\t\r'aZé×ßÿ7!\u00a0\u0085\u2003\u3000\u0301\x1cΣİ漢🙂",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=VOCABULARIES)
def tokenizer(request):
    return Tokenizer(tokenizer_file(request.param))


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    encoded = tokenizer.encode(
        pa.array(["skipped", *texts])[1:], 2, tokenizer.new_cache()
    )
    assert [ids.tolist() for ids in encoded] == [
        [*tokenizer.ids(text), 2] for text in texts
    ]


def test_single_token_vocab_is_a_strict_subset_whose_words_encode_to_one_token(
    tokenizer,
):
    vocab = single_token_vocab(tokenizer)
    assert tokenizer.allows_chunks
    assert "the" in vocab and len(vocab) < tokenizer.library.get_vocab_size()
    assert all(
        len(tokenizer.ids(word)) == 1
        for word in vocab
        if word.isascii() and word.isalpha() and word.islower()
    )


def test_falls_back_to_full_text_encoding_when_chunking_is_unsafe(tmp_path):
    definition = json.loads(Path(tokenizer_file(queries.BYTE_VOCABULARY)).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    prefix_tokenizer = Tokenizer(str(tmp_path / "prefixed.json"))
    [ids] = prefix_tokenizer.encode(
        pa.array(["a.b,c\nd"]), 0, prefix_tokenizer.new_cache()
    )
    assert not prefix_tokenizer.allows_chunks and ids.tolist() == [
        *prefix_tokenizer.ids("a.b,c\nd"),
        0,
    ]


def test_batch_slices_cover_all_texts_without_splitting_them(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 4)
    texts = pa.array(["", "abc", "d", "efghijklmn", "", "o"])
    text_batches = [
        texts[batch_slice].to_pylist()
        for batch_slice in batches.iter_batch_slices(texts)
    ]
    assert text_batches == [["", "abc", "d"], ["efghijklmn"], ["", "o"]]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_token_counts_match_reference_on_edge_cases(awkward_docs, no_docs, vocabulary):
    path = tokenizer_file(vocabulary)
    counts_df = count_tokens(awkward_docs, path)
    reference_tokenizer = Tokenizer(path)
    assert (
        counts_df.columns == awkward_docs.columns
        and "Exchange" not in get_physical_plan(counts_df)
    )
    expected = Counter(
        (row["doc_id"], len(reference_tokenizer.ids(row["text"] or "")))
        for row in make_edge_case_rows()
    )
    assert (
        Counter((row.doc_id, row.n_tokens) for row in counts_df.collect()) == expected
    )
    assert count_tokens(no_docs, path).collect() == []


def test_sample_token_counts_and_files_match_reference(spark, small_dir, sample_docs):
    reference_tokenizer = Tokenizer(tokenizer_file(queries.WORD_VOCABULARY))
    expected_counts, expected_files, start = [], [], 0
    for doc_id, row in sorted(sample_docs.items()):
        ids = reference_tokenizer.ids(row.text)
        expected_counts.append(
            (doc_id, len(row.text.encode()), len(ids), len(ids) > 2048)
        )
        expected_files.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert sorted(queries.token_counts(spark, small_dir).collect()) == expected_counts
    assert sorted(queries.token_files(spark, small_dir).collect()) == expected_files


@pytest.mark.parametrize(
    "length, limit", [(0, 2), (1, 1), (511, 2), (512, 256), (513, 70_000), (40_000, 2)]
)
def test_wavelet_matrix_queries_match_source_array(length, limit):
    ids = np.random.default_rng(length).integers(limit, size=length)
    matrix = WaveletMatrix.from_bytes(length, *WaveletMatrix.of(ids).to_bytes())
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {-1, 0, limit - 1, limit, 2**40, *ids[:10].tolist()}:
        positions = [
            position for batch in matrix.occurrences(token) for position in batch
        ]
        assert positions == np.flatnonzero(ids == token).tolist() and matrix.count(
            token
        ) == len(positions)


def test_token_store_round_trips_and_queries_edge_cases(spark, awkward_docs, tmp_path):
    path = tokenizer_file(queries.BYTE_VOCABULARY)
    store = TokenStore(spark, str(tmp_path))
    store.write(awkward_docs, path, end_id=2, shard_tokens=300)
    reference_tokenizer = Tokenizer(path)
    stored = store.documents().orderBy("start").collect()

    expected = [
        (row["doc_id"], (*reference_tokenizer.ids(row["text"] or ""), 2))
        for row in make_edge_case_rows()
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in stored
    ) == Counter(expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(id_ for id_, _ in expected if id_ is not None),
    ]
    assert [row.start for row in stored] == batches.sizes_to_offsets(
        [row.n_tokens for row in stored]
    )[:-1].tolist()
    shard_metadata = [
        pq.read_metadata(file) for file in (tmp_path / "shards").glob("*.parquet")
    ]
    assert len(shard_metadata) > 3
    assert {
        (meta.num_rows, meta.row_group(0).column(4).compression)
        for meta in shard_metadata
    } == {(1, "ZSTD")}

    stream = np.frombuffer(b"".join(row.ids for row in stored), "<u4").tolist()
    assert (
        sorted(store.tokens_between(250, 900).collect())
        == list(enumerate(stream))[250:900]
    )
    assert store.tokens_between(len(stream), len(stream) + 9).collect() == []
    assert dict(store.counts([2, 278, 99_999]).collect()) == {
        2: stream.count(2),
        278: stream.count(278),
        99_999: 0,
    }
    positions = [
        (row.start + offset, row.doc_id, offset)
        for row in stored
        for offset in range(row.n_tokens)
    ]
    assert sorted(store.occurrences(278).collect()) == [
        pos for pos, id_ in zip(positions, stream) if id_ == 278
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(awkward_docs, path, end_id=2)


def test_empty_token_store_returns_no_documents(spark, no_docs, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(no_docs, tokenizer_file(queries.WORD_VOCABULARY), end_id=2)
    assert store.documents().collect() == []
