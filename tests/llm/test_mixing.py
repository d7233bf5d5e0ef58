"""Tests for source mixing, using hand-computed targets and word counts of the output blocks."""

import random
from collections import Counter

import numpy as np
import pytest

from heatwise.llm import mixing, queries
from heatwise.llm.mixing import SourceMix, MixConfig, permute
from tests.llm.made_up import make_edge_case_rows, make_corpus, split_words


def test_shortfall_is_redistributed_until_no_source_exceeds_its_cap():
    config = MixConfig(weights=(5, 2, 1))
    assert config.targets({"b": 80, None: 160, "a": 560}) == {
        "a": 500,
        "b": 200,
        None: 100,
    }
    assert config.targets({"B": 10, "a": 100, "é": 690}) == {
        "B": 30,
        "a": 300,
        "é": 470,
    }
    assert MixConfig(weights={"a": 1}, share=2).targets({"a": 10, "b": 90}) == {
        "a": 30,
        "b": 0,
    }


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_every_key_gives_a_permutation(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2**63)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0].tolist() != permutations[1].tolist()


def test_block_contents_match_reported_usage(spark, configure):
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["a", "b", "b", None]
    texts = [
        " ".join(f"{doc_id}/{word}" for word in range(rng.randint(0, 90)))
        for doc_id in range(120)
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "source": rng.choice(sources)}
        for doc_id, text in enumerate(texts)
    ]
    config = MixConfig(weights=(5, 2, 1), block_words=16, shard_blocks=25)
    mix = SourceMix(make_corpus(spark, rows), config)
    usage = sorted(mix.usage().collect())
    blocks = sorted(mix.blocks().collect())

    word_counts = Counter(word for block in blocks for word in block.words)
    assert [row.taken for row in usage] == [
        sum(word_counts[word] for word in text.split()) for text in texts
    ]
    assert [block[:2] for block in blocks] == [
        divmod(index, 25) for index in range(len(blocks))
    ]
    assert len({block.source for block in blocks[:25]}) > 2
    for source in set(sources):
        source_blocks = [block for block in blocks if block.source == source]
        counts = {
            word_counts[word]
            for row in rows
            if row["source"] == source
            for word in row["text"].split()
        }
        [target] = {
            usage_row.target
            for usage_row, row in zip(usage, rows)
            if row["source"] == source
        }
        assert sum(len(block.words) for block in source_blocks) == round(target)
        assert (
            max(counts) <= min(3, min(counts) + 1)
            and len({b.block for b in source_blocks if len(b.words) < 16}) <= 2
        )

    middle_word_counts = {
        row["doc_id"]: word_counts[words[len(words) // 2]]
        for row in rows
        if (words := row["text"].split())
    }
    assert Counter(row.doc_id for row in mix.documents().collect()) == Counter(
        middle_word_counts
    )
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        sorted(SourceMix(make_corpus(spark, rows[::-1]), config).usage().collect())
        == usage
    )


def test_source_mix_handles_edge_cases(awkward_docs, no_docs):
    mix = SourceMix(awkward_docs, MixConfig(weights=(5, 2, 1), block_words=10))
    usage = mix.usage().collect()
    expected_sizes = Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in usage) == expected_sizes
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    assert sum(row.taken for row in usage) == pytest.approx(
        sum(row.size for row in usage), abs=2
    )
    assert set() < set(mix.documents().collect()) <= set(awkward_docs.collect())
    empty_mix = SourceMix(no_docs, queries.MIX_CONFIG)
    assert (
        empty_mix.usage().collect()
        == empty_mix.blocks().collect()
        == empty_mix.documents().collect()
        == []
    )


def test_raises_on_too_many_sources(awkward_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        SourceMix(awkward_docs, queries.MIX_CONFIG).usage()


def test_every_sample_source_meets_its_target(spark, small_dir, sample_docs):
    source_totals, targets = Counter(), {}
    for row in queries.source_mix(spark, small_dir).collect():
        source_totals[sample_docs[row.doc_id].source] += row.taken
        targets[sample_docs[row.doc_id].source] = round(row.target)
    assert source_totals == targets and len(targets) > 3
