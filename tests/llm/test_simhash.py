"""Tests for SimHash against a pure-Python reference, and Hamming search against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import regex
import xxhash

from heatwise.llm.simhash import HammingSearch, simhash
from heatwise.session import create_small_dataframe
from tests.llm.made_up import make_edge_case_rows, get_physical_plan

SPARK_SEED = 42


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    votes = [0] * 64
    for term in set(regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())):
        term_hash, weight = (
            xxhash.xxh64_intdigest(term, SPARK_SEED),
            min(len(term), 16) ** 2,
        )
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_on_edge_cases(awkward_docs, no_docs):
    fingerprints_df = simhash(awkward_docs, ["doc_id", "count"])
    expected = Counter(
        (row["doc_id"], "extra", reference_simhash(row["text"]))
        for row in make_edge_case_rows()
    )
    assert Counter(map(tuple, fingerprints_df.collect())) == expected
    assert "Python" not in get_physical_plan(fingerprints_df)
    assert HammingSearch().with_link_counts(simhash(no_docs)).collect() == []


@pytest.mark.parametrize(
    "search", [HammingSearch(tile_size=7), HammingSearch(radius=5, n_blocks=7)]
)
def test_search_finds_each_pair_within_radius_exactly_once(spark, search):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(400)
    )
    values = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    records = [
        {"doc_id": doc_id, "fingerprint": value}
        for doc_id, value in enumerate([*values, None])
    ]
    fingerprints_df = create_small_dataframe(
        spark, records, "doc_id bigint, fingerprint bigint"
    )

    pairs = [
        pair
        for pair in combinations(sorted(set(values)), 2)
        if hamming_distance(*pair) <= search.radius
    ]
    assert sorted(search.links(fingerprints_df).collect()) == [
        (*pair, hamming_distance(*pair)) for pair in pairs
    ]
    n_links = Counter(value for pair in pairs for value in pair)
    actual = Counter(map(tuple, search.with_link_counts(fingerprints_df).collect()))
    assert actual == Counter(
        (value, doc_id, n_links[value]) for doc_id, value in enumerate([*values, None])
    )
