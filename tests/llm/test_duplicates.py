"""Test exact and near-duplicate detection against brute-force pairwise comparison and reference SQL."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from heatwise.llm import queries
from heatwise.llm.components import connected_components
from heatwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from heatwise.llm.jaccard import JaccardJoin, SimilarityConfig
from heatwise.llm.shingles import build_bitmaps, intersection_size, shingle_set
from heatwise.operators.joins import BROADCAST_ROWS_SETTING
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    make_edge_case_rows,
    make_corpus,
    apply_random_edits,
    make_documents,
    get_physical_plan,
    generate_text,
)


def folded(row: dict) -> bytes:
    return (row["text"] or "").encode().lower()


def get_shingles(row: dict, width: int) -> frozenset:
    words = folded(row).split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold_percent: int
) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def reference_components(rows: list[dict], similarity: SimilarityConfig) -> list[tuple]:
    """Return (doc id, shingle count, component id, unique component label) for each row, computed by brute force."""
    shingle_sets, labels = [get_shingles(row, similarity.width) for row in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], similarity.percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (label, row["doc_id"])
        for label, row in zip(labels, rows)
        if row["doc_id"] is not None
    ]
    min_ids = dict(sorted(labeled_ids, reverse=True))
    return [
        (row["doc_id"], len(shingles), min_ids.get(label), label)
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def make_near_duplicate_rows() -> list[dict]:
    """Build rows with near-threshold edits, chained edits, a large near-duplicate cluster, prefixes and boilerplate."""
    rng = random.Random(5)
    base_texts = [generate_text(rng, n_words) for n_words in (12, 30, 45, 64, 90, 128)]
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 4))
        for base_text in base_texts
        for _ in range(14)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    cluster_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    prefix_words = generate_text(rng, 110).split()
    texts += [apply_random_edits(rng, cluster_text, 1) for _ in range(70)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 40))}" for _ in range(30)
    ]
    texts += [
        " ".join(prefix_words[:n_words])
        for n_words in (19, 20, 23, 37, 43, 87, 88, 103)
    ]
    rng.shuffle(texts)
    return make_documents(texts)


@pytest.mark.parametrize(
    "digest", [F.xxhash64, lambda text: F.length(text) % 2], ids=["strong", "colliding"]
)
def test_exact_duplicates_handle_edge_cases(awkward_docs, digest):
    rows = make_edge_case_rows()
    expected = Counter()
    seen = set()
    for row in rows:
        ids = [other["doc_id"] for other in rows if folded(other) == folded(row)]
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        if is_kept := row["doc_id"] == keep_id and folded(row) not in seen:
            seen.add(folded(row))
        expected[
            row["doc_id"],
            keep_id,
            len(ids),
            is_kept,
            hashlib.sha256(folded(row)).hexdigest(),
        ] += 1
    actual = exact_duplicates(awkward_docs, n_salts=2, digest=digest)
    assert Counter(map(tuple, actual.collect())) == expected
    assert "Python" not in get_physical_plan(actual)


def test_exact_dedup_keeps_one_complete_row_per_text(awkward_docs):
    deduplicated = drop_exact_duplicates(awkward_docs).collect()
    assert set(deduplicated) <= set(awkward_docs.collect())
    assert Counter(map(folded, deduplicated)) == Counter(
        set(map(folded, make_edge_case_rows()))
    )
    flagged_as_kept = exact_duplicates(awkward_docs).filter("kept").collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        row.doc_id for row in flagged_as_kept
    )


def test_exact_duplicates_handle_skewed_key(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'Hot', string(id)) AS text"
    )
    hot_key_counts = (
        exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert sorted(hot_key_counts.collect()) == [
        (2997, 1000, False, 999),
        (2997, 1000, True, 1),
    ]


def test_bitmaps_give_upper_bound_on_intersection_size():
    shingle_sets = [
        shingle_set(folded(row), 3) for row in make_near_duplicate_rows()[:60]
    ]
    for (left, left_bits), (right, right_bits) in combinations(
        zip(shingle_sets, build_bitmaps(shingle_sets)), 2
    ):
        upper_bound = (
            len(left) + len(right) - np.bitwise_count(left_bits ^ right_bits).sum()
        ) // 2
        assert (
            upper_bound
            >= intersection_size(left, right)
            == len(np.intersect1d(left, right))
        )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85, tile_sets=6), SimilarityConfig(2, 60, tile_shingles=2000)],
)
def test_jaccard_join_finds_all_similar_pairs_across_bands_and_tiles(
    spark, configure, similarity
):
    configure(BROADCAST_ROWS_SETTING, -1)
    rows = make_near_duplicate_rows()
    join = JaccardJoin(make_corpus(spark, rows), similarity)
    assert sorted(join.components().collect()) == [
        row[:3] for row in reference_components(rows, similarity)
    ]

    shingle_sets = [get_shingles(row, similarity.width) for row in rows]
    assert [row.class_id for row in sorted(join.membership().collect())] == [
        shingle_sets.index(shingles) for shingles in shingle_sets
    ]
    assert sorted(join.links().collect()) == [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in combinations(
            sorted({shingle_sets.index(shingles) for shingles in shingle_sets}), 2
        )
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j], similarity.percent)
    ]


def test_near_duplicates_handle_edge_cases(awkward_docs):
    join = JaccardJoin(awkward_docs)
    expected = reference_components(make_edge_case_rows(), SimilarityConfig())
    assert Counter(map(tuple, join.components().collect())) == Counter(
        row[:3] for row in expected
    )
    deduplicated = join.survivors().collect()
    assert set(deduplicated) <= set(awkward_docs.collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        doc_id for doc_id, _ in {row[2:] for row in expected}
    )


def test_empty_corpus_returns_empty_results(no_docs):
    join = JaccardJoin(no_docs)
    results = [
        exact_duplicates(no_docs),
        drop_exact_duplicates(no_docs),
        join.components(),
        join.survivors(),
    ]
    assert not any(result.collect() for result in results)


def test_connected_components_map_nodes_to_minimum_id(spark):
    chain_edges = spark.range(1, 40).selectExpr("id", "id + 1")
    star_edges = spark.range(100, 120).selectExpr("500", "id")
    expected = dict.fromkeys(range(2, 41), 1) | dict.fromkeys(
        [*range(101, 120), 500], 100
    )
    assert sorted(
        connected_components(chain_edges.union(star_edges).toDF("a", "b")).collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.near_copies, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near"],
)
def test_query_matches_reference_sql_on_sample_data(spark, month_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{month_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(query(spark, month_dir), connection.sql(sql).to_arrow_table())
