"""Tests that salted joins match regular joins and spread hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwise.llm.exact_dedup import exact_duplicates
from heatwise.llm.jaccard import JaccardJoin
from heatwise.llm.lanes import salted_join, with_group_aggregates
from heatwise.llm.simhash import HammingSearch, simhash
from tests.llm.made_up import get_physical_plan

N_ROWS, N_TASKS = 1500, 12


@pytest.fixture
def hot_docs(spark) -> DataFrame:
    """Return a skewed corpus in which every third document has the same text."""
    return spark.range(N_ROWS, numPartitions=3).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )


@pytest.fixture
def fixed_tasks(configure):
    """Force shuffle joins and disable AQE so that partitions are neither coalesced nor split."""
    configure("spark.sql.shuffle.partitions", N_TASKS)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")


def count_row_occurrences(df: DataFrame) -> Counter:
    return Counter(frozenset(row.asDict().items()) for row in df.collect())


def test_group_aggregates_match_window_aggregates(hot_docs):
    df = hot_docs.union(hot_docs.filter("doc_id < 10"))
    text_window = Window.partitionBy("text")
    actual_df = with_group_aggregates(
        df, ["text"], spread_by=["doc_id"], n=F.count("*"), least=F.min("doc_id")
    )
    expected_df = df.withColumns(
        {
            "n": F.count("*").over(text_window),
            "least": F.min("doc_id").over(text_window),
        }
    )
    assert count_row_occurrences(actual_df) == count_row_occurrences(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_on_edge_cases(awkward_docs, no_docs, how):
    df = awkward_docs.withColumns({"lane": F.lit("extra"), "lanes": F.lit("extra")})
    lookup_df = (
        df.filter("doc_id % 2 = 0")
        .select("text")
        .distinct()
        .withColumn("value", F.explode(F.lit([1, 2])))
    )
    joined_df = salted_join(df, lookup_df, ["text"], spread_by=["doc_id"], how=how)
    assert count_row_occurrences(joined_df) == count_row_occurrences(
        df.join(lookup_df.filter("value = 1"), "text", how)
    )
    assert (
        salted_join(
            no_docs, lookup_df, ["text"], spread_by=["doc_id"], how=how
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        lambda docs: HammingSearch().with_link_counts(simhash(docs)),
        lambda docs: JaccardJoin(docs).membership(),
        lambda docs: JaccardJoin(docs).components(),
    ],
    ids=["exact", "fingerprints", "classes", "components"],
)
def test_duplicates_are_spread_across_partitions(hot_docs, fixed_tasks, operator):
    partition_sizes = Counter(
        row.task
        for row in operator(hot_docs)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert partition_sizes.total() == N_ROWS
    assert max(partition_sizes.values()) < 2 * N_ROWS / N_TASKS


def test_aqe_skew_join_splits_hot_shingle_postings(hot_docs, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1.5)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    shingles_df = JaccardJoin(hot_docs)._telling_shingles()
    shingles_df.collect()
    assert "skew=true" in get_physical_plan(shingles_df)
