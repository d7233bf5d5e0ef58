"""Tests for selecting full document rows by key."""

from collections import Counter

import pytest

from heatwise.llm.frames import select_rows_by_key, row_key, settle

# Synthetic data: a duplicate row, a duplicate ID, nulls, and column names that collide with internal ones.
ROWS = [
    (1, "a", 1, 1),
    (1, "a", 1, 1),
    (1, "b", 2, 2),
    (None, None, None, None),
    (2, "c", 3, 3),
]


@pytest.fixture
def docs(spark):
    return settle(
        spark.createDataFrame(ROWS, "doc_id bigint, text string, key int, row int")
    )


def test_selects_one_row_per_key_occurrence(spark, docs):
    requested_df = spark.createDataFrame(
        [(1, "a"), (None, None), (2, "c"), (2, "c"), (9, "z")],
        "doc_id bigint, text string",
    )
    selected_df = select_rows_by_key(
        docs, row_key(), requested_df.select(row_key().alias("key"))
    )
    assert selected_df.dtypes == docs.dtypes
    assert Counter(map(tuple, selected_df.collect())) == {
        ROWS[0]: 1,
        ROWS[3]: 1,
        ROWS[4]: 2,
    }


def test_documents_and_materialized_keys_are_each_shuffled_once(
    docs, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    select_rows_by_key(
        docs, row_key(), settle(docs.select(row_key().alias("key")))
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
