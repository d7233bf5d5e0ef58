"""Queries that write a derived table, append the raw readings to the store and refresh the table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heatwise.plans import refresh
from heatwise.plans.loading import append_raw
from heatwise.queries.features import TRAINING_TABLE_SQL
from heatwise.queries.heats import HEAT_SUMMARY_SQL
from heatwise.queries.ingestion import (
    APPEND_READINGS_SQL,
    VALIDATE_ROWS_SQL,
    create_seeded_store,
)
from heatwise.session import create_scratch_folder
from heatwise.sources.readers import read_table


def refresh_heat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the saved heat summary after appending new and late-arriving readings."""
    return _refresh_after_append(spark, data_dir, refresh.refresh_heat_summary)


REFRESH_HEAT_SUMMARY_SQL = f"""
WITH enlarged AS ({APPEND_READINGS_SQL}),
summary AS (WITH measurements AS (FROM enlarged) FROM ({HEAT_SUMMARY_SQL})),
appended AS (SELECT unit_id, heatid, count(*) AS n FROM ({VALIDATE_ROWS_SQL}) GROUP BY ALL)
SELECT summary.*, coalesce(n, 0) AS n_new FROM summary LEFT JOIN appended USING (unit_id, heatid)
"""


def refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the saved training table after an append, updating rows affected by the new readings."""
    return _refresh_after_append(spark, data_dir, refresh.refresh_training_table)


REFRESH_TRAINING_TABLE_SQL = f"""
WITH enlarged AS ({APPEND_READINGS_SQL}) FROM (WITH measurements AS (FROM enlarged) FROM ({TRAINING_TABLE_SQL}))
"""


def _refresh_after_append(
    spark: SparkSession,
    data_dir: str,
    refresh_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    store, quarantine = create_seeded_store(spark, data_dir)
    path = create_scratch_folder(spark, "refreshed")
    refresh_fn(store.read(), path)
    append_raw(read_table(spark, data_dir, "raw_readings"), store, quarantine)
    return refresh_fn(store.read(), path)
