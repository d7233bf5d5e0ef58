"""Queries that build model features and training splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.operators import features, splits
from heatwise.operators.heats import backfill_labels
from heatwise.operators.validation import get_request_cutoffs
from heatwise.plans import preparation
from heatwise.queries.ingestion import INGEST_CSV_FILES_SQL, VALIDATE_REQUESTS_SQL
from heatwise.queries.repair import REPAIRED_SQL
from heatwise.session import create_scratch_folder
from heatwise.sources.readers import read_readings, read_table
from heatwise.sources.table import Table

STATUS_SQL = "CASE WHEN {0} < 1670 THEN 'lower' WHEN {0} > 1690 THEN 'higher' WHEN {0} IS NOT NULL THEN 'equal' END"

# Computes features and the backfilled label from a relation named ``readings``.
_FEATURES_TEMPLATE_SQL = """
SELECT id, unit_id, heatid, datetime, datetime_corrected, gas1,
    lag(gas1, 1) OVER heat AS gas1_lag1, lag(gas1, 2) OVER heat AS gas1_lag2, lag(gas1, 3) OVER heat AS gas1_lag3,
    lag(gas1, 4) OVER heat AS gas1_lag4, lag(gas1, 5) OVER heat AS gas1_lag5,
    avg(gas1) OVER seen AS gas1_mean, stddev_samp(gas1) OVER seen AS gas1_std,
    max(gas1) OVER seen AS gas1_max, min(gas1) OVER seen AS gas1_min,
    last_value(gas1 {nulls} NULLS) OVER seen AS gas1_last, first_value(gas1 {nulls} NULLS) OVER seen AS gas1_first,
    prev_end_t_1, prev_end_t_2, prev_end_t_3, prev_end_t_4,
    epoch(datetime - min(datetime) OVER seen) AS elapsed,
    coalesce(end_t, lead(end_t IGNORE NULLS) OVER heat) AS filled_end_t
FROM readings JOIN (
    SELECT unit_id, heatid,
        lag(label, 1) OVER unit AS prev_end_t_1, lag(label, 2) OVER unit AS prev_end_t_2,
        lag(label, 3) OVER unit AS prev_end_t_3, lag(label, 4) OVER unit AS prev_end_t_4
    FROM (
        SELECT unit_id, heatid, {label}(end_t ORDER BY datetime, id) FILTER (end_t IS NOT NULL) AS label
        FROM readings GROUP BY ALL
    )
    WINDOW unit AS (PARTITION BY unit_id ORDER BY heatid)
) USING (unit_id, heatid)
WINDOW heat AS (PARTITION BY unit_id, heatid ORDER BY datetime, id),
    seen AS (PARTITION BY unit_id, heatid ORDER BY datetime, id ROWS BETWEEN UNBOUNDED PRECEDING AND {until})
"""
_WHOLE_HEAT_FEATURES_SQL = _FEATURES_TEMPLATE_SQL.format(
    nulls="IGNORE", label="first", until="UNBOUNDED FOLLOWING"
)
_POINT_IN_TIME_FEATURES_SQL = _FEATURES_TEMPLATE_SQL.format(
    nulls="RESPECT", label="last", until="CURRENT ROW"
)
_LABELLED_SQL = f"""
    * EXCLUDE (datetime_corrected, filled_end_t) REPLACE (datetime_corrected AS datetime),
    filled_end_t AS end_t, {STATUS_SQL.format("filled_end_t")} AS status
"""


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the measurements, write the training table and read it back."""
    readings = read_readings(spark, "parquet", f"{data_dir}/measurements.parquet")
    return preparation.prepare(readings, create_scratch_folder(spark, "prepared"))


TRAINING_TABLE_SQL = f"WITH readings AS ({REPAIRED_SQL}) SELECT {_LABELLED_SQL} FROM ({_WHOLE_HEAT_FEATURES_SQL})"
TRAINING_ROWS_SQL = f"FROM ({TRAINING_TABLE_SQL}) WHERE datetime < DATE '2023-01-29' AND end_t IS NOT NULL"


def prepare_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training table directly from the uploaded CSV exports and read it back."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    output_dir = create_scratch_folder(spark, "prepared")
    return preparation.prepare_uploads(
        uploads, f"{output_dir}/table", Table(spark, f"{output_dir}/quarantine")
    )


PREPARE_FROM_CSV_SQL = f"""
WITH measurements AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY upload_id, line_no) AS id, * FROM ({INGEST_CSV_FILES_SQL})
)
SELECT upload_id, line_no, prepared.* EXCLUDE (id) FROM ({TRAINING_TABLE_SQL}) prepared JOIN measurements USING (id)
"""


def running_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving features for each reading, using its heat's readings up to that point."""
    return features.running_features(read_table(spark, data_dir, "measurements"))


RUNNING_FEATURES_SQL = f"""
WITH readings AS (FROM measurements) SELECT * EXCLUDE (datetime_corrected, filled_end_t) FROM ({_POINT_IN_TIME_FEATURES_SQL})
"""


def point_in_time_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a training set whose features exactly match those used in serving."""
    readings = read_table(spark, data_dir, "measurements")
    return preparation.prepare_point_in_time(
        readings, create_scratch_folder(spark, "prepared")
    )


POINT_IN_TIME_TRAINING_TABLE_SQL = f"""
WITH readings AS (FROM measurements)
SELECT {_LABELLED_SQL} FROM ({_POINT_IN_TIME_FEATURES_SQL}) WHERE datetime_corrected < DATE '2023-01-29' AND filled_end_t IS NOT NULL
"""


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of each converter's latest reading."""
    return features.latest_features(read_table(spark, data_dir, "measurements"))


LATEST_FEATURES_SQL = f"""
SELECT unit_id, * EXCLUDE (unit_id) FROM ({RUNNING_FEATURES_SQL})
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY datetime DESC, id DESC) = 1
"""


def asof_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each valid request to the features of its converter's last reading at or before the cutoff."""
    valid_requests = get_request_cutoffs(
        read_table(spark, data_dir, "prediction_requests")
    ).dropna(subset="cutoff")
    return features.asof_features(
        valid_requests, read_table(spark, data_dir, "measurements")
    )


ASOF_FEATURES_SQL = f"""
WITH requests AS (
    SELECT request_id, unit_id, cutoff_text::TIMESTAMP AS cutoff FROM ({VALIDATE_REQUESTS_SQL}) WHERE is_valid
), visible AS (
    SELECT * RENAME (id AS matched_id, heatid AS matched_heatid, datetime AS matched_time)
    FROM ({RUNNING_FEATURES_SQL}) QUALIFY id = max(id) OVER (PARTITION BY unit_id, datetime)
)
SELECT requests.*, visible.* EXCLUDE (unit_id)
FROM requests ASOF LEFT JOIN visible ON requests.unit_id = visible.unit_id AND cutoff >= matched_time
"""


def backtest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest features for each test reading, using repaired gas values and a one-day warm-up."""
    return features.backtest_features(
        features.replay_history(read_table(spark, data_dir, "measurements"))
    )


BACKTEST_FEATURES_SQL = f"""
WITH history AS (
    SELECT id, unit_id, heatid, datetime, datetime AS datetime_corrected, gas1, end_t, status
    FROM ({TRAINING_TABLE_SQL}) WHERE datetime >= DATE '2023-01-29'
), replayed AS (WITH readings AS (FROM history) {_POINT_IN_TIME_FEATURES_SQL})
SELECT replayed.* EXCLUDE (datetime_corrected, filled_end_t), history.end_t AS actual, status
FROM replayed JOIN history USING (id) WHERE history.datetime >= DATE '2023-01-30'
"""


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for each feature."""
    return features.train_serve_skew(read_table(spark, data_dir, "measurements"))


TRAIN_SERVE_SKEW_SQL = f"""
WITH trained AS (
    FROM ({TRAINING_TABLE_SQL}) UNPIVOT INCLUDE NULLS (a FOR feature IN (COLUMNS('^(gas1|prev_|elapsed)')))
), served AS (
    FROM ({RUNNING_FEATURES_SQL}) UNPIVOT INCLUDE NULLS (b FOR feature IN (COLUMNS('^(gas1|prev_|elapsed)')))
)
SELECT feature, count(a - b) AS n_compared, count(*) FILTER ((a IS NULL) <> (b IS NULL)) AS n_one_null,
    count(*) FILTER (abs(a - b) > 0.000001) AS n_different,
    avg(abs(a - b)) AS mean_abs_diff, max(abs(a - b)) AS max_abs_diff
FROM trained JOIN served USING (id, feature) GROUP BY feature
"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training, warm-up and test partitions, and return each reading's split assignment."""
    prepared = features.training_table(read_table(spark, data_dir, "measurements"))
    written = preparation.write_splits(prepared, create_scratch_folder(spark, "splits"))
    return written.select(
        *features.ID_COLUMNS,
        "split_name",
        (F.col("split_name") != "train").alias("is_holdout"),
    )


TIME_SPLIT_SQL = """
SELECT id, unit_id, heatid, datetime_corrected AS datetime,
    CASE WHEN datetime_corrected < DATE '2023-01-29' THEN 'train'
        WHEN datetime_corrected >= DATE '2023-01-30' THEN 'test' ELSE 'warmup' END AS split_name,
    split_name <> 'train' AS is_holdout
FROM measurements
"""


def group_folds(spark: SparkSession, data_dir: str, n_folds: int = 2) -> DataFrame:
    """Assign each training heat to exactly one of ``n_folds`` folds, balanced by row count."""
    labelled = backfill_labels(read_table(spark, data_dir, "measurements"))
    train_rows = splits.training_rows(
        labelled.withColumn("datetime", F.col("datetime_corrected"))
    )
    return splits.assign_group_folds(train_rows, n_folds)


GROUP_FOLDS_SQL = f"""
WITH RECURSIVE heats AS MATERIALIZED (
    SELECT unit_id, heatid, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, unit_id, heatid) AS turn
    FROM ({TRAINING_ROWS_SQL}) GROUP BY unit_id, heatid
), dealt(turn, fold, surplus) AS (
    SELECT 0::BIGINT, 0, 0::BIGINT
    UNION ALL
    SELECT heats.turn, (surplus > 0)::INT, surplus + if(surplus > 0, -n_rows, n_rows)
    FROM dealt JOIN heats ON heats.turn = dealt.turn + 1
)
SELECT unit_id, heatid, n_rows, fold, (sum(n_rows) OVER (PARTITION BY fold))::BIGINT AS fold_rows
FROM heats JOIN dealt USING (turn)
"""
