"""Model features for training (over the whole heat) and online serving (over the heat up to each reading)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_FEATURES, DEFAULT_PLANT, FeatureSet, Plant
from heatwise.functions.clock import (
    truncate_to_hour,
    timestamp_literal,
    seconds_between,
)
from heatwise.functions.numbers import last_known, sort_key
from heatwise.functions.outcome import status
from heatwise.operators.heats import (
    backfill_labels,
    preaggregate_labels,
    layout_and_labels,
    previous_labels,
    with_previous_labels,
)
from heatwise.operators.joins import asof_join, lookup_join, top_n_per_group
from heatwise.operators.repair import repair_selected_readings, repair_dropouts
from heatwise.operators.running import (
    First,
    Lags,
    Last,
    Max,
    Min,
    Moments,
    BackwardFill,
    FirstRow,
    SeriesAggregate,
    RunningExpression,
)
from heatwise.operators.selection import latest_readings, select_heats
from heatwise.operators.series import Layout, Series
from heatwise.operators.splits import holdout_rows
from heatwise.schema import HEAT_KEY, READING_ORDER, UNIT_KEY
from heatwise.session import checkpoint, materialize

ID_COLUMNS = ["id", *HEAT_KEY, "datetime"]
MATCHED_COLUMN_NAMES = {
    "id": "matched_id",
    "heatid": "matched_heatid",
    "datetime": "matched_time",
}


def training_table(
    readings: DataFrame,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
    repair: str = "unit",
    identity: Sequence[str] = ("id",),
) -> DataFrame:
    """Build one training row per reading: repaired gas, whole-heat features, label, status and corrected time.

    ``repair`` is the scope of :func:`heatwise.operators.repair.repair_dropouts`. ``identity`` lists the columns of
    ``readings`` that uniquely identify each output row.
    """
    layout, labels = layout_and_labels(readings, features.label)
    scope = {"unit": layout.unit, "heat": layout.heat}.get(repair, repair)
    repaired = repair_dropouts(readings, scope, features.sensor)
    prev_labels = previous_labels(labels, layout.sequence, "first", features)
    return _attach_labels(
        with_whole_heat_inputs(repaired, layout.heat, prev_labels, features),
        plant,
        features,
        identity,
    )


def prepare_heats(
    repaired: DataFrame,
    heat: Series,
    prev_labels: DataFrame,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Build :func:`training_table` rows from complete, repaired heats and the labels of their preceding heats."""
    return _attach_labels(
        with_whole_heat_inputs(repaired, heat, prev_labels, features), plant, features
    )


def running_features(
    readings: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Compute the point-in-time serving features for every reading. Dropouts are not repaired."""
    return _compute_serving_features(readings, features).select(
        *ID_COLUMNS, *features.names
    )


def point_in_time_table(
    readings: DataFrame,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Build a :func:`training_table` from :func:`running_features` to avoid leakage from later rows."""
    return _attach_labels(
        _compute_serving_features(
            readings, features, next_label=BackwardFill(features.label)
        ),
        plant,
        features,
    )


def labelled_reading_features(
    readings: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Return the readings with a non-null label, along with their running features and corrected time."""
    labelled = _compute_serving_features(readings, features).dropna(
        subset=features.label
    )
    return labelled.select(
        "id",
        *HEAT_KEY,
        F.col("datetime_corrected").alias("datetime"),
        *features.names,
        features.label,
    )


def latest_features(
    readings: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Compute each converter's latest features from one aggregation and the last few readings of its current heat."""
    sensor, label = features.sensor, features.label
    preaggregated = checkpoint(
        preaggregate_labels(readings, label, latest=F.max("datetime"))
    )
    heats = preaggregated.groupBy(*HEAT_KEY).agg(
        F.max("latest").alias("latest"), last_known(label, READING_ORDER).alias(label)
    )
    prev_labels = with_previous_labels(
        heats, Series.of(preaggregated, UNIT_KEY, ["heatid"]), features
    )
    # Several heats may share the latest timestamp. Ties are broken by id in the final step.
    latest_times = preaggregated.groupBy(*UNIT_KEY).agg(F.max("latest").alias("latest"))
    current_readings = select_heats(
        readings, preaggregated.join(latest_times, [*UNIT_KEY, "latest"])
    )
    sensor_df = checkpoint(current_readings.select(*ID_COLUMNS, sensor))

    statistics = sensor_df.groupBy(*HEAT_KEY).agg(
        Moments(sensor).aggregate(sensor).alias("_moments"),
        F.max(sensor).alias("_max"),
        F.min(sensor).alias("_min"),
        F.min_by(sensor, sort_key(READING_ORDER)).alias("_first"),
        F.min("datetime").alias("_start"),
    )
    recent_readings = F.sort_array(
        F.collect_list(F.struct("place", *READING_ORDER, sensor))
    )
    recent_by_heat = top_n_per_group(
        sensor_df, HEAT_KEY, READING_ORDER, features.n_lags + 1, last=True
    ).groupBy(*HEAT_KEY)
    latest_with_lags = recent_by_heat.agg(
        recent_readings[0].alias("last"),
        F.slice(recent_readings[sensor], 2, features.n_lags).alias("_lags"),
    )
    joined = (
        latest_with_lags.select(*HEAT_KEY, "last.*", "_lags")
        .join(statistics, HEAT_KEY)
        .join(prev_labels, HEAT_KEY)
    )
    serving_df = _with_inputs(
        joined, features, first=F.col("_first"), last=F.col(sensor)
    )
    return latest_readings(serving_df).select(
        *UNIT_KEY, "id", "heatid", "datetime", *features.names
    )


def match_readings(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each request to its converter's latest reading at or before ``cutoff``. Unmatched requests get nulls.

    The reading's id, heat and time are renamed to ``matched_id``, ``matched_heatid`` and ``matched_time``.
    """
    joined = asof_join(
        requests,
        readings,
        UNIT_KEY,
        probe_order=["cutoff", "request_id"],
        row_order=READING_ORDER,
    )
    return joined.select(*requests.columns, "match.*").withColumnsRenamed(
        MATCHED_COLUMN_NAMES
    )


def asof_features(
    requests: DataFrame, readings: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Join each request to the :func:`running_features` of the reading matched by :func:`match_readings`.

    The as-of join shuffles only the keys of candidate readings, and features are then computed only for the
    matched heats.
    """
    requests = checkpoint(requests)
    matches = checkpoint(
        match_readings(requests, checkpoint(_candidate_matches(requests, readings)))
    )
    matched_requests = matches.filter(F.col("matched_id").isNotNull())
    matched_heat_readings = select_heats(
        readings, matched_requests.withColumnRenamed("matched_heatid", "heatid")
    )
    serving_df = _compute_serving_features(
        readings, features, only=matched_heat_readings
    )
    return (
        Series.of(matched_requests, ["matched_id"], ["request_id"])
        .join(
            matched_requests,
            serving_df.select(F.col("id").alias("matched_id"), *features.names),
            "inner",
        )
        .unionByName(
            matches.filter(F.col("matched_id").isNull()), allowMissingColumns=True
        )
        .select(*matches.columns, *features.names)
    )


def replay_history(
    readings: DataFrame,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Build the subset of :func:`training_table` that :func:`backtest_features` needs, skipping the training period."""
    is_recent = F.col("datetime_corrected") >= timestamp_literal(plant.train_until)
    recent = repair_selected_readings(
        readings, readings.filter(is_recent), features.sensor
    ).filter(is_recent)
    # Labels are backfilled in raw timestamp order, which may differ from corrected timestamp order.
    training_labels = readings.filter(~is_recent & F.col(features.label).isNotNull())
    backfilled = backfill_labels(
        checkpoint(recent.select(*readings.columns).union(training_labels)),
        features.label,
    )
    return backfilled.filter(is_recent).withColumn(
        "datetime", F.col("datetime_corrected")
    )


def backtest_features(
    prepared: DataFrame,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Compute running features for the test period of a :func:`training_table`, ignoring history before the warm-up."""
    history = materialize(
        holdout_rows(prepared, plant).select(
            *ID_COLUMNS, features.sensor, features.label
        )
    )
    actual = F.col(features.label)
    return (
        _compute_serving_features(history, features)
        .filter(F.col("datetime") >= timestamp_literal(plant.test_from))
        .select(
            *ID_COLUMNS,
            *features.names,
            actual.alias("actual"),
            status(actual, plant).alias("status"),
        )
    )


def sensor_change(readings: DataFrame, sensor: str = "gas1") -> DataFrame:
    """Return each reading's repaired value and its difference from the heat's previous reading as ``<sensor>_diff``."""
    layout = Layout.of(readings)
    lagged = layout.heat.scan(
        repair_dropouts(readings, layout.unit, sensor), _lags=Lags(sensor, 1)
    )
    return lagged.select(
        "id",
        *HEAT_KEY,
        sensor,
        (F.col(sensor) - F.get("_lags", 0)).alias(f"{sensor}_diff"),
    )


def train_serve_skew(
    readings: DataFrame,
    features: FeatureSet = DEFAULT_FEATURES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Measure the training-serving skew of each feature.

    Both versions are computed on the same rows in one pass to avoid joining two wide tables.
    """
    sensor = features.sensor
    layout, labels = layout_and_labels(readings, features.label)
    first_labels, last_labels = (
        previous_labels(labels, layout.sequence, strategy, features)
        for strategy in ("first", "last")
    )
    # A join between the two scans would force another sort, so join all previous labels after both scans.
    prev_labels = last_labels.join(
        first_labels.select(
            *HEAT_KEY, F.struct(*features.previous).alias("trained_previous")
        ),
        HEAT_KEY,
    )
    repaired = repair_dropouts(readings, layout.unit, sensor)
    if not layout.unit.cuts:
        # Still partitioned by converter. Repartition by heat for the join while rows are narrow and cheap to shuffle.
        repaired = repaired.repartition(*HEAT_KEY)
    training_df = with_whole_heat_inputs(repaired, layout.heat, None, features)
    nested_df = training_df.withColumn("trained", F.struct(*features.names)).drop(
        *features.names
    )
    combined_df = with_running_inputs(
        nested_df.withColumnRenamed(f"{sensor}_raw", sensor),
        layout.heat,
        prev_labels,
        features,
    )

    def build_skew_metrics(name: str) -> Column:
        training_value = F.col(
            "trained_previous" if name in features.previous else "trained"
        )[name]
        serving_value = F.col(name)
        abs_diff = F.abs(training_value - serving_value)
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(abs_diff).alias("n_compared"),
            F.count_if(training_value.isNull() != serving_value.isNull()).alias(
                "n_one_null"
            ),
            F.count_if(abs_diff > tolerance).alias("n_different"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )

    return combined_df.agg(
        F.array(*map(build_skew_metrics, features.names)).alias("all")
    ).select(F.inline("all"))


def with_whole_heat_inputs(
    df: DataFrame,
    heat: Series,
    prev_labels: DataFrame | None,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Add the model features, using whole-heat statistics, and the backfilled ``next_label``.

    If ``prev_labels`` is None, the previous-label features are null.
    """
    sensor = features.sensor
    scanned = heat.scan(
        df,
        _lags=Lags(sensor, features.n_lags),
        _moments=SeriesAggregate(Moments(sensor)),
        _max=SeriesAggregate(Max(sensor)),
        _min=SeriesAggregate(Min(sensor)),
        _first=SeriesAggregate(First(sensor)),
        _last=SeriesAggregate(Last(sensor)),
        _start=SeriesAggregate(Min("datetime")),
        next_label=BackwardFill(features.label),
    )
    null_labels = dict.fromkeys(features.previous, F.lit(None).cast("double"))
    joined = (
        scanned.withColumns(null_labels)
        if prev_labels is None
        else heat.join(scanned, prev_labels)
    )
    return _with_inputs(joined, features, first=F.col("_first"), last=F.col("_last"))


def with_running_inputs(
    df: DataFrame,
    heat: Series,
    prev_labels: DataFrame,
    features: FeatureSet = DEFAULT_FEATURES,
    resume_after: DataFrame | None = None,
    **extra_exprs: RunningExpression,
) -> DataFrame:
    """Add the model features, using running statistics within each heat, and their sample size ``n_values``.

    ``resume_after`` provides the initial state for heats whose earlier readings are not in ``df``. For each heat,
    it holds the features and ``n_values`` of the last reading before ``df``. ``extra_exprs`` defines additional
    columns to compute in the same pass.
    """
    sensor = features.sensor
    scanned = heat.scan(
        df,
        None if resume_after is None else _initial_states(resume_after, features),
        _lags=Lags(sensor, features.n_lags),
        _moments=Moments(sensor),
        _max=Max(sensor),
        _min=Min(sensor),
        _first=FirstRow(sensor),
        _start=Min("datetime"),
        **extra_exprs,
    )
    return _with_inputs(
        heat.join(scanned, prev_labels),
        features,
        first=F.col("_first.value"),
        last=F.col(sensor),
    )


def _candidate_matches(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Prune the readings to candidates for the as-of join.

    Keeps every reading in a requested minute and, within each hour, the last reading of each run of other minutes.
    """
    min_unit_id, max_unit_id, max_cutoff = requests.agg(
        F.min("unit_id"), F.max("unit_id"), F.max("cutoff").cast("string")
    ).first()
    in_bounds = F.col("unit_id").between(min_unit_id, max_unit_id) & (
        F.col("datetime") <= F.lit(max_cutoff).cast("timestamp_ntz")
    )
    requests_by_hour = requests.groupBy(
        *UNIT_KEY, truncate_to_hour("cutoff").alias("hour")
    )
    minute_bitmasks = requests_by_hour.agg(
        F.expr("bit_or(shiftleft(1L, minute(cutoff)))").alias("minutes")
    )
    readings_with_hour = readings.filter(in_bounds).select(
        *ID_COLUMNS, truncate_to_hour("datetime").alias("hour")
    )
    remaining_minutes_mask = F.expr("shiftright(minutes, minute(datetime))")
    id_if_requested = F.when(remaining_minutes_mask % 2 == 1, F.col("id"))
    return (
        lookup_join(
            readings_with_hour,
            minute_bitmasks,
            [*UNIT_KEY, "hour"],
            spread_by=["id"],
            how="left",
        )
        .groupBy(
            *UNIT_KEY, "hour", F.bit_count(remaining_minutes_mask), id_if_requested
        )
        .agg(F.max(F.struct(*READING_ORDER, "heatid")).alias("last"))
        .select("last.id", *UNIT_KEY, "last.heatid", "last.datetime")
    )


def _initial_states(last_rows: DataFrame, features: FeatureSet) -> DataFrame:
    mean, std, max_value, min_value, _, first = map(F.col, features.statistics)
    n = F.col("n_values")
    return last_rows.select(
        *HEAT_KEY,
        F.array(features.sensor, *features.lags[:-1]).alias("_lags"),
        Moments.pack(n, mean, F.coalesce(std * std * (n - 1), F.lit(0.0))).alias(
            "_moments"
        ),
        max_value.alias("_max"),
        min_value.alias("_min"),
        F.struct(first.alias("value")).alias("_first"),
        (F.col("datetime") - F.make_dt_interval(secs=F.col("elapsed"))).alias("_start"),
    )


def _with_inputs(
    scanned: DataFrame, features: FeatureSet, first: Column, last: Column
) -> DataFrame:
    moments = F.col("_moments")
    feature_exprs = [
        F.col(features.sensor),
        *[F.get("_lags", lag_index) for lag_index in range(features.n_lags)],
        *[
            moments["mean"],
            Moments.sample_std(moments),
            F.col("_max"),
            F.col("_min"),
            last,
            first,
        ],
        *map(F.col, features.previous),
        seconds_between("_start", "datetime"),
    ]
    feature_columns = dict(zip(features.names, feature_exprs, strict=True))
    return scanned.withColumns({**feature_columns, "n_values": moments["n"]}).drop(
        "_lags", "_moments", "_max", "_min", "_first", "_last", "_start"
    )


def _compute_serving_features(
    readings: DataFrame,
    features: FeatureSet,
    only: DataFrame | None = None,
    **extra_exprs: RunningExpression,
) -> DataFrame:
    """Add running features to all readings, or to the subset ``only``, which must consist of complete heats."""
    layout, labels = layout_and_labels(readings, features.label)
    prev_labels = previous_labels(labels, layout.sequence, "last", features)
    return with_running_inputs(
        readings if only is None else only,
        layout.heat,
        prev_labels,
        features,
        **extra_exprs,
    )


def _attach_labels(
    df: DataFrame, plant: Plant, features: FeatureSet, identity: Sequence[str] = ("id",)
) -> DataFrame:
    """Select the training columns, using each reading's backfilled label and corrected time."""
    return df.select(
        *identity,
        *HEAT_KEY,
        F.col("datetime_corrected").alias("datetime"),
        *features.names,
        F.col("next_label").alias(features.label),
        status("next_label", plant).alias("status"),
    )
