"""Streaming aggregations for plant operators: heat progress, stop alerts and cost per model version.

No watermark is set, because labels and predictions that arrive days late must still be included. The state is one
small row per key, and each task partially aggregates its rows before they reach the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions.clock import truncate_to_hour, seconds_between
from heatwise.functions.numbers import finite_or_null, last_known
from heatwise.functions.outcome import status
from heatwise.operators.evaluation import cost_measures, first_signal
from heatwise.schema import (
    HEAT_KEY,
    MEASUREMENTS,
    MODEL_HEAT_KEY,
    PREDICTION_LOG,
    READING_ORDER,
)
from heatwise.streaming.job import LiveJob


class StreamingAggregate(LiveJob):
    """A streaming aggregation whose changed rows are upserted into a table."""

    output_mode = "update"
    key: list[str]

    def __init__(self, spark: SparkSession, folder: str, plant: Plant = DEFAULT_PLANT):
        super().__init__(spark, folder)
        self.plant = plant
        self.table = self.own_table("table", key=self.key)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        if label in self.table.labels():
            # Spark only commits a micro-batch's state when its rows are consumed, so consume them even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.append(batch_df, label)
        self.table.compact()


class HeatBoard(StreamingAggregate):
    """Aggregates readings into each heat's progress, gas statistics and, once the end temperature arrives, outcome."""

    input_schema = MEASUREMENTS
    key = HEAT_KEY

    def transform(self, stream: DataFrame) -> DataFrame:
        end_t = last_known("end_t", READING_ORDER)
        return stream.groupBy(*self.key).agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("gas1") == 0).alias("n_dropouts"),
            F.min("datetime").alias("start_time"),
            F.max("datetime").alias("last_time"),
            seconds_between(F.min("datetime"), F.max("datetime")).alias("elapsed"),
            F.avg("gas1").alias("gas1_mean"),
            F.max("gas1").alias("gas1_max"),
            F.min("gas1").alias("gas1_min"),
            last_known("gas1", READING_ORDER).alias("gas1_last"),
            end_t.alias("end_t"),
            F.coalesce(status(end_t, self.plant), F.lit("open")).alias("status"),
        )


class StopAlerts(StreamingAggregate):
    """Tracks the earliest logged prediction that reached the target, per model version and heat."""

    input_schema = PREDICTION_LOG
    key = MODEL_HEAT_KEY

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(finite_or_null("pred") >= self.plant.target)
            .groupBy(*self.key)
            .agg(first_signal(self.plant).alias("signal"))
            .select(*self.key, "signal.log_id", "signal.datetime", "signal.pred")
            .withColumnsRenamed({"datetime": "signal_time", "pred": "signal_pred"})
        )


class CostMonitor(StreamingAggregate):
    """Aggregates logged predictions into hourly failure and cost metrics per model version."""

    input_schema = PREDICTION_LOG
    key = ["model_version", "hour_start"]

    def transform(self, stream: DataFrame) -> DataFrame:
        hourly = stream.withColumn("hour_start", truncate_to_hour("datetime")).groupBy(
            *self.key
        )
        return hourly.agg(*cost_measures(self.plant)).drop("total_cost")
