"""Run the plant's ingestion, data preparation, training, backtesting, serving and streaming jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from heatwise import schema
from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.modeling.early_warning import predict_status_warnings, evaluate_warnings
from heatwise.modeling.registry import ModelStore
from heatwise.modeling.regressor import BASELINE, COMPACT, STANDARD
from heatwise.modeling.tuning import SETTING_DRAWS, Search
from heatwise.operators.features import replay_history
from heatwise.plans import (
    backtesting,
    exploration,
    loading,
    preparation,
    serving,
    training,
)
from heatwise.plans.deployment import Deployment
from heatwise.plans.refresh import refresh_heat_summary, refresh_training_table
from heatwise.session import build_session, create_scratch_folder
from heatwise.sources.database import Database
from heatwise.sources.readers import SOURCE_KINDS, read_parquet, read_readings
from heatwise.sources.store import MeasurementStore
from heatwise.sources.table import Table, overwrite_table
from heatwise.streaming.answers import LiveAnswers
from heatwise.streaming.features import LiveFeatures, LivePredictions
from heatwise.streaming.ingest import StreamingFileIngest, LiveIngest, watch_csv_files
from heatwise.streaming.job import LiveJob, watch_folder
from heatwise.streaming.monitors import CostMonitor, HeatBoard, StopAlerts
from heatwise.streaming.service import LiveService, arrivals

TREES = {"standard": STANDARD, "baseline": BASELINE, "compact": COMPACT}
STAGES = ["load", "train", "serve"]
MONITOR_CLASSES = {"heats": HeatBoard, "alerts": StopAlerts, "costs": CostMonitor}

# Each command's options are derived from its function's parameter names.
OPTIONS = {
    "uploads": {"required": True, "help": "Parquet table of uploaded CSV files"},
    "files": {"required": True, "help": "CSV file or folder of CSV files"},
    "raw": {"required": True, "help": "Parquet table of readings as unchecked text"},
    "requests": {"required": True, "help": "Parquet table of JSON prediction requests"},
    "inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "readings": {"required": True, "help": "path or JDBC address of the measurements"},
    "source": {
        "choices": [*SOURCE_KINDS, "uploads"],
        "default": "store",
        "help": "what --readings is",
    },
    "skipped": {"help": "folder for the rows of --readings that fail validation"},
    "table": {"default": "measurements", "help": "name of the database's table"},
    "properties": {
        "help": "file of JDBC properties, such as user and password, one name=value per line"
    },
    "store": {"required": True, "help": "folder of the store"},
    "quarantine": {"required": True, "help": "folder for rejected rows"},
    "model": {"required": True, "help": "folder of the saved model versions"},
    "output": {"required": True, "help": "folder to write to"},
    "label": {"help": "name of this load; repeating a named load doubles nothing"},
    "unit": {"type": int, "help": "converter of files that have no unit_id column"},
    "sender": {"type": int, "required": True, "help": "converter that sends the files"},
    "database": {"required": True, "help": "JDBC address of the plant's database"},
    "create": {"action": "store_true", "help": "create the measurements table first"},
    "point_in_time": {"action": "store_true", "help": "use the inputs of live serving"},
    "trees": {"choices": TREES, "default": "standard", "help": "size of the ensemble"},
    "seed": {"type": int, "default": 0, "help": "seed of the draws and of the trees"},
    "tasks": {
        "type": int,
        "default": STANDARD.n_tasks,
        "help": "tasks per fit; changes the trees as the seed does",
    },
    "trials": {"type": int, "default": 2, "help": "number of settings to try"},
    "folds": {"type": int, "default": 2, "help": "number of cross-validation folds"},
    "vary": {
        "nargs": "+",
        "choices": SETTING_DRAWS,
        "default": ["max_depth"],
        "help": "settings to search",
    },
    "objective": {
        "choices": ["cv_cost", "cv_mse"],
        "default": "cv_cost",
        "help": "what the search minimises",
    },
    "stages": {
        "nargs": "+",
        "choices": STAGES,
        "default": STAGES,
        "help": "stages to run; by default all",
    },
    "cutoffs": {
        "nargs": "+",
        "type": date.fromisoformat,
        "required": True,
        "help": "days on which to retrain",
    },
    "every": {
        "help": "keep running at this interval, such as '30 seconds'; by default, catch up and stop"
    },
    "what": {
        "choices": MONITOR_CLASSES,
        "required": True,
        "help": "which monitor to run",
    },
}
# Parameters that are built from multiple options.
COMPOSITE_OPTIONS = {
    "spark": [],
    "plant": [],
    "readings": ["readings", "source", "skipped", "unit", "table", "properties"],
    "reread": ["readings", "source", "skipped", "unit", "table", "properties"],
    "search": ["trees", "seed", "tasks", "trials", "folds", "vary", "objective"],
}
COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand, using its name in kebab-case."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def ingest(
    spark: SparkSession,
    plant: Plant,
    uploads: str,
    store: str,
    quarantine: str,
    label: str | None,
):
    """Load a table of uploaded CSV files into the store."""
    uploads_df = read_parquet(spark, uploads, schema.CSV_UPLOADS)
    return loading.ingest_uploads(
        uploads_df,
        MeasurementStore(spark, store),
        Table(spark, quarantine),
        label,
        plant,
    )


@command
def ingest_files(
    spark: SparkSession,
    plant: Plant,
    files: str,
    store: str,
    quarantine: str,
    unit: int | None,
    label: str | None,
):
    """Load CSV files into the store."""
    sinks = MeasurementStore(spark, store), Table(spark, quarantine)
    return loading.ingest_files(spark, files, *sinks, unit, label, plant)


@command
def append(
    spark: SparkSession,
    plant: Plant,
    raw: str,
    store: str,
    quarantine: str,
    label: str | None,
):
    """Append raw readings to the store."""
    raw_df = read_parquet(spark, raw, schema.RAW_READINGS)
    return loading.append_raw(
        raw_df, MeasurementStore(spark, store), Table(spark, quarantine), label, plant
    )


@command
def merge(
    spark: SparkSession,
    plant: Plant,
    raw: str,
    store: str,
    quarantine: str,
    label: str | None,
):
    """Upsert raw readings into a keyed store."""
    raw_df = read_parquet(spark, raw, schema.RAW_READINGS)
    return loading.KeyedStore(spark, store).merge(
        raw_df, Table(spark, quarantine), label, plant
    )


@command
def export(spark: SparkSession, readings: DataFrame, database: Database, create: bool):
    """Export readings to the plant's database, skipping those that already exist."""
    if create:
        database.create_table(spark)
    database.append(readings)


@command
def prepare(plant: Plant, readings: DataFrame, output: str, point_in_time: bool):
    """Write the training table."""
    (preparation.prepare_point_in_time if point_in_time else preparation.prepare)(
        readings, output, plant
    )


@command
def refresh(plant: Plant, readings: DataFrame, output: str):
    """Write the heat summary and the training table, or update them after an append."""
    refresh_heat_summary(readings, f"{output}/heat_summary", plant)
    refresh_training_table(readings, f"{output}/training_table", plant)


@command
def explore(plant: Plant, readings: DataFrame, output: str):
    """Write the exploratory report tables."""
    return exploration.write_report(readings, output, plant)["headlines"]


@command
def train(
    spark: SparkSession,
    plant: Plant,
    readings: DataFrame,
    model: str,
    search: Search,
    point_in_time: bool,
):
    """Tune a model, refit the best trial and save it as a new version."""
    prepare_fn = (
        preparation.prepare_point_in_time if point_in_time else preparation.prepare
    )
    prepared = prepare_fn(readings, create_scratch_folder(spark, "prepared"), plant)
    return training.train_model(
        prepared, ModelStore(spark, model), search, plant
    ).report()


@command
def retrain(
    readings: DataFrame,
    output: str,
    cutoffs: list[date],
    trees: str,
    seed: int,
    tasks: int,
):
    """Train and evaluate one model version per cutoff date."""
    return training.retrain(
        readings, output, cutoffs, replace(TREES[trees], seed=seed, n_tasks=tasks)
    )


@command
def backtest(
    spark: SparkSession, plant: Plant, readings: DataFrame, model: str, output: str
):
    """Backtest a saved model over the test period."""
    saved_model = ModelStore(spark, model).load()
    backtesting.backtest(replay_history(readings, plant), saved_model, output, plant)


@command
def evaluate(
    spark: SparkSession, plant: Plant, readings: DataFrame, output: str, search: Search
):
    """Tune and backtest a candidate model, then compute the cost of its final predictions."""
    prepared = preparation.prepare(
        readings, create_scratch_folder(spark, "prepared"), plant
    )
    return backtesting.evaluate_candidate(prepared, output, search, plant)


@command
def predict(
    spark: SparkSession, requests: str, readings: DataFrame, model: str, output: str
):
    """Score a table of prediction requests with a saved model."""
    requests_df = read_parquet(spark, requests, schema.PREDICTION_REQUESTS)
    return (
        serving.answer_requests(requests_df, readings, ModelStore(spark, model), output)
        .groupBy("outcome")
        .count()
    )


@command
def warn(plant: Plant, readings: DataFrame, output: str):
    """Write each heat's early and late warnings, and evaluate those after the training period."""
    return evaluate_warnings(
        overwrite_table(predict_status_warnings(readings, plant=plant), output)
    )


@command
def deploy(
    spark: SparkSession,
    plant: Plant,
    uploads: str,
    requests: str,
    output: str,
    stages: list[str],
    search: Search,
):
    """Run the load, train and serve stages in one directory, resuming after the last completed stage."""
    deployment = Deployment(spark, output, plant)
    if "load" in stages:
        deployment.load(read_parquet(spark, uploads, schema.CSV_UPLOADS))
    if "train" in stages:
        deployment.train(search)
    if "serve" in stages:
        deployment.serve(read_parquet(spark, requests, schema.PREDICTION_REQUESTS))


@command
def live_ingest(
    spark: SparkSession, plant: Plant, inbox: str, output: str, every: str | None
):
    """Ingest uploads as they arrive."""
    _run_streaming_job(LiveIngest(spark, output, plant), inbox, every)


@command
def live_ingest_files(
    spark: SparkSession,
    plant: Plant,
    files: str,
    sender: int,
    output: str,
    every: str | None,
):
    """Ingest one converter's CSV files as they arrive in a directory."""
    StreamingFileIngest(spark, output, plant).start(
        watch_csv_files(spark, files, sender), every
    ).awaitTermination()


@command
def live_features(spark: SparkSession, inbox: str, output: str, every: str | None):
    """Update per-reading features as readings arrive."""
    _run_streaming_job(LiveFeatures(spark, output), inbox, every)


@command
def live_predict(
    spark: SparkSession, inbox: str, model: str, output: str, every: str | None
):
    """Predict the end temperature for every reading as it arrives."""
    _run_streaming_job(
        LivePredictions(spark, output, ModelStore(spark, model)), inbox, every
    )


@command
def live_answer(
    spark: SparkSession,
    inbox: str,
    reread: Callable,
    model: str,
    output: str,
    every: str | None,
):
    """Score a stream of prediction requests using the readings stored at processing time."""
    _run_streaming_job(
        LiveAnswers(spark, output, reread, ModelStore(spark, model)), inbox, every
    )


@command
def live_serve(
    plant: Plant,
    readings: DataFrame,
    raw: str,
    requests: str,
    model: str,
    output: str,
    every: str | None,
):
    """Stream raw readings and requests, scoring each request with the history available when it arrived."""
    spark = readings.sparkSession
    streams = watch_folder(spark, raw, schema.RAW_READINGS), watch_folder(
        spark, requests, schema.PREDICTION_REQUESTS
    )
    job = LiveService(spark, output, readings, ModelStore(spark, model), plant)
    job.start(arrivals(*streams), every).awaitTermination()


@command
def live_monitor(
    spark: SparkSession,
    plant: Plant,
    what: str,
    inbox: str,
    output: str,
    every: str | None,
):
    """Run a streaming monitor for heat progress (from readings), stop alerts or hourly costs (from predictions)."""
    _run_streaming_job(MONITOR_CLASSES[what](spark, output, plant), inbox, every)


def read_plant(path: str) -> Plant:
    """Load the plant config from a JSON file. Timestamps are ISO strings, and the sensor delay is in seconds."""
    parsers = {
        "train_until": datetime.fromisoformat,
        "test_from": datetime.fromisoformat,
        "sensor_delay": lambda seconds: timedelta(seconds=seconds),
    }
    settings = json.loads(Path(path).read_text())
    return Plant(
        **{
            name: parsers[name](value) if name in parsers else value
            for name, value in settings.items()
        }
    )


def read_properties(path: str) -> dict[str, str]:
    """Parse a ``name=value`` properties file, skipping ``#`` comment lines and lines without ``=``."""
    entries = [
        line.strip().partition("=") for line in Path(path).read_text().splitlines()
    ]
    return {
        name.strip(): value.strip()
        for name, sep, value in entries
        if sep and not name.startswith("#")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="heatwise", description=__doc__)
    parser.add_argument(
        "--plant",
        type=read_plant,
        default=DEFAULT_PLANT,
        help="JSON file that overrides plant settings",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters:
            for option in COMPOSITE_OPTIONS.get(parameter, [parameter]):
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and print its report or the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("heatwise").setLevel(logging.INFO)
    args.spark = spark or build_session(f"heatwise {args.command}")
    function = COMMANDS[args.command]
    parameters = inspect.signature(function).parameters
    if "readings" in args:
        args.reread = partial(_read_source, args, args.readings)
    if "readings" in parameters:
        args.readings = args.reread()
    if "database" in args:
        args.database = _build_database(args, args.database)
    if "trials" in args:
        base_params = replace(TREES[args.trees], n_tasks=args.tasks)
        args.search = Search(
            tuple(args.vary),
            base_params,
            args.trials,
            args.folds,
            args.objective,
            args.seed,
        )

    result = function(**{name: getattr(args, name) for name in parameters})
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)


def _read_source(given: argparse.Namespace, location: str) -> DataFrame:
    spark, plant = given.spark, given.plant
    quarantine = Table(spark, given.skipped) if given.skipped else None
    match given.source:
        case "csv":
            return loading.parse_file_readings(
                spark, location, given.unit, quarantine, plant
            )
        case "uploads":
            uploads_df = read_parquet(spark, location, schema.CSV_UPLOADS)
            return loading.parse_upload_readings(uploads_df, quarantine, plant).select(
                *schema.MEASUREMENTS.names
            )
        case "database":
            return read_readings(
                spark, "database", _build_database(given, location), plant, quarantine
            )
    return read_readings(spark, given.source, location, plant, quarantine)


def _build_database(given: argparse.Namespace, jdbc_url: str) -> Database:
    return Database(
        jdbc_url,
        given.table,
        read_properties(given.properties) if given.properties else {},
    )


def _run_streaming_job(job: LiveJob, inbox: str, every: str | None) -> None:
    job.start(
        watch_folder(job.spark, inbox, job.input_schema), every
    ).awaitTermination()
