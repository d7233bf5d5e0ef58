"""Check that streaming jobs match batch results regardless of micro-batch boundaries or interruptions."""

import json
import random
from statistics import fmean, stdev

import pytest
from heatwise.modeling.regressor import score
from heatwise.operators.features import running_features
from heatwise.queries.features import RUNNING_FEATURES_SQL
from heatwise.queries.ingestion import INGEST_CSV_FILES_SQL
from heatwise.sources.table import Table
from heatwise.streaming.ingest import StreamingFileIngest, watch_csv_files
from tests.compare import column
from tests.made_up import timestamp_at, make_reading, table


def make_request_payload(timestamp) -> str:
    return json.dumps({"gas1": 1, "heatid": 1, "datetime": str(timestamp)})


def reference_features(history: list[dict]) -> tuple:
    """Return the outcome, heat row count and features for the last reading in an ordered history."""
    if not history:
        return "no_history", *[None] * 18
    heat = [row for row in history if row["heatid"] == history[-1]["heatid"]]
    gas = [row["gas1"] for row in heat]
    padding = [None] * 5
    labels = {row["heatid"]: row["end_t"] for row in history if row["end_t"]}
    prev_heat_ids = sorted(
        {row["heatid"] for row in history if row["heatid"] < heat[0]["heatid"]},
        reverse=True,
    )
    stats = [
        fmean(gas),
        stdev(gas) if len(gas) > 1 else None,
        max(gas),
        min(gas),
        gas[-1],
        gas[0],
    ]
    elapsed = (heat[-1]["datetime"] - heat[0]["datetime"]).total_seconds()
    return (
        "ok",
        len(heat),
        *(gas[::-1] + padding)[:6],
        *stats,
        *map(labels.get, (prev_heat_ids + padding)[:4]),
        elapsed,
    )


def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path):
    (input_dir := tmp_path / "drop").mkdir()
    job = StreamingFileIngest(spark, tmp_path)
    for seconds in ([3, 1, 2], [0]):
        for second in seconds:
            (input_dir / f"export {second}.csv").write_text(
                f"gas1,heatid,datetime\r\n{second},1,{timestamp_at(second)}\r\n"
            )
        job.start(watch_csv_files(spark, str(input_dir), unit_id=4)).awaitTermination()
    assert column(job.read(), "gas1") == [1, 2, 3, 0]
