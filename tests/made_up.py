"""Synthetic test data. None of it comes from a real plant, and the malformed text is intentional."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from heatwise.schema import TABLES

START = datetime(2023, 1, 1)
CLOCK_OFFSET = timedelta(seconds=5)
STUCK_UNIT, STUCK_HEAT = 1, 65535


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_reading(
    id: int,
    heatid: int,
    time: datetime,
    gas1: float,
    end_t: float | None = None,
    unit_id: int = 7,
) -> dict:
    return dict(
        id=id,
        unit_id=unit_id,
        heatid=heatid,
        datetime=time,
        datetime_corrected=time - CLOCK_OFFSET,
        end_t=end_t,
        gas1=gas1,
    )


def make_raw_reading(
    row_id: int, heatid="1", datetime="2023-01-01 00:00:10", gas1="9.5", end_t=None
) -> dict:
    return dict(
        row_id=row_id,
        unit_id=7,
        received_at=START,
        heatid=heatid,
        datetime=datetime,
        gas1=gas1,
        end_t=end_t,
    )


def make_upload(upload_id: int, text: str) -> dict:
    return dict(
        upload_id=upload_id,
        unit_id=7,
        file_name="export.csv",
        received_at=START,
        file_text=text,
    )


def make_request(request_id: int, payload: str | None, unit_id: int = 7) -> dict:
    return dict(
        request_id=request_id,
        unit_id=unit_id,
        received_at=timestamp_at(request_id),
        payload=payload,
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named plant table."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLES[name])


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all plant tables to a directory as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write a small dataset that covers the edge cases of each plant table."""
    rng = random.Random(seed)
    readings = make_edge_case_readings(rng)
    return write_tables(
        output_dir,
        measurements=readings,
        raw_readings=_make_raw_readings(rng, readings),
        csv_uploads=_make_uploads(),
        prediction_requests=_make_requests(rng, readings),
        prediction_log=_make_prediction_log(rng, readings),
        heat_picks=_make_heat_picks(rng, readings),
        stop_temperatures=_make_stop_temperatures(rng, readings),
    )


def make_edge_case_readings(rng: random.Random) -> list[dict]:
    """Generate readings that cover edge cases.

    Includes a stuck heat counter, tied timestamps, duplicates, sensor outages, late-arriving rows,
    sparse IDs and heats with no labels or multiple labels.
    """
    rows = _make_heat_readings(
        rng, STUCK_UNIT, STUCK_HEAT, datetime(2023, 1, 28, 12), 150, step=1500
    )
    for row in rows[:4] + rows[40:75] + rows[-9:]:
        row["gas1"] = 0.0
    rows += [dict(rows[100]) for _ in range(25)]
    for unit_id in (2, 3):
        heat_ids = rng.sample(range(-3, 40), 14)
        start_times = [
            datetime(2023, 1, day, 23, 57)
            for day in (2, 7, 9, 13, 16, 20, 23, 26, 27, 28, 29, 30, 31)
        ]
        # The last heat runs through an hour that daylight saving skips in central Europe.
        for heatid, start_time in zip(
            heat_ids, [*start_times, datetime(2023, 3, 26, 1, 58)]
        ):
            rows += _make_heat_readings(
                rng,
                unit_id,
                heatid,
                start_time,
                rng.choice([1, 2, 7, 12, 14]),
                step=110,
            )
    rows += [
        make_reading(0, 5, timestamp_at(second), 0.0, unit_id=4) for second in range(8)
    ]
    rows += [
        make_reading(0, 2**40, timestamp_at(second), 0.1, unit_id=-5)
        for second in range(7)
    ]
    rows[160]["datetime_corrected"] = datetime(2023, 1, 30, 5)

    for _ in range(30):
        rows.insert(rng.randrange(len(rows)), rows.pop(rng.randrange(len(rows))))
    for index, row in enumerate(rows):
        row["id"] = index * 3 - 50 + (10**15 if index > 120 else 0)
    return rng.sample(rows, len(rows))


def _make_heat_readings(
    rng: random.Random,
    unit_id: int,
    heatid: int,
    time: datetime,
    n_rows: int,
    step: int,
) -> list[dict]:
    rows = []
    for row_no in range(1, n_rows + 1):
        time += timedelta(seconds=rng.choice([0, 0.25, step, step, 2 * step]))
        gas1 = rng.choice(
            [
                0.0,
                0.0,
                -0.25,
                1e-9,
                55.0,
                *[rng.randrange(56, 120) / 8 for _ in range(15)],
            ]
        )
        has_label = rng.random() < (0.8 if row_no == n_rows else 0.08)
        end_t = (
            rng.choice([1630.0, 1660.0, 1669.5, 1670.0, 1680.0, 1690.0, 1690.5, 1731.0])
            if has_label
            else None
        )
        rows.append(make_reading(0, heatid, time, gas1, end_t, unit_id))
    return rows


def _make_raw_readings(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = []
    for row_id, reading in enumerate(rng.sample(readings, 30)):
        row = make_raw_reading(
            row_id,
            heatid=rng.choice(["{}", " {}", "{}.0"]).format(
                reading["heatid"] + rng.choice([0, 0, 1])
            ),
            datetime=(
                reading["datetime"] + rng.choice([0, 0, -1, 900]) * CLOCK_OFFSET
            ).isoformat(),
            gas1=rng.choice(["0", "9.5", "1.05e1", "+12", "8.25", "7,25", None]),
            end_t=rng.choice([None, "", "nan", "1655", "1701.5", "hot"]),
        )
        rows += [row | {"unit_id": reading["unit_id"]}] * rng.choice([1, 1, 1, 9])
    return rows


def _make_uploads() -> list[dict]:
    valid_csv = "heatid,datetime,gas1,end_t\n" + "".join(
        f"{n // 4},{timestamp_at(n * 9000)},{n % 5},\n" for n in range(20)
    )
    texts = [
        valid_csv,
        valid_csv,
        "",
        "heatid,datetime,gas1,end_t",
        '\ufeff"gas1",,note,datetime,heatid\r\n'
        '"7,5",,"a ""b""",2023-01-02 03:04:05,1\r\n\r\n8,,\\,2023-01-02 03:04:06,1',
        "heatid,datetime,gas2,end_t\n1,2023-01-02 03:04:05,9,1680\n",
        "end_t,gas1,datetime,heatid\n1680,9,2023-02-30 00:00:00,x\nend_t,gas1,datetime,heatid\n,9,2023-01-0",
    ]
    return [make_upload(10 - 3 * index, text) for index, text in enumerate(texts)]


def _make_requests(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = []
    for request_id, reading in enumerate(
        [*rng.sample(readings, 60), *[readings[0]] * 20]
    ):
        time = reading["datetime"] + timedelta(
            seconds=rng.choice([0, 0.5, 1, 1, 4000, -(10**7)])
        )
        payload = json.dumps({"gas1": 9.5, "datetime": time.isoformat(), "heatid": 1})
        payload = rng.choice(
            [payload] * 12
            + [None, "", payload[:-4], f"[{payload}]", '{"gas1": "high"}']
        )
        rows += [
            make_request(
                request_id, payload, rng.choice([reading["unit_id"]] * 9 + [99])
            )
        ] * rng.choice([1, 1, 3])
    return rows


def _make_prediction_log(rng: random.Random, readings: list[dict]) -> list[dict]:
    invalid_predictions = [None, float("nan"), float("inf"), float("-inf")]
    rows = [
        dict(
            log_id=log_id,
            model_version=rng.choice(["v1", "v1", "v1", "V1", "v2", "v2", "é"]),
            unit_id=reading["unit_id"],
            heatid=rng.choice([reading["heatid"]] * 9 + [777]),
            datetime=reading["datetime"]
            + timedelta(seconds=rng.choice([0, 0, -30, 500, 799])),
            pred=rng.choice(
                [
                    *invalid_predictions,
                    *[1660.5, 1679.75, 1680.0, 1689.75, 1690.0, 1705.0] * 3,
                ]
            ),
        )
        for log_id, reading in enumerate(rng.choices(readings, k=500))
    ]
    return [
        *rows,
        rows[0] | {"log_id": -1, "model_version": "never works", "pred": None},
    ]


def _make_heat_picks(rng: random.Random, readings: list[dict]) -> list[dict]:
    return [
        dict(
            list_name=rng.choice(
                [
                    "weekly review",
                    "weekly review",
                    "Weekly review",
                    "weekly review ",
                    None,
                ]
            ),
            unit_id=rng.choice([reading["unit_id"]] * 5 + [None]),
            heatid=rng.choice([reading["heatid"]] * 5 + [None, 777]),
        )
        for reading in rng.sample(readings, 30)
    ]


def _make_stop_temperatures(rng: random.Random, readings: list[dict]) -> list[dict]:
    return [
        dict(
            probe_id=probe_id,
            unit_id=reading["unit_id"],
            heatid=reading["heatid"],
            mode_no=rng.randint(1, 5),
            datetime=reading["datetime"],
            temperature=rng.choice(
                [None, float("nan"), 1650.0, 1679.5, 1680.0, 1689.5, 1690.0, 1712.0]
            ),
        )
        for probe_id, reading in enumerate(rng.choices(readings, k=700))
    ]


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))
