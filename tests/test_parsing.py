"""Tests for parsing cells, CSV files and JSON payloads. All input is synthetic, and much is intentionally malformed."""

import csv
import io
import json
import random
from datetime import datetime

import pytest

from heatwise.functions.cells import parse_number, parse_time, parse_whole_number
from heatwise.functions.text import parse_json_object
from heatwise.operators.validation import (
    REQUEST_FIELDS,
    validate_raw_readings,
    parse_requests,
    filter_valid_measurements,
)
from heatwise.session import create_small_dataframe
from heatwise.sources.csv import READING_CSV_COLUMNS, parse_upload_lines
from tests.compare import column
from tests.made_up import (
    timestamp_at,
    make_raw_reading,
    make_reading,
    make_request,
    table,
    make_upload,
)

NUMBERS = {" 7.25 ": 7.25, "+1e2": 100, "-.5": -0.5, "5.": 5, "0": 0} | dict.fromkeys(
    [
        "7,25",
        "7.25f",
        "1d",
        "inf",
        "NaN",
        "1e999",
        "0x10",
        "７",
        "7\n",
        "\t7",
        "",
        ".",
        "e5",
        "9" * 50_000 + "x",
        None,
    ]
)
WHOLE_NUMBERS = {
    "12.0": 12,
    " +012": 12,
    "-9223372036854775808": -(2**63),
    "9007199254740993.00": 2**53 + 1,
}
WHOLE_NUMBERS |= dict.fromkeys(
    ["12.5", "12.", "1e3", "9223372036854775808", "１２", "H-1", ""]
)
TIMES = {
    "2023-01-02T03:04:05+02:00": datetime(2023, 1, 2, 3, 4, 5),
    " 2024-02-29 23:59:59.000001Z": datetime(2024, 2, 29, 23, 59, 59, 1),
    "2023-03-26 02:30:00": datetime(2023, 3, 26, 2, 30),
} | dict.fromkeys(
    [
        "2023-02-30 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "2023-01-01",
        "2023-1-1 00:00:00",
        "2023-01-01  00:00:00",
        "2023-01-01 00:00:00.1234567",
        "2023-01-01 00:00:00+0200",
        "now",
    ]
)


def parse_all(spark, parser, texts):
    df = create_small_dataframe(
        spark,
        [{"id": id, "text": text} for id, text in enumerate(texts)],
        "id int, text string",
    )
    return column(df.withColumn("parsed", parser("text")), "parsed")


@pytest.mark.parametrize(
    ("parser", "cases"),
    [(parse_number, NUMBERS), (parse_whole_number, WHOLE_NUMBERS), (parse_time, TIMES)],
)
def test_cell_parsers_return_typed_value_or_null(spark, parser, cases):
    assert dict(zip(cases, parse_all(spark, parser, cases))) == cases


def test_validation_reports_all_errors_per_row(spark):
    rows = [
        make_raw_reading(1, end_t=" nAn "),
        make_raw_reading(2, heatid="x", gas1="  "),
        make_raw_reading(3, heatid=None, datetime="", end_t="hot", gas1="NaN"),
    ]
    assert column(
        validate_raw_readings(table(spark, "raw_readings", rows)),
        "reasons",
        by="row_id",
    ) == [
        "",
        "heatid:invalid,gas1:missing",
        "heatid:missing,datetime:missing,end_t:invalid,gas1:invalid",
    ]


def test_filters_out_invalid_typed_readings(spark):
    nan, inf = float("nan"), float("inf")
    values = [
        (1, 9.0, nan),
        (1, nan, None),
        (1, 9.0, inf),
        (None, 9.0, None),
        (1, 0.0, 1680.0),
    ]
    rows = [
        make_reading(id, heatid, timestamp_at(0), gas1, end_t)
        for id, (heatid, gas1, end_t) in enumerate(values)
    ]
    valid_df = filter_valid_measurements(table(spark, "measurements", rows))
    assert valid_df.select("id", "end_t").orderBy("id").collect() == [
        (0, None),
        (4, 1680),
    ]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(3)
    uploads, expected = [], []
    for upload_id in range(40):
        header = rng.sample(
            [*READING_CSV_COLUMNS, "gas1", "Gas1", "", "a, b"], rng.randint(2, 8)
        )
        lines = [
            [
                "".join(rng.choices('1é ,"\\;', k=rng.randint(0, 5)))
                for _ in range(rng.randint(2, 9))
            ]
            for _ in range(rng.randint(0, 9))
        ]
        buffer = io.StringIO()
        writer_options = {"quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])}
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), **writer_options
        ).writerows([header, *lines])
        uploads.append(
            make_upload(upload_id, rng.choice(["", "\ufeff"]) + buffer.getvalue())
        )
        for line_no, cells in enumerate(lines, start=2):
            first_cell_by_column = dict(reversed(list(zip(header, cells))))
            expected.append(
                (
                    upload_id,
                    line_no,
                    7,
                    *[
                        first_cell_by_column.get(name) or None
                        for name in READING_CSV_COLUMNS
                    ],
                )
            )
    parsed = parse_upload_lines(table(spark, "csv_uploads", uploads), chunk_lines=4)
    assert parsed.orderBy("upload_id", "line_no").collect() == expected


def test_malformed_or_very_long_line_does_not_affect_other_lines(spark):
    text = 'gas1,note\n"1,open\n\n2,"' + 'x""' * 100_000 + '"\n3'
    lines = parse_upload_lines(
        table(spark, "csv_uploads", [make_upload(1, text)])
    ).select("line_no", "gas1")
    assert lines.orderBy("line_no").collect()[1:] == [(4, "2"), (5, "3")]


def reference_json_fields(text: str) -> tuple | None:
    """Return each request field's text using Python's JSON parser, or None if the input is not a single JSON object."""
    try:
        body = json.loads(text, parse_float=str, parse_int=str, parse_constant=int)
    except ValueError:
        return None
    return (
        tuple(body.get(name) for name in REQUEST_FIELDS)
        if isinstance(body, dict)
        else None
    )


def test_json_parsing_matches_strict_reference_parser(spark):
    rng = random.Random(4)
    valid_json = '{"x": {"gas1": [1.5, -2]}, "gas1": 1.50, "note": "a \\" 3, b\\\\", "heatid": 12345678.0, "datetime": "d"}'
    texts = [
        valid_json + suffix
        for suffix in (
            "",
            " \n",
            " x",
            ",",
            "]}",
            valid_json,
            "," + valid_json,
            ',{"_seal": "0"}]}',
        )
    ]
    texts += [
        '{"gas1": 1, "gas1": 2e0}',
        '{"gas1": 1, "gas1": null}',
        '{"g\\u0061s1": 1}',
        '{"broken": 1}',
    ]
    texts += [
        "{'gas1': 1}",
        '{"gas1": NaN}',
        '{"gas1": 01}',
        "{1: 2}",
        '{"gas1": 1,}',
        "null",
        "1",
        '"{}"',
        '""',
        "[]",
    ]
    for _ in range(3000):
        position = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:position]
            + rng.choice(["", *'{}[]",:\\ \t\f0-+.e'])
            + valid_json[position + rng.randint(0, 2) :]
        )
    parsed = parse_all(
        spark, lambda text: parse_json_object(text, REQUEST_FIELDS), texts
    )
    assert [
        (text, actual)
        for text, actual in zip(texts, parsed)
        if actual != reference_json_fields(text)
    ] == []


def test_parse_requests_keeps_valid_fields_and_deduplicates(spark):
    rows = [
        *[
            make_request(
                1,
                '{"heatid": "12", "datetime": "2023-01-01T00:00:01.5-03:00", "gas1": 7}',
            )
        ]
        * 3,
        make_request(2, '{"heatid": 1e3, "datetime": 20230101, "gas1": 7}'),
        make_request(3, '{"heatid": 12, "gas1": true}'),
        make_request(4, None),
    ]
    parsed = parse_requests(table(spark, "prediction_requests", rows)).orderBy(
        "request_id"
    )
    assert parsed.drop("unit_id").collect() == [
        (1, 7, timestamp_at(1.5), 12, None),
        (2, 7, None, None, "datetime,heatid"),
        (3, None, None, 12, "gas1,datetime"),
        (4, None, None, None, "payload"),
    ]
