"""End-to-end CLI tests, from ingestion to prediction."""

import json
import os
from datetime import datetime, timedelta

import pytest

from heatwise import Plant, cli
from heatwise.sources.readers import read_table
from heatwise.sources.table import Table
from tests.compare import run_scalar_sql, column
from tests.made_up import timestamp_at


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"heatwise {name}" in capsys.readouterr().out


def test_reads_plant_settings_from_json_file(tmp_path):
    (path := tmp_path / "plant.json").write_text(
        json.dumps({"sensor_delay": 2.5, "train_until": "2023-01-20"})
    )
    assert cli.read_plant(path) == Plant(
        sensor_delay=timedelta(seconds=2.5), train_until=datetime(2023, 1, 20)
    )


def test_ingest_train_and_predict_end_to_end(spark, small_dir, tmp_path, capsys):
    def run_cli(command: str) -> None:
        cli.main(
            [arg.format(data=small_dir, work=tmp_path) for arg in command.split()],
            spark,
        )

    run_cli(
        "ingest --uploads {data}/csv_uploads.parquet --store {work}/store --quarantine {work}/bad_lines"
    )
    run_cli(
        "append --raw {data}/raw_readings.parquet --store {work}/store --quarantine {work}/bad_rows"
    )
    assert "inserted=" in capsys.readouterr().out
    run_cli(
        "train --readings {work}/store --model {work}/model --trees compact --trials 1 --vary subsample --seed 3"
    )
    run_cli(
        "backtest --readings {data}/measurements.parquet --source parquet --model {work}/model --output {work}/replay"
    )
    run_cli(
        "predict --requests {data}/prediction_requests.parquet --readings {work}/store"
        " --model {work}/model --output {work}/answers"
    )
    n_requests = run_scalar_sql(
        "SELECT count(DISTINCT request_id) FROM prediction_requests", small_dir
    )
    assert Table(spark, tmp_path / "answers").read().count() == n_requests
    assert Table(spark, tmp_path / "replay" / "errors").read().first().mse > 0


def test_exports_csv_to_jdbc_table_and_prepares_from_it(spark, tmp_path):
    spark.sparkContext.setSystemProperty("derby.stream.error.file", os.devnull)
    (tmp_path / "export.csv").write_text(
        f"heatid,datetime,gas1\n1,{timestamp_at(0)},8\n1,{timestamp_at(1)},0\n1,{timestamp_at(2)},10\n1,soon,9\n"
    )
    (tmp_path / "login").write_text(
        "# Made up for the test.\nuser = plant\npassword=a=b\ncreate=true\n"
    )
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name}"
    jdbc_args = f"--table gas_log --properties {tmp_path}/login"
    source_args = f"--readings {tmp_path}/export.csv --source csv --unit 4 --skipped {tmp_path}/skipped"
    cli.main(
        f"export {source_args} --database {jdbc_url} {jdbc_args} --create".split(),
        spark,
    )
    cli.main(
        f"prepare --readings {jdbc_url} --source database {jdbc_args} --output {tmp_path}/prepared".split(),
        spark,
    )
    assert column(Table(spark, tmp_path / "prepared").read(), "gas1") == [8, 9, 10]
    assert (
        Table(spark, tmp_path / "skipped").read().first().reasons == "datetime:invalid"
    )
    assert cli.read_properties(tmp_path / "login") == {
        "user": "plant",
        "password": "a=b",
        "create": "true",
    }


def test_live_monitor_processes_backlog_and_exits(spark, small_dir, tmp_path):
    predictions = read_table(spark, small_dir, "prediction_log")
    predictions.write.parquet(f"{tmp_path}/inbox")
    cli.main(
        [
            "live-monitor",
            "--what",
            "costs",
            "--inbox",
            f"{tmp_path}/inbox",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    hourly_costs = Table(spark, tmp_path / "table").read()
    assert (
        hourly_costs.selectExpr("sum(n_estimates + n_failed)").first()[0]
        == predictions.count()
    )
