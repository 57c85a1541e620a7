"""Tests for CLI job dispatch and exit codes."""

from datetime import date

import pytest

from formtally import cli
from formtally.cli import main, discover_queries
from formtally.plans.totals_table import QuarterTotalsTable
from tests.golden import write_golden_dataset


@pytest.fixture
def run(spark, tmp_path):
    source = write_golden_dataset(tmp_path / "source")
    return lambda command: main([*command.split(), "--source", source], spark)


def test_export_publishes_once_then_fails_on_existing_output(run, tmp_path, capsys):
    (tmp_path / "registry.csv").write_text("header\n0,h2,,,,274000002\n")
    path_args = f"--registry {tmp_path}/registry.csv --output {tmp_path}/report.csv"
    assert run(f"export --profile sparse --single-file --start= {path_args}") == 0
    assert (tmp_path / "report.csv").read_bytes().count(b"\n") == 2
    assert run(f"export --profile sparse {path_args}") == 1
    assert "already exists" in capsys.readouterr().err


@pytest.mark.parametrize(
    "mistake", ["--profile wide", "--start 2024-3-1", "--today tomorrow"]
)
def test_invalid_arguments_exit_before_reading_input(run, mistake):
    with pytest.raises(SystemExit, match="2"):
        run(f"export --registry nowhere --output nowhere {mistake}")


def test_backfill_and_refresh(spark, run, tmp_path, capsys):
    assert run(f"backfill --output {tmp_path}/history") == 0
    assert "published years: 2024" in capsys.readouterr().out
    assert run(f"refresh --output {tmp_path}/totals --batch 1") == 0
    assert (
        QuarterTotalsTable(spark, f"{tmp_path}/totals").cells().count()
        == 3 * 23 + 2 + 6
    )


def test_query_accepts_parameters_as_options(spark, run, tmp_path, capsys):
    assert run(f"query metric_facts --catalog B --result {tmp_path}/facts") == 0
    assert spark.read.parquet(f"{tmp_path}/facts").count() == 3 * 26 + 1 + 6
    assert run("query active_companies --period 2024-06-01..2024-07-01") == 0
    stdout = capsys.readouterr().out
    assert "h1" in stdout and "h2" not in stdout


@pytest.mark.parametrize("start", ["", "--start="])
def test_query_without_start_covers_history_through_current_quarter(
    spark, run, tmp_path, start
):
    assert run(f"query report_keyed {start} --result {tmp_path}/report") == 0
    quarters = (
        spark.read.parquet(f"{tmp_path}/report").select("year", "quarter").collect()
    )
    today = date.today()
    assert min(quarters) == (2022, "Q1")
    assert max(quarters) == (today.year, f"Q{(today.month + 2) // 3}")


def test_omitted_date_bounds_do_not_filter_rows(spark, run, tmp_path):
    assert run(f"query filter_period_range --result {tmp_path}/rows") == 0
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 8


def test_db_connections_option_sets_connection_count(spark, monkeypatch):
    sources = []
    monkeypatch.setattr(cli, "run_export", lambda *args, **_: sources.append(args[2]))
    for source in ("--db-host db.example", "--source jdbc:other"):
        main(
            f"export --registry in --output out {source} --db-connections 5".split(),
            spark,
        )
    assert [source.connections for source in sources] == [5, 5]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())
