"""Tests for the export and backfill jobs: output file contents and interrupted runs."""

import csv
import io
from pathlib import Path

import pytest

from formtally import SparseReport, Tables
from formtally.plans.backfill import backfill, backfill_totals, finished_years
from tests.golden import write_golden_dataset
from tests.tables import make_form_row, collect_sorted_rows

HEADER = "ОрганизацияСсылка,ОрганизацияНазвание,ОрганизацияИНН,Год,Период,Показатель,Значение\n"
REGISTRY_CSV = (
    ",Ссылка,Родитель,Наименование,КодПоОКПО,ИНН\n"
    '0,h1,,"Alpha,\nworks",,7700000001\n'
    "1,h2,,,,274000002\n"
)
FULL_YEAR = {"start": "2024-01-01", "end": "2025-01-01"}


class SimulatedInterruption(Exception):
    pass


def read_text(path):
    return Path(path).read_bytes().decode()


def read_part_files(directory):
    return {part.name: read_text(part) for part in sorted(directory.glob("part-*"))}


def read_csv_records(directory):
    parts = read_part_files(directory).values()
    assert all(part.startswith(HEADER) for part in parts)
    return list(
        csv.reader(io.StringIO("".join(part.removeprefix(HEADER) for part in parts)))
    )


def stop(staging_path):
    assert any(Path(staging_path.removeprefix("file:")).glob("part-*"))
    raise SimulatedInterruption


def test_backfill_resumes_without_rewriting_completed_years(spark, tmp_path):
    costs = [
        make_form_row(2, f"{year}-03-01", field7=year)
        for year in (2020, 2021, 2022, 2023)
    ]
    source = write_golden_dataset(
        tmp_path, form_ra=[], form_rcp=[], form_oz=[*costs, make_form_row(2, None)]
    )
    tables = Tables(spark, source)
    report = SparseReport(tables.companies, tables.forms(), tables.company_file)
    output_dir = tmp_path / "history"

    assert backfill(report, str(output_dir), through_year=2021) == [2020, 2021]
    completed_parts = read_part_files(output_dir / "2021")
    (output_dir / "2022").mkdir()
    # Simulate partial output from a run that failed while writing a year.
    (output_dir / "2022" / "part-00000.csv").write_text(
        f"{HEADER}h2,cut sh", encoding="utf-8"
    )

    assert backfill(report, str(output_dir)) == [2022, 2023]
    assert backfill(report, str(output_dir)) == []
    assert read_part_files(output_dir / "2021") == completed_parts
    assert finished_years(spark, str(output_dir)) == {
        2020: 1,
        2021: 1,
        2022: 2,
        2023: 2,
    }
    assert collect_sorted_rows(backfill_totals(spark, str(output_dir))) == [
        (year, run, 2, 1, 1, year)
        for year, run in [(2020, 1), (2021, 1), (2022, 2), (2023, 2)]
    ]
