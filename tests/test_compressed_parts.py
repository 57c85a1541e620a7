"""Tests that compressed part files match the uncompressed content at under half the size."""

import gzip

import pytest
from formtally.plans import queries as plans
from tests.golden import write_golden_dataset
from tests.tables import make_form_row, collect_sorted_rows


@pytest.fixture
def source(tmp_path):
    return write_golden_dataset(tmp_path / "source")


def assert_compressed_copy(compressed_dir, uncompressed_dir):
    compressed, uncompressed = (
        [part.read_bytes() for part in sorted(directory.rglob("part-*"))]
        for directory in (compressed_dir, uncompressed_dir)
    )
    assert b"".join(map(gzip.decompress, compressed)) == b"".join(uncompressed)
    assert 0 < 2 * sum(map(len, compressed)) < sum(map(len, uncompressed))


def assert_query_compresses(query, spark, source, output_dir):
    df = query(spark, source, str(output_dir / "small"))
    assert collect_sorted_rows(df) == collect_sorted_rows(
        query(spark, source, str(output_dir / "plain"), compression="none")
    )
    assert_compressed_copy(output_dir / "small", output_dir / "plain")


def test_quoted_csv_export_is_compressed(spark, source, tmp_path):
    assert_query_compresses(plans.export_csv_quoted, spark, source, tmp_path)


def test_both_backfill_runs_write_compressed_output(spark, tmp_path):
    source = write_golden_dataset(
        tmp_path / "source", form_oz=[make_form_row(2, "2020-03-01", field7=1)]
    )
    assert_query_compresses(plans.report_backfill, spark, source, tmp_path)


def test_csv_export_is_compressed(spark, source, tmp_path):
    assert_query_compresses(plans.export_csv, spark, source, tmp_path)
