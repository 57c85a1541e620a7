"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import re

import pyarrow.parquet as pq
import pytest

from formtally import RA, InputError, Tables
from formtally.streaming import queries
from formtally.streaming.intake import DeduplicatedTable, FormIngestion
from formtally.streaming.live_tables import LatestRegistry
from formtally.streaming.runtime import (
    STATE_STORE_DEFAULTS,
    await_queries,
    read_form_streams,
    read_stream,
)
from tests.tables import (
    assert_same_rows,
    make_registry_row,
    read_tables,
    collect_sorted_rows,
    write_table,
)

STATIC_TABLES = ("companies", "company_file")
STREAMING_TABLES = ("form_ra", "form_oz", "form_rcp", "registry")
NUM_INPUT_BATCHES = 3
STREAMING_QUERIES = [
    queries.stream_form_ingest,
    queries.stream_dedup_submissions,
    queries.stream_report_cells,
    queries.stream_intake_windows,
    queries.stream_form_pairing,
    queries.stream_registry_latest,
]


@pytest.fixture
def deliver(awkward_tables, tmp_path):
    """Return a function that writes one batch of out-of-order rows to the source directory."""
    rows_by_table = read_tables(awkward_tables)
    source = tmp_path / "source"
    for table in STATIC_TABLES:
        write_table(source / f"{table}.parquet", table, rows_by_table[table])

    def write_batch(batch_id):
        for table in STREAMING_TABLES:
            path = source / f"{table}.parquet" / f"{batch_id}.parquet"
            write_table(path, table, rows_by_table[table][batch_id::NUM_INPUT_BATCHES])
        return str(source)

    return write_batch


def remove_checkpoint_commit(output_dir, batch):
    """Delete a batch's checkpoint commits to simulate a crash between its write and its commit."""
    commit_dirs = list(output_dir.glob("**/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        (commit_dir / str(batch)).unlink()
        (commit_dir / f".{batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_stream_raises_on_missing_column(spark, deliver, query):
    source = deliver(0)
    for table, column in {"form_ra": "field13", "registry": "hash"}.items():
        path = f"{source}/{table}.parquet/0.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(InputError, match="lacks the columns"):
        query(spark, source)


def test_duplicate_lookup_prunes_by_batch_event_times(
    spark, awkward_tables, tmp_path, capsys
):
    form_df = Tables(spark, awkward_tables).form(RA)
    dedup_table = DeduplicatedTable(spark, str(tmp_path), RA)
    dedup_table.add(form_df, 0)
    batch_df = form_df.filter(
        "nvl(left(string(submitted_at), 7) IN ('1969-12', '2026-01'), true)"
    )
    candidates_df = dedup_table.possible_copies(batch_df)
    candidates_df.explain("formatted")
    (months,) = re.findall(
        r"PartitionFilters: .* IN \((.*?)\)", capsys.readouterr().out
    )
    assert set(months.split(",")) == {"untimed", "1969-12-01", "2026-01-01"}
    assert collect_sorted_rows(candidates_df) == collect_sorted_rows(
        batch_df.distinct()
    )


def test_ingestion_preserves_all_rows_after_crash_between_table_writes(
    spark, awkward_tables, deliver, tmp_path
):
    *_, source = map(deliver, range(NUM_INPUT_BATCHES))
    tables = Tables(spark, awkward_tables)
    output_dir = tmp_path / "output"
    ingestion = FormIngestion(spark, str(output_dir))

    def run_ingestion():
        streams = read_form_streams(spark, source, RA, files_per_batch=1)
        await_queries(*ingestion.start(tables.companies, streams))

    run_ingestion()
    remove_checkpoint_commit(output_dir, batch=2)
    (output_dir / "quarantine" / "form_ra" / "batch=2").rename(
        tmp_path / "never published"
    )
    run_ingestion()

    stored_df = (
        ingestion.accepted[RA]
        .read()
        .unionByName(ingestion.quarantine[RA].read().drop("status"))
    )
    assert_same_rows(stored_df.toArrow(), tables.form(RA).toArrow())


def test_running_registry_stream_ignores_late_arriving_older_row(spark, tmp_path):
    input_dir = tmp_path / "registry.parquet"
    write_table(
        input_dir / "0.parquet",
        "registry",
        [make_registry_row(5, None, "12"), make_registry_row(6, "h", "n/a")],
    )
    latest_registry = LatestRegistry(spark, str(tmp_path / "output"))
    active_queries = latest_registry.start(
        read_stream(spark, str(tmp_path), "registry"), "100 milliseconds"
    )
    try:
        active_queries[0].processAllAvailable()
        write_table(
            tmp_path / "late",
            "registry",
            [make_registry_row(1, "old", "012"), make_registry_row(2, "h", " ")],
        )
        (tmp_path / "late").rename(input_dir / "1.parquet")
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert any(tmp_path.glob("output/entries/checkpoint/state/**/*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)
    assert collect_sorted_rows(latest_registry.read()) == [(12, 5, None, 2)]
    assert collect_sorted_rows(
        latest_registry.quarantine.read().select("row_no", "inn")
    ) == [(6, "n/a")]
