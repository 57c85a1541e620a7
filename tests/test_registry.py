"""Tests for registry job outputs and strict-mode validation."""

import pytest

from formtally import RefusedRowsError, Tables
from formtally.registry import queries
from formtally.registry.upsert import RegistryTable
from tests.golden import REGISTRY
from tests.tables import (
    assert_matches_sql,
    make_registry_row,
    read_tables,
    collect_sorted_rows,
    write_tables,
)

HEADER = ",Ссылка,Родитель,Наименование,КодПоОКПО,ИНН"

# Synthetic CSV lines: valid, unclosed quote, duplicate INN, and a holding company (blank INN).
GOOD = '0,"h""1",,,,012'
UNCLOSED = '1,"h2,,,,13'
REPEATED = "2,h3,,,,12\r"
HOLDING = "3,h4,,,,"


def write_registry_lines(directory, *lines):
    rows = [(line_no, "a.csv", line) for line_no, line in enumerate([HEADER, *lines])]
    return write_tables(directory, registry_lines=rows)


@pytest.mark.parametrize(
    ("query", "accepted", "refused"),
    [
        (
            queries.registry_csv_by_name,
            [('h"1', 12), ("h3", 12)],
            [("bad_line", UNCLOSED), ("blank_inn", HOLDING)],
        ),
        (
            queries.registry_csv_by_position,
            [('h"1', 12)],
            [("bad_inn", HOLDING), ("bad_line", UNCLOSED), ("repeated_inn", REPEATED)],
        ),
    ],
)
def test_rejected_lines_are_quarantined_with_raw_text(
    spark, tmp_path, query, accepted, refused
):
    source = write_registry_lines(tmp_path, GOOD, UNCLOSED, REPEATED, HOLDING)
    output = tmp_path / "out"
    with pytest.raises(RefusedRowsError):
        query(spark, source, str(output), strict=True)
    assert not output.exists()

    query(spark, source, str(output))
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output}/entries").select("hash", "inn")
        )
        == accepted
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert collect_sorted_rows(quarantine_df.select("status", "line_text")) == refused


def test_blank_inn_fails_only_strict_load_by_position(spark, tmp_path):
    source = write_registry_lines(tmp_path, GOOD, HOLDING)
    assert queries.registry_csv_by_name(spark, source, strict=True).count() == 2
    with pytest.raises(RefusedRowsError, match="bad_inn"):
        queries.registry_csv_by_position(spark, source, strict=True)


def test_strict_key_check_accepts_only_valid_registry(spark, tmp_path):
    valid_source = write_tables(tmp_path / "clean", registry=REGISTRY)
    assert queries.registry_check_keys(spark, valid_source, strict=True).isEmpty()
    invalid_source = write_tables(
        tmp_path / "dirty",
        registry=[*REGISTRY, make_registry_row(9, None, " 0274000002")],
    )
    assert collect_sorted_rows(queries.registry_check_keys(spark, invalid_source)) == [
        (9, "missing_hash", 274000002, None),
        (9, "repeated_inn", 274000002, 1),
    ]
    with pytest.raises(RefusedRowsError):
        queries.registry_check_keys(spark, invalid_source, strict=True)


def test_registry_merge_is_idempotent(spark, tmp_path):
    registry = [
        make_registry_row(1, "same", "1"),
        make_registry_row(2, "first", "2"),
        make_registry_row(3, "last", "02"),
        make_registry_row(4, "", "2"),
        make_registry_row(5, "new", "4"),
    ]
    existing_rows = [(1, "same"), (2, "old"), (3, "gone")]
    tables = Tables(
        spark, write_tables(tmp_path, registry=registry, company_file=existing_rows)
    )
    for expected_actions in [
        {"inserted", "updated", "deleted", "unchanged"},
        {"unchanged"},
    ]:
        table = RegistryTable(spark, str(tmp_path / "table"), tables.company_file)
        assert {
            row.action for row in table.merge(tables.registry).collect()
        } == expected_actions
        assert collect_sorted_rows(table.entries()) == [
            (1, "same"),
            (2, "last"),
            (4, "new"),
        ]
        assert collect_sorted_rows(table.change_log()) == [
            (2, "old", "last", "updated", 1),
            (3, "gone", None, "deleted", 1),
            (4, None, "new", "inserted", 1),
        ]


def test_csv_file_validation_matches_line_table_validation(
    cluster_like, medium_tables, tmp_path
):
    (lines,) = read_tables(medium_tables, "registry_lines").values()
    lines.sort(key=lambda line: (line["file_name"], line["line_no"]))
    file_lines = [(line["file_name"], line["line_text"]) for line in lines]
    file_lines += [
        ("я + 100%.csv", text)
        for text in [HEADER, *[GOOD, UNCLOSED, "", REPEATED] * 2000]
    ]
    (tmp_path / "inbox").mkdir()
    for file_name, text in file_lines:
        with (tmp_path / "inbox" / file_name).open("ab") as file:
            file.write(f"{text}\n".encode())
    source = write_tables(
        tmp_path, registry_lines=[(n, *line) for n, line in enumerate(file_lines, 1)]
    )
    validation_df = queries.registry_csv_by_name(
        cluster_like, "unread", files=str(tmp_path / "inbox")
    )
    assert_matches_sql(validation_df.toArrow(), queries.registry_csv_by_name, source)


def test_multiline_option_allows_newlines_in_csv_values(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_bytes(
        f'\ufeff{HEADER}\n0,h1,,"two\nlines",,12\n{HOLDING}\n4,short'.encode()
    )
    validation_df = queries.registry_csv_by_name(
        spark, "unread", files=str(path), multiline=True
    )
    assert collect_sorted_rows(validation_df) == [
        (2, "a.csv", "ok", "h1", 12),
        (3, "a.csv", "blank_inn", "h4", None),
        (4, "a.csv", "bad_line", None, None),
    ]
