"""Tests for audit side outputs: quarantined rows and change sets."""

import re
from datetime import date
from decimal import Decimal
from itertools import combinations_with_replacement, product

import pytest

from formtally import FORMS, DateRange, Tables
from formtally.audits.published import ChangeSet, find_changed_cells
from formtally.audits.queries import export_changes, export_completeness, orphan_forms
from tests.tables import assert_same_rows, run_sql, collect_sorted_rows, write_tables

HALF_YEAR = DateRange(date(2024, 1, 1), date(2024, 6, 30))


def test_orphans_are_quarantined_unchanged(cluster_like, awkward_tables, tmp_path):
    orphan_forms(cluster_like, awkward_tables, str(tmp_path))
    for form in FORMS:
        statement = f"FROM {form.name} ANTI JOIN companies ON id = company_id"
        orphans = run_sql(awkward_tables, statement)
        assert orphans.num_rows or form.annual
        assert_same_rows(
            cluster_like.read.parquet(f"{tmp_path}/{form.name}").toArrow(), orphans
        )


def test_applying_change_set_reproduces_new_export(
    cluster_like, awkward_tables, tmp_path
):
    tables = Tables(cluster_like, awkward_tables)
    path = str(tmp_path / "changes")
    old, new = (
        tables.typed(f"published_{side}").drop("record_no") for side in ("old", "new")
    )
    assert ChangeSet.publish(new, new, path).cells.isEmpty()
    export_changes(cluster_like, awkward_tables, output=path)
    assert_same_rows(
        ChangeSet(cluster_like, path).apply_to(old).toArrow(), new.toArrow()
    )


def test_detects_changed_cells_even_when_totals_match(spark, tmp_path):
    cell_values = [
        *(values for size in range(3) for values in product([None, 0, 1], repeat=size)),
        *(
            values
            for size in (3, 4)
            for values in combinations_with_replacement(range(3), size)
        ),
    ]
    pairs = list(product(cell_values, repeat=2))
    exports = {
        name: [
            (
                0,
                "h",
                None,
                inn,
                2024,
                "Q1",
                "m",
                None if value is None else Decimal(value),
            )
            for inn, pair in enumerate(pairs)
            for value in pair[side]
        ]
        for side, name in enumerate(["published_old", "published_new"])
    }
    tables = Tables(spark, write_tables(tmp_path, **exports))
    old, new = (tables.typed(name).drop("record_no") for name in exports)
    changes = ChangeSet.publish(old, new, str(tmp_path / "changes"))
    changed_inns = [
        n for n, (a, b) in enumerate(pairs) if sorted(a, key=str) != sorted(b, key=str)
    ]
    assert sorted(cell.inn for cell in changes.cells.collect()) == changed_inns
    assert_same_rows(changes.apply_to(old).toArrow(), new.toArrow())


def test_semi_join_filters_records_before_shuffle_by_value(
    spark, sample_tables, capsys
):
    tables = Tables(spark, sample_tables)
    find_changed_cells(
        tables.typed("published_old"), tables.typed("published_new")
    ).explain()
    _, child_plan = re.split(
        r"Exchange hashpartitioning\(.*value#.*", capsys.readouterr().out
    )
    assert "LeftSemi" in child_plan.split("FileScan")[0]
