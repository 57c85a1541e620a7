"""Large reports move their amounts as seldom as they can, in tasks that fit in memory."""

import re

import pytest

from formtally.operators import skew
from formtally.plans import queries as plans
from tests.tables import (
    assert_matches_sql,
    make_registry_row,
    make_form_row,
    write_tables,
)

COMPANY_IDS = range(1, 31)
PERIODS = ["2024-03-01", "2024-06-01", "2024-09-01", "2024-12-01"]
NUM_FILINGS = len(COMPANY_IDS) * len(PERIODS)


def write_source(folder, companies=(), registry=(), form_ra=()):
    """Made-up companies with an INN and a hash each, who file every quarter, and further rows."""
    regular = [
        make_form_row(n, period, field13=n) for n in COMPANY_IDS for period in PERIODS
    ]
    return write_tables(
        folder,
        companies=[*((n, f"Works {n}", str(n)) for n in COMPANY_IDS), *companies],
        registry=[
            *(make_registry_row(n, f"h{n}", str(n)) for n in COMPANY_IDS),
            *registry,
        ],
        company_file=[(n, f"h{n}") for n in COMPANY_IDS],
        form_ra=[*regular, *form_ra],
    )


@pytest.fixture
def shuffled_rows(capsys):
    """Checks a query's result, and counts the rows of all its shuffles that carried a column."""

    def count(query, session, source, column):
        rows = query(session, source)
        assert_matches_sql(rows.toArrow(), query, source)
        rows.explain("formatted")
        plan = capsys.readouterr().out
        shuffles = re.findall(
            r"rowCount=([\d.E+]+)\)\n[ :]*\+- Exchange \((\d+)\)", plan
        )
        carrying = re.findall(rf"\((\d+)\) Exchange\nInput .*\b{column}#", plan)
        return sum(float(size) for size, node in shuffles if node in carrying)

    return count


def test_the_ordered_history_shuffles_each_filing_once(
    cluster_like, tmp_path, shuffled_rows
):
    moved = shuffled_rows(
        plans.sort_by_company, cluster_like, write_source(tmp_path), "amounts"
    )
    assert moved == NUM_FILINGS + len(COMPANY_IDS)


def test_the_sparse_export_gets_more_parts_as_the_forms_grow(
    cluster_like, tmp_path, monkeypatch
):
    source = write_source(tmp_path / "source")
    output = tmp_path / "report"
    monkeypatch.setattr(skew, "SOURCE_BYTES_PER_TASK", 1_000)
    plans.export_csv_quoted(cluster_like, source, str(output))
    assert len(list(output.glob("part-*"))) > 2 * skew.get_shuffle_partitions(
        cluster_like.range(0)
    )
