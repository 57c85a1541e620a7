"""Tests for the sparse, dense and keyed reports on the golden dataset and cases where they differ."""

from datetime import date
from decimal import Decimal

import pytest

from formtally import DenseReport, KeyedReport, RefusedRowsError, SparseReport, Tables
from formtally.operators.queries import join_registry
from formtally.plans.queries import (
    report_dense,
    report_keyed,
    report_sparse,
    sort_by_company,
    sort_grid_order,
)
from formtally.registry.queries import active_companies
from tests.golden import BETA_NAME, COMPANIES, FORM_RA, REGISTRY, write_golden_dataset
from tests.tables import make_registry_row, make_form_row, write_tables

FULL_YEAR = (date(2024, 1, 1), date(2025, 1, 1))

EXPECTED_COMMON_METRICS = {
    ("h1", "Q1", "Claims_count"): 5,
    ("h1", "Q1", "track_Factory_Defects"): 3,
    ("h1", "Q2", "Claims_count"): 7,
    ("h1", "Q2", "track_Usage_Defects"): 4,
    ("h2", "Q1", "Cost_Calculator"): 100.5,
}
EXPECTED_CATALOG_A_METRICS = {
    **EXPECTED_COMMON_METRICS,
    ("h1", "Q1", "Track_Defects"): 15,
    ("h1", "Q4", "Products_Requiring_Restoration"): 11,
    ("h1", "Q4", "One_Time_Restored_Count"): 22,
    ("h2", "Q1", "Post_Sale_Repair_Costs"): 20,
}
EXPECTED_CATALOG_B_METRICS = {
    **EXPECTED_COMMON_METRICS,
    ("h1", "Q1", "Track_Defects"): 3,
    ("h1", "Q2", "Track_Defects"): 4,
    ("h1", "Q4", "Products_Requiring_Restoration"): 22,
    ("h1", "Q4", "One_Time_Restored_Count"): 33,
    ("h1", "Q4", "Contract_Quality_Failure_Tracker"): 33,
}


@pytest.fixture
def reports(spark, tmp_path):
    """Return a factory for the three reports on the golden dataset, with optional table overrides."""

    def build_reports(date_args=FULL_YEAR, **overrides):
        tables = Tables(spark, write_golden_dataset(tmp_path, **overrides))
        inputs = (tables.companies, tables.forms(), tables.registry)
        sparse = SparseReport.from_registry_file(*inputs)
        return (
            sparse,
            DenseReport(*inputs, *date_args),
            KeyedReport(*inputs, *date_args),
        )

    return build_reports


def collect(reports):
    return [report.rows().collect() for report in reports]


def get_nonzero_metrics(rows):
    return {(row.hash, row.quarter, row.metric): row.value for row in rows if row.value}


def members(rows):
    return {(row.hash, row.name, row.inn) for row in rows}


def broken_rules(report):
    return {
        (kind, row.rule)
        for kind, df in report.refusals().items()
        for row in df.collect()
    }


def test_full_year_reports_match_expected_metrics(reports):
    all_reports = reports()
    sparse, dense, keyed = collect(all_reports)
    assert [len(sparse), len(dense), len(keyed)] == [
        2 * 23 + 2 + 6,
        2 * 5 * 31,
        2 * 5 * 33,
    ]
    assert (
        get_nonzero_metrics(sparse)
        == get_nonzero_metrics(dense)
        == EXPECTED_CATALOG_A_METRICS
    )
    assert get_nonzero_metrics(keyed) == EXPECTED_CATALOG_B_METRICS
    assert sum(row.value is None for row in sparse) == 45
    assert all(row.value is not None for row in dense + keyed)
    assert members(sparse + dense + keyed) == {
        ("h1", "Alpha", 7700000001),
        ("h2", BETA_NAME, 274000002),
    }
    for report in all_reports:
        report.check()


def test_end_quarter_is_included_without_data(reports):
    dense, keyed = collect(reports((date(2024, 3, 1), date(2024, 6, 1)))[1:])
    assert [len(dense), len(keyed)] == [2 * 2 * 31, 2 * 2 * 33]
    assert {quarter for _, quarter, _ in get_nonzero_metrics(dense + keyed)} == {"Q1"}
    assert [
        sum(get_nonzero_metrics(dense).values()),
        sum(get_nonzero_metrics(keyed).values()),
    ] == [143.5, 111.5]


def test_dense_and_keyed_reports_use_different_default_date_bounds(reports):
    form_rows = [*FORM_RA, make_form_row(3, "2018-03-01", field13=1)]
    dense, keyed = collect(
        reports((None, None, date(2024, 4, 2)), form_ra=form_rows)[1:]
    )
    assert [len(dense), len(keyed)] == [2 * 22 * 31, 3 * 10 * 33]
    assert ("h1", "Q2", "Claims_count") not in get_nonzero_metrics(dense)
    assert get_nonzero_metrics(keyed)["h1", "Q2", "Claims_count"] == 7


@pytest.mark.parametrize(
    "days", [FULL_YEAR[::-1], (date(2024, 1, 1), None, date(2022, 6, 1))]
)
def test_start_date_after_end_date_returns_no_rows(reports, days):
    for report in reports(days)[1:]:
        assert report.rows().collect() == report.rows(ordered=True).collect() == []


def test_off_quarter_row_is_rejected_only_by_keyed_report(reports):
    all_reports = reports(form_ra=[*FORM_RA, make_form_row(3, "2024-02-10", field13=9)])
    sparse, dense, keyed = collect(all_reports)
    assert [len(sparse), len(dense), len(keyed)] == [54 + 23, 310 + 155, 330]
    assert get_nonzero_metrics(sparse)["h3", None, "Claims_count"] == 9
    assert get_nonzero_metrics(dense) == EXPECTED_CATALOG_A_METRICS
    assert list(map(broken_rules, all_reports)) == [
        set(),
        set(),
        {("facts", "off_quarter")},
    ]


def test_only_keyed_report_deduplicates_dates_in_same_month(reports):
    sparse, dense, keyed = collect(
        reports(form_ra=[*FORM_RA, make_form_row(1, "2024-03-31", field13=8)])
    )
    assert [len(sparse), len(dense), len(keyed)] == [54 + 23, 310 + 23, 330]
    assert get_nonzero_metrics(keyed)["h1", "Q1", "Claims_count"] == 8
    assert ("h1", "Q1", "track_Factory_Defects") not in get_nonzero_metrics(keyed)


def test_inn_with_two_hashes_resolves_differently_per_report(reports):
    all_reports = reports(
        registry=[*REGISTRY, make_registry_row(3, "h1b", "7700000001")]
    )
    hashes = [{row.hash for row in rows} for rows in collect(all_reports)]
    assert hashes == [{"h1", "h2"}, {"h1", "h1b", "h2"}, {"h1b", "h2"}]
    assert broken_rules(all_reports[0]) == {("registry", "repeated_inn")}


def test_skewed_inn_is_spread_across_partitions(cluster_like, tmp_path):
    registry = [make_registry_row(i, f"h{i}", "7700000001") for i in range(4000)]
    tables = Tables(cluster_like, write_golden_dataset(tmp_path, registry=registry))
    report_df = DenseReport(
        tables.companies, tables.forms(), tables.registry, *FULL_YEAR
    ).rows()
    assert tuple(report_df.selectExpr("count(*)", "sum(value)").first()) == (
        4000 * 155,
        4000 * 67,
    )
    assert (
        report_df.filter("value != 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_company_hash_fanout_is_distributed_and_not_materialized(
    spark, cluster_like, run_and_list_plans, tmp_path
):
    source = write_tables(
        tmp_path,
        companies=[(i, "Branch", "0") for i in range(2000)],
        registry=[make_registry_row(i, f"h{i}", "0") for i in range(2000)],
        form_oz=[make_form_row(i, "2024-03-01", field7=1) for i in range(2000)],
    )
    member_counts_df = (
        active_companies(cluster_like, source).groupBy("company_count").count()
    )
    assert member_counts_df.collect() == [(2000, 2000)]
    for query in (active_companies, report_dense):
        (plan,) = run_and_list_plans(lambda session: query(session, source))
        assert "InsertIntoHadoopFsRelation" not in plan
    for session, query in ((spark, report_dense), (cluster_like, join_registry)):
        partition_ids_df = (
            query(session, source)
            .filter("value = 1")
            .selectExpr("spark_partition_id() AS task")
        )
        partition_sizes = [
            count for _, count in partition_ids_df.groupBy("task").count().collect()
        ]
        assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 1_600_000


def test_only_keyed_report_deduplicates_inns_sharing_hash(reports):
    sparse, dense, keyed = collect(
        reports(registry=[*REGISTRY, make_registry_row(3, "h1", "7700000004")])
    )
    assert [len(sparse), len(dense), len(keyed)] == [54 + 23, 310 + 155, 330]
    assert get_nonzero_metrics(keyed) == EXPECTED_CATALOG_B_METRICS


@pytest.mark.parametrize(
    ("name", "added_dense_rows"), [("Alpha-2", 155), ("Alpha", 23)]
)
def test_only_keyed_report_deduplicates_companies_sharing_inn(
    reports, name, added_dense_rows
):
    sparse, dense, keyed = collect(
        reports(
            companies=[*COMPANIES, (5, name, "7700000001")],
            form_ra=[*FORM_RA, make_form_row(5, "2024-03-01", field13=6)],
        )
    )
    assert [len(sparse), len(dense), len(keyed)] == [
        54 + 23,
        310 + added_dense_rows,
        330,
    ]
    assert ("h1", "Alpha", 7700000001) in members(keyed)
    assert get_nonzero_metrics(keyed)["h1", "Q1", "Claims_count"] == 6


def test_only_keyed_report_rejects_null_company_name(reports):
    all_reports = reports(companies=[(1, None, "7700000001"), *COMPANIES[1:]])
    sparse, dense, keyed = collect(all_reports)
    assert (
        get_nonzero_metrics(sparse)
        == get_nonzero_metrics(dense)
        == EXPECTED_CATALOG_A_METRICS
    )
    assert len(dense) == 310
    assert {row.hash for row in keyed} == {"h2"}
    assert broken_rules(all_reports[2]) == {("companies", "null_name")}


@pytest.mark.parametrize(
    ("holding", "expected"), [("9", {"7", "8"}), (None, {"007", " +08"})]
)
def test_hashes_are_normalized_only_if_all_are_integers(reports, holding, expected):
    registry = [
        make_registry_row(0, "007", "7700000001"),
        make_registry_row(1, " +08", "274000002"),
        make_registry_row(2, holding, ""),
    ]
    hashes = [
        {row.hash for row in rows} for rows in collect(reports(registry=registry))
    ]
    assert hashes == [{"007", " +08"}, expected, expected]


def test_sums_stay_exact_beyond_64_bits(reports):
    max_amount = "9999999999999999.99"
    for rows in collect(
        reports(form_ra=[make_form_row(1, "2024-03-01", field13=max_amount)] * 1000)
    ):
        assert get_nonzero_metrics(rows)["h1", "Q1", "Claims_count"] == 1000 * Decimal(
            max_amount
        )


@pytest.mark.parametrize("query", [report_dense, report_keyed])
def test_strict_mode_raises_on_invalid_inn_of_unregistered_filer(
    spark, tmp_path, query
):
    source = write_golden_dataset(
        tmp_path, companies=[*COMPANIES[:3], (4, "Delta", "n/a")]
    )
    assert not query(spark, source).isEmpty()
    with pytest.raises(RefusedRowsError, match="n/a"):
        query(spark, source, strict=True)


def test_sparse_report_is_sorted_and_registered_as_view(cluster_like, awkward_tables):
    rows = report_sparse(cluster_like, awkward_tables, view="history").collect()
    positions = [row.position for row in rows]
    assert positions == sorted(positions)
    view_df = cluster_like.sql("SELECT * FROM history")
    assert ",".join(view_df.columns) == (
        "ОрганизацияСсылка,ОрганизацияНазвание,ОрганизацияИНН,Год,Период,Показатель,Значение"
    )
    assert [row[:6] for row in view_df.collect()] == [row[:6] for row in rows]
    sorted_rows = sort_by_company(cluster_like, awkward_tables).collect()
    assert [row[:6] for row in sorted_rows] == [row[:6] for row in rows]
