"""Tests that queries produce scalable physical plans for large inputs."""

import re

import pytest

from formtally import SparseReport, Tables
from formtally.analytics import queries as analytics
from formtally.audits import queries as audits
from formtally.models import queries as models
from formtally.operators import queries as operators
from formtally.operators import skew
from formtally.plans import queries as plans
from formtally.plans.backfill import pending_filings
from formtally.registry import queries as registry


def extract_form_scans(formatted_plans):
    """Return the form name, pushed filters and read schema of each executed form scan."""
    scans = []
    for plan in formatted_plans:
        tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
        for node in re.findall(r"Scan parquet +\((\d+)\)", tree):
            details = re.search(
                rf"\n\({node}\) Scan parquet.*?ReadSchema: [^\n]*", plan, re.DOTALL
            )
            pattern = r"(form_\w+)\.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)"
            scans += re.findall(pattern, details[0])
    return scans


@pytest.fixture
def plan_of(cluster_like, sample_tables, capsys):
    def explain(query, mode="simple"):
        query(cluster_like, sample_tables).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        plans.report_dense,
        plans.report_keyed,
        plans.report_sparse,
        plans.sort_grid_order,
        audits.fact_history,
        audits.zero_provenance,
        analytics.claims_concentration,
        analytics.metric_correlations,
        registry.inn_typo_candidates,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan_of, query):
    plan = plan_of(query)
    assert not re.search(r"CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_date_filter_is_pushed_down_to_every_form_scan(plan_of):
    plan = plan_of(plans.report_dense, "formatted")
    scans = re.findall(r"form_\w+\.parquet]\nPushedFilters: (.*)", plan)
    assert len(scans) >= 3
    for filters in scans:
        assert (
            "GreaterThanOrEqual(period,2024-03-01), LessThan(period,2024-06-01)"
            in filters
        )


@pytest.mark.parametrize(
    "query",
    [
        plans.report_dense,
        plans.report_keyed,
        plans.report_sparse,
        audits.cell_last_wins,
    ],
)
def test_report_scans_each_form_once(run_and_list_plans, sample_tables, query):
    scans = extract_form_scans(
        run_and_list_plans(lambda spark: query(spark, sample_tables))
    )
    assert sorted(form for form, _, _ in scans) == ["form_oz", "form_ra", "form_rcp"]


def test_reconciliation_pushes_year_filter_to_amount_scans(
    run_and_list_plans, sample_tables
):
    executed_plans = run_and_list_plans(
        lambda spark: audits.profile_reconciliation(spark, sample_tables)
    )
    scans = extract_form_scans(executed_plans)
    pushed_filters = [filters for _, filters, columns in scans if "field" in columns]
    assert len(scans) == 6 and len(pushed_filters) == 3
    assert all(
        "GreaterThanOrEqual(period,2022-01-01)" in filters for filters in pushed_filters
    )


def test_resumed_backfill_does_not_scan_completed_years(plan_of):
    def get_pending_filings(spark, source):
        tables = Tables(spark, source)
        report = SparseReport(tables.companies, tables.forms(), tables.company_file)
        return pending_filings(report, {2018, 2019, 2020, 2021}, through_year=2024)

    pushed_filters = [
        filters
        for _, filters, _ in extract_form_scans(
            [plan_of(get_pending_filings, "formatted")]
        )
    ]
    exclusion_filter = (
        "Or(LessThan(period,2018-01-01),GreaterThanOrEqual(period,2022-01-01))"
    )
    assert len(pushed_filters) == 3 and all(
        f"{exclusion_filter}, LessThan(period,2025-01-01)" in p for p in pushed_filters
    )


def test_anomaly_scoring_does_not_copy_parquet_source(
    run_and_list_plans, sample_tables
):
    executed_plans = run_and_list_plans(
        lambda spark: models.form_anomaly_scores(spark, sample_tables)
    )
    assert not any("InsertIntoHadoopFsRelation" in plan for plan in executed_plans)


def test_unused_columns_are_pruned(plan_of):
    plan = plan_of(analytics.cost_of_quality, "formatted")
    schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert sorted(re.findall(r"field\d+", schemas)) == [
        "field13",
        "field14",
        "field2",
        "field7",
    ]


def test_form_rows_are_partially_aggregated_before_first_shuffle(plan_of):
    above_scan = plan_of(operators.agg_ra).split("FileScan")[0]
    assert "partial_sum" in above_scan.split("Exchange")[-1]


def test_dense_ordering_does_not_shuffle_after_explode(plan_of):
    assert "Exchange" not in plan_of(plans.sort_grid_order).split("Generate")[0]


def test_dense_ordering_sorts_before_explode(plan_of):
    last_sort = re.search(r"Sort \[.*", plan_of(plans.sort_grid_order))[0]
    assert "amounts" in last_sort and "value" not in last_sort


@pytest.mark.parametrize(
    "query", [plans.report_dense, plans.report_keyed, plans.report_sparse]
)
def test_no_shuffle_or_sort_after_unpivot(plan_of, query):
    above_unpivot = plan_of(query).split("Generate")[0]
    assert not re.search(r"Exchange|Sort", above_unpivot)


def test_top_companies_applies_partial_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(analytics.top_companies))


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (analytics.metric_totals_rollup, "company_id"),
        (plans.densify_by_hash, "company_id"),
        (plans.densify_by_hash, "inn"),
        (audits.cell_last_wins, "company_id"),
    ],
)
def test_wide_aggregation_partitions_scale_with_input_size(
    plan_of, monkeypatch, query, key
):
    def count_partitions(bytes_per_task):
        monkeypatch.setattr(skew, "SOURCE_BYTES_PER_TASK", bytes_per_task)
        pattern = rf"hashpartitioning\({key}#\w+, (\d+)\)"
        return max(map(int, re.findall(pattern, plan_of(query))))

    assert (
        count_partitions(4_000)
        >= 2 * count_partitions(8_000)
        > 2 * count_partitions(1 << 30)
    )
