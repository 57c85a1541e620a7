"""Tests that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from itertools import groupby

import pytest

from formtally.analytics import queries
from tests.tables import select, collect_sorted_rows


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_reporting_companies_within_error_bounds(spark, folder):
    exact = select(
        folder,
        """
        SELECT ['quarter', 'year', NULL, 'all'][1 + grouping(year, quarter)], metric, year, quarter,
               count(DISTINCT company_id)
        FROM metric_entries
        WHERE catalog = 'A' AND amount <> 0 AND year IS NOT NULL AND quarter IS NOT NULL
          AND company_id IS NOT NULL
        GROUP BY metric, ROLLUP (year, quarter) ORDER BY ALL
        """,
    )
    estimated = collect_sorted_rows(queries.approx_reporting_companies(spark, folder))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for (*_, estimate), (*_, count) in zip(estimated, exact):
        assert abs(estimate - count) <= max(0.05 * count, 2)


def test_approx_metric_quantiles_within_error_bounds(spark, folder):
    exact = select(
        folder,
        """
        SELECT metric, year, list_sort(list(amount::DOUBLE)) FROM metric_entries
        WHERE catalog = 'A' AND amount IS NOT NULL AND year IS NOT NULL
        GROUP BY ALL ORDER BY 1, 2
        """,
    )
    estimated = collect_sorted_rows(queries.approx_metric_quantiles(spark, folder))
    assert [row[:3] for row in estimated] == [
        (*key, len(values)) for *key, values in exact
    ]
    for (_, _, count, *quantiles), (_, _, values) in zip(estimated, exact):
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= quantile <= values[max_rank - 1]


def test_approx_peer_percentiles_within_error_bounds(spark, folder):
    exact = select(
        folder,
        "SELECT year, metric, value::DOUBLE, company_id FROM year_totals WHERE value IS NOT NULL",
    )
    columns = ["year", "metric", "value", "company_id", "peer_count", "percentile"]
    result = queries.approx_peer_percentiles(spark, folder).select(columns).toArrow()
    estimated = sorted(zip(*result.to_pydict().values()))
    assert [row[:4] for row in estimated] == sorted(exact)
    for _, peers in groupby(estimated, key=lambda row: row[:2]):
        _, _, values, _, counts, percentiles = zip(*peers)
        assert set(counts) == {len(values)}
        assert list(percentiles) == sorted(percentiles)
        assert len(set(zip(values, percentiles))) == len(set(values))
        for value, percentile in zip(values, percentiles):
            assert max(bisect_left(values, value) / len(values) - 0.01, 0) <= percentile
            assert percentile <= min(
                bisect_right(values, value) / len(values) + 0.01, 1
            )


def test_approx_heavy_filers_match_exact_result(spark, folder):
    exact = select(
        folder,
        """
        SELECT form, company_id, count(*) AS sent, (sum(sent) OVER (PARTITION BY form))::BIGINT AS n
        FROM form_rows WHERE company_id IS NOT NULL
        GROUP BY 1, 2 QUALIFY 500 * sent > n ORDER BY ALL
        """,
    )
    assert collect_sorted_rows(queries.approx_heavy_filers(spark, folder)) == exact
