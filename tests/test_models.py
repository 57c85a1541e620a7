"""Tests for model accuracy on held-out data and for data leakage."""

import random
import time
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from formtally import RA
from formtally.models import queries
from formtally.models.gaussian import Gaussian, pair_moments
from tests.tables import (
    make_registry_row,
    make_form_row,
    read_tables,
    select,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(params=["medium_tables", "large_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_pairwise_auc(positives, negatives):
    """Return the fraction of positive-negative score pairs ranked correctly; ties count as half."""
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / (2 * len(negatives))


def test_forecast_outperforms_previous_quarter_baseline(spark, folder):
    pdf = to_pandas(queries.claims_forecast(spark, folder))
    log_pdf = np.log1p(pdf.query("previous_claims >= 0 and actual_claims >= 0"))
    assert len(log_pdf) >= 200
    error = ((log_pdf.forecast - log_pdf.actual_claims) ** 2).mean()
    assert (
        error <= 0.75 * ((log_pdf.previous_claims - log_pdf.actual_claims) ** 2).mean()
    )


def test_suspended_companies_have_higher_risk_scores(spark, folder):
    pdf = to_pandas(queries.suspension_risk(spark, folder).dropna())
    assert (
        compute_pairwise_auc(pdf.risk[pdf.suspended], pdf.risk[~pdf.suspended]) >= 0.77
    )
    assert pdf.risk.mean() == pytest.approx(pdf.suspended.mean(), abs=0.05)


def test_cost_estimates_outperform_median_baseline(spark, folder):
    pdf = to_pandas(queries.missing_cost_estimates(spark, folder)).query(
        "reported_cost > 0"
    )
    [(median_cost,)] = select(
        folder,
        """SELECT median(value::DOUBLE) FROM quarter_totals
           WHERE metric = 'Cost_Calculator' AND value > 0 AND year <> 2025""",
    )
    error = np.abs(np.log(pdf.estimate / pdf.reported_cost)).median()
    assert error <= 0.35 * np.abs(np.log(median_cost / pdf.reported_cost)).median()


def test_segments_explain_most_variance_in_defect_causes(spark, folder):
    profiles = select(
        folder,
        """
        SELECT company_id, sum(total)::DOUBLE, list(total::DOUBLE ORDER BY field)
        FROM (
            SELECT company_id, field, greatest(sum(amount), 0) AS total
            FROM field_entries JOIN company USING (company_id)
            WHERE form = 'form_ra' AND field IN (18, 19, 20, 21, 22, 23, 24, 341) GROUP BY ALL
        )
        GROUP BY ALL HAVING sum(total) >= 20 ORDER BY 1
        """,
    )
    rows = collect_sorted_rows(queries.defect_profile_segments(spark, folder))
    assert [row[:2] for row in rows] == [profile[:2] for profile in profiles]
    shares = np.array([np.divide(totals, defects) for _, defects, totals in profiles])
    segments, distances = np.array([row[2:] for row in rows]).T
    assert set(segments) == set(range(5))
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in segments]
    )
    np.testing.assert_allclose(
        distances, np.linalg.norm(shares - centroids, axis=1), atol=1e-12
    )
    assert (distances**2).sum() <= 0.5 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_name_matching_finds_correct_inn_even_when_masked(spark, folder, tmp_path):
    tables = read_tables(folder, "companies", "registry")
    true_inns = dict(select(folder, "SELECT company_id, number FROM company"))
    entry_inns = dict(
        select(folder, "SELECT row_no, inn FROM entry WHERE inn IS NOT NULL")
    )
    masked_ids = {company["id"] for company in tables["companies"][::2]}
    for company in tables["companies"][::2]:
        company["inn"] = None

    matches = queries.registry_name_matching(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    registry_inns = set(entry_inns.values())
    matchable_ids = {key for key in masked_ids if true_inns[key] in registry_inns}
    for subset in (
        [row for row in matches if row.checkable],
        [row for row in matches if row.company_id in matchable_ids],
    ):
        assert (
            np.mean(
                [entry_inns.get(r.row_no) == true_inns[r.company_id] for r in subset]
            )
            >= 0.9
        )


def test_name_matching_handles_spelling_variants(spark, tmp_path):
    # All names are fictional.
    other_entries = [
        make_registry_row(n, "h", str(n), name=f'АО "Завод {n}"')
        for n in range(100, 140)
    ]
    registry = [
        make_registry_row(1, "h", "1", name="Акционерное общество «Завод Лёгкийсплав»"),
        make_registry_row(2, "h", "2", name="ТОЧПРИБОР ООО"),
        make_registry_row(3, "h", "3", name="Точприбор, АО"),
        make_registry_row(4, "h", None, name="Безномера"),
    ]
    companies = [
        (1, 'АО "Завод Легкии\u0306сплав", филиал № 3', "1"),
        (2, "завод легкийспав", None),
        (3, 'ООО "Точприбор"', "3"),
        (4, 'ООО "Точприбор"', "n/a"),
        (5, 'АО "Тчоприбор"', "5"),
        (6, 'АО "Завод Безномера"', "6"),
        (7, "🏭", "2"),
        (8, " \t", "1"),
    ]
    source = write_tables(
        tmp_path, companies=companies, registry=registry + other_entries
    )
    matches = collect_sorted_rows(queries.registry_name_matching(spark, source))
    assert [row[:3] for row in matches] == [
        (1, True, 1),
        (2, False, 1),
        (3, True, 2),
        (4, False, 2),
        (5, False, 3),
        (6, False, None),
        (7, True, None),
    ]
    assert [row[3] for row in matches[2:4] + matches[5:]] == [1, 1, None, None]


def test_name_matching_tolerates_typo_at_any_word_length(spark, tmp_path):
    # Names are random letters, with one character substituted in each company name.
    rng = random.Random(1)
    lengths = (4, 101, 1000, 30_000)
    names = {size: "".join(rng.choices("абвгдежзик", k=size)) for size in lengths}
    registry = [
        make_registry_row(size, "h", str(size), name=name)
        for size, name in names.items()
    ]
    companies = [(size, f"{name[:2]}я{name[3:]}", None) for size, name in names.items()]
    source = write_tables(tmp_path, companies=companies, registry=registry)
    matches = collect_sorted_rows(queries.registry_name_matching(spark, source))
    assert matches == [
        (size, False, size, pytest.approx(1 - 1 / size)) for size in lengths
    ]


def test_name_matching_scales_linearly_with_word_count(spark, tmp_path):
    def measure_runtime(num_words):
        name = " ".join(f"w{index}" for index in range(num_words))
        tables = {
            "companies": [(1, name, "1")],
            "registry": [make_registry_row(1, "h", "1", name=name)],
        }
        source = write_tables(tmp_path / str(num_words), **tables)
        start_time = time.perf_counter()
        assert queries.registry_name_matching(spark, source).first().row_no == 1
        return time.perf_counter() - start_time

    assert 8 * measure_runtime(4000) > measure_runtime(32_000)


def test_suggests_repairs_for_corrupted_inns(spark, medium_tables, tmp_path):
    tables = read_tables(medium_tables, "companies", "registry")
    true_inns = dict(
        select(
            medium_tables,
            "SELECT company_id, inn FROM company JOIN last_entry ON inn = number",
        )
    )
    # Injected errors: a missing INN, an extra suffix, and a wrong last digit.
    corruptions = [lambda _: None, lambda inn: f"{inn}/01", lambda inn: str(inn ^ 1)]
    corruption_by_id = {}
    for index, company in enumerate(tables["companies"][::2]):
        if company["id"] in true_inns:
            corruption_by_id[company["id"]] = index % 3
            company["inn"] = corruptions[index % 3](true_inns[company["id"]])

    rows = queries.inn_repair_suggestions(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    suggestions = {row.company_id: row for row in rows}
    assert len(suggestions) == len(rows)
    assert not suggestions.keys() & (true_inns.keys() - corruption_by_id.keys())
    correct_rows = [
        row for row in rows if row.suggested_inn == true_inns.get(row.company_id)
    ]
    assert len(correct_rows) >= 0.9 * len(corruption_by_id)
    for row in correct_rows:
        assert (
            row.digit_evidence
            == [None, "leading_digits", "one_digit"][corruption_by_id[row.company_id]]
        )


def test_inn_repair_breaks_ties_by_name(spark, tmp_path, awkward_tables, empty_tables):
    # All names are fictional.
    registry = [
        make_registry_row(1, "a", "501", name="Точприбор"),
        make_registry_row(2, "b", "502", name="Лёгкийсплав"),
    ]
    companies = [(1, "ЛЕГКИЙСПЛАВ", "503"), (2, None, "н/д"), (3, "Лёгкийсплав", "501")]
    source = write_tables(
        tmp_path,
        companies=companies,
        registry=[*registry, make_registry_row(3, "c", "0")],
    )
    assert collect_sorted_rows(queries.inn_repair_suggestions(spark, source)) == [
        (1, 502, "one_digit", 1.0)
    ]
    assert queries.inn_repair_suggestions(spark, empty_tables).isEmpty()
    registry_inns = {
        inn for (inn,) in select(awkward_tables, "SELECT inn FROM last_entry")
    }
    suggestions = queries.inn_repair_suggestions(spark, awkward_tables).collect()
    assert suggestions and {row.suggested_inn for row in suggestions} <= registry_inns


def test_detects_injected_anomalies_and_identifies_their_fields(
    spark, medium_tables, tmp_path
):
    rng = random.Random(5)
    rows = read_tables(medium_tables, "form_ra")["form_ra"]
    injected = {}
    for index, row in enumerate(rows):
        row["company_id"] = index
        nonzero_fields = [field for field in RA.fields if row[field]]
        if len(nonzero_fields) > 5 and rng.random() < 0.02:
            # Inject a data entry error: one field in the wrong unit.
            field = rng.choice(nonzero_fields)
            injected[index] = (field, float(row[field]))
            row[field] *= 1000

    scored = to_pandas(
        queries.form_anomaly_scores(spark, write_tables(tmp_path, form_ra=rows))
    )
    scored = scored.set_index("company_id")
    outliers = scored.loc[list(injected)]
    inliers = scored.drop(list(injected))
    fields, true_values = zip(*injected.values())
    assert len(scored) == len(rows)
    assert compute_pairwise_auc(outliers.score, inliers.score) >= 0.97
    assert (outliers.suspect_field == list(fields)).mean() >= 0.9
    assert 0.5 < (outliers.expected_value / list(true_values)).median() < 2


def test_rows_with_missing_values_use_marginal_distribution():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 3
    rows[:, 1:][rng.random((500, 5)) < 0.3] = np.nan
    model = Gaussian(pair_moments(rows[:200]) + pair_moments(rows[200:]))
    covariance = np.linalg.inv(model.precision)
    for row, _, suspect_index, expected in zip(rows, *model.assess(rows)):
        observed = np.flatnonzero(~np.isnan(row))
        precision = np.linalg.inv(covariance[np.ix_(observed, observed)])
        residuals = precision @ (row - model.mean)[observed] / np.diag(precision)
        outlier_index = (residuals**2 * np.diag(precision)).argmax()
        assert suspect_index == observed[outlier_index]
        assert expected == pytest.approx(row[suspect_index] - residuals[outlier_index])


def test_repair_cost_model_recovers_coefficients_and_skips_degenerate_years(
    spark, tmp_path
):
    def make_year_rows(year, unit_cost, repair_cost, count=12):
        period, ids = f"{year}-03-01", range(1, count + 1)
        ra = [
            make_form_row(n, period, field14=n, field3=3 * unit_cost(n), field8=3)
            for n in ids
        ]
        return ra, [make_form_row(n, period, field7=repair_cost(n)) for n in ids]

    yearly_rows = [
        make_year_rows(2020, lambda n: 1 + n % 3, lambda n: 5 * n**2 * (1 + n % 3)),
        make_year_rows(2021, lambda n: n**2, lambda n: 1 + n % 3),
        make_year_rows(2022, lambda n: 7, lambda n: n),
        make_year_rows(2023, lambda n: 1 + n % 3, lambda n: 7),
        make_year_rows(2024, lambda n: 1 + n % 3, lambda n: n, count=9),
    ]
    source = write_tables(
        tmp_path,
        companies=[(n, None, None) for n in range(13)],
        form_ra=[row for ra, _ in yearly_rows for row in ra],
        form_oz=[row for _, oz in yearly_rows for row in oz],
    )
    (fit,) = collect_sorted_rows(queries.repair_cost_model(spark, source))
    assert fit == pytest.approx((2020, 12, np.log(5), 2, 1, 1))


@pytest.mark.parametrize(
    ("query", "table", "held_out", "outcome"),
    [
        (
            queries.claims_forecast,
            "form_ra",
            lambda day: day >= date(2025, 10, 1),
            "actual_claims",
        ),
        (queries.suspension_risk, "form_ra", lambda day: day.year >= 2025, "suspended"),
        (
            queries.missing_cost_estimates,
            "form_oz",
            lambda day: day.year == 2025,
            "reported_cost",
        ),
    ],
    ids=["forecast", "risk", "costs"],
)
def test_held_out_rows_do_not_leak_into_predictions(
    spark, sample_tables, tmp_path, query, table, held_out, outcome
):
    tables = read_tables(sample_tables)
    for row in tables[table]:
        if row["period"] and held_out(row["period"]):
            row.update({k: 9 * v + 1 for k, v in row.items() if isinstance(v, Decimal)})
    before = query(spark, sample_tables)
    after = query(spark, write_tables(tmp_path, **tables))
    assert collect_sorted_rows(before) != collect_sorted_rows(after)
    assert collect_sorted_rows(before.drop(outcome)) == collect_sorted_rows(
        after.drop(outcome)
    )


# Per model: reference SQL for the exact columns and a validity predicate for the predicted ones.
MODEL_INVARIANTS = {
    "claims_forecast": (
        """SELECT company_id, a.value::DOUBLE, b.value::DOUBLE FROM quarter_totals a
           LEFT JOIN (FROM quarter_totals WHERE time = 4 * 2025 + 3) b USING (company_id, metric)
           WHERE metric = 'Claims_count' AND a.time = 4 * 2025 + 2 AND a.value IS NOT NULL""",
        "forecast BETWEEN 0 AND 1e300",
    ),
    "suspension_risk": (
        """SELECT company_id, b.value > 0 FROM year_totals a
           LEFT JOIN (FROM year_totals WHERE year = 2025) b USING (company_id, metric)
           WHERE metric = 'Suspension_Tracker' AND a.year = 2024""",
        "risk BETWEEN 0 AND 1",
    ),
    "missing_cost_estimates": (
        """SELECT company_id, year, quarter, b.value::DOUBLE FROM quarter_totals a
           LEFT JOIN (FROM quarter_totals WHERE metric = 'Cost_Calculator') b
               USING (company_id, year, quarter)
           WHERE a.metric = 'Claims_count' AND (b.value IS NULL OR year = 2025)""",
        "estimate > 0 AND estimate < 1e300",
    ),
    "defect_profile_segments": (
        """SELECT company_id FROM (
               SELECT company_id, greatest(sum(amount), 0) AS total
               FROM field_entries JOIN company USING (company_id)
               WHERE field IN (18, 19, 20, 21, 22, 23, 24, 341) GROUP BY company_id, field
           ) GROUP BY company_id HAVING sum(total) >= 20""",
        "segment BETWEEN 0 AND 4 AND distance BETWEEN 0 AND 2",
    ),
    "registry_name_matching": (
        """SELECT company_id, coalesce(number IN (
               SELECT entry.inn FROM entry JOIN registry USING (row_no) WHERE trim(name) <> ''
           ), false) FROM company WHERE trim(name) <> ''""",
        "IF(row_no IS NULL, score IS NULL, score BETWEEN 0 AND 1)",
    ),
    "form_anomaly_scores": (
        """SELECT company_id, period, submitted_at, list_count(all_values)
           FROM form_rows WHERE form = 'form_ra'""",
        "score BETWEEN 0 AND 1e300 AND (filled_fields = 0) = (suspect_field IS NULL)",
    ),
}


@pytest.fixture(scope="module")
def one_company_tables(tmp_path_factory):
    """Write a single-company dataset that is too small and uniform to train on."""
    periods = ["2023-03-01", "2024-03-01", "2025-06-01", "2025-09-01"]
    return write_tables(
        tmp_path_factory.mktemp("single"),
        companies=[(1, "Alpha", "1")],
        form_ra=[
            make_form_row(1, period, field10=0, field13=4, field18=30)
            for period in periods
        ],
        form_oz=[make_form_row(1, periods[0], field13=5)],
    )


@pytest.mark.parametrize("name", MODEL_INVARIANTS)
@pytest.mark.parametrize(
    "tables", ["awkward_tables", "one_company_tables", "empty_tables"]
)
def test_every_eligible_row_has_valid_prediction(request, spark, name, tables):
    source = request.getfixturevalue(tables)
    reference_sql, predicate = MODEL_INVARIANTS[name]
    expected = select(source, f"FROM ({reference_sql}) ORDER BY ALL")
    rows = collect_sorted_rows(
        getattr(queries, name)(spark, source).selectExpr("*", predicate)
    )
    assert [
        row[: len(case)] for row, case in zip(rows, expected, strict=True)
    ] == expected
    assert all(row[-1] for row in rows)
