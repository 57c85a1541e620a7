"""Multivariate anomaly detection for form rows.

On a log scale, the fields are correlated through company size and quality, so a unit or sign error
is an outlier relative to the rest of its row even when the value itself is common.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.catalog import Form
from formtally.models import gaussian
from formtally.models.gaussian import Gaussian, pair_moments
from formtally.operators.skew import repartition_if_small

# Pickle these modules by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(gaussian)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows scoring above this are excluded from the final fit, but are still scored.
ANOMALY_THRESHOLD = 4.0

_KEY_COLUMNS = ("company_id", "period", "submitted_at")
_SCORED_SCHEMA = (
    "company_id bigint, period date, submitted_at timestamp_ntz, filled_fields bigint, "
    "score double, suspect_field string, suspect_value double, expected_value double"
)


def score_rows(df: DataFrame, form: Form) -> DataFrame:
    """Return the anomaly ``score`` and the most anomalous field for each form row.

    ``expected_value`` is that field's prediction from the row's other fields. The model is fitted
    twice, the second time excluding the outliers found by the first fit. The input is therefore
    scanned three times and must not change between scans.
    """
    fields = list(form.fields)
    amounts = df.selectExpr(
        *_KEY_COLUMNS, *(f"double({field}) AS {field}" for field in fields)
    )
    amounts = repartition_if_small(amounts, *_KEY_COLUMNS)
    model = _fit(amounts, fields, screen=_fit(amounts, fields))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _to_matrix(batch, fields)
            result = model.assess(_to_log(values))
            non_null_counts = (~np.isnan(values)).sum(axis=1)
            suspect_values = values[np.arange(len(values)), result.suspect]
            all_null = non_null_counts == 0
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _KEY_COLUMNS},
                    "filled_fields": non_null_counts,
                    "score": result.score,
                    "suspect_field": pa.array(fields).take(
                        pa.array(result.suspect, mask=all_null)
                    ),
                    "suspect_value": pa.array(suspect_values, mask=all_null),
                    "expected_value": pa.array(
                        _from_log(result.expected), mask=all_null
                    ),
                }
            )

    return amounts.mapInArrow(score_batches, _SCORED_SCHEMA)


def _fit(
    amounts: DataFrame, fields: list[str], screen: Gaussian | None = None
) -> Gaussian:
    """Fit a Gaussian, excluding the rows that the optional ``screen`` model flags as outliers.

    Each task computes partial moments (three values per field pair), which Spark then sums.
    """
    shape = (3, len(fields), len(fields))

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape)
        for batch in batches:
            log_values = _to_log(_to_matrix(batch, fields))
            if screen:
                log_values = log_values[
                    screen.assess(log_values).score <= ANOMALY_THRESHOLD
                ]
            moments += pair_moments(log_values)
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    moment_sums = (
        amounts.selectExpr(*fields)
        .mapInArrow(compute_partial_moments, "cell bigint, moment double")
        .groupBy("cell")
        .agg(F.sum("moment"))
    )
    totals = np.zeros(shape)
    for cell, moment in moment_sums.collect():
        totals.flat[cell] = moment
    return Gaussian(totals)


def _to_matrix(batch: pa.RecordBatch, fields: list[str]) -> np.ndarray:
    return np.column_stack(
        [batch[field].to_numpy(zero_copy_only=False) for field in fields]
    )


def _to_log(values: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.log1p(np.abs(values))


def _from_log(log_values: np.ndarray) -> np.ndarray:
    return np.sign(log_values) * np.expm1(np.abs(log_values))
