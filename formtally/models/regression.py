"""Fit a linear model on the labelled rows of a DataFrame and predict for all rows."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from formtally.storage.workspace import materialize_with_metric

RIDGE_PENALTY = 1e-3

# No decimal sum reaches e ** 88, so this cap only keeps extreme extrapolations finite.
MAX_LOG = 88

# Floating-point sums depend on task completion order. The error is far below this precision, so
# rounding the weights makes predictions deterministic for the same training data.
WEIGHT_DECIMALS = 7


def log_size(amount: str) -> str:
    """Return SQL for ``ln(1 + amount)``; null for negative amounts, which are reversals."""
    return f"IF({amount} >= 0, log1p({amount}), NULL)"


def fit_and_predict(
    df: DataFrame, features: Sequence[str], label: str, family: str = "gaussian"
) -> DataFrame:
    """Fit a ridge model and add the ``label`` and the ``linear`` prediction to each row.

    Features and label are SQL expressions. Null features are treated as zero. Only rows with a
    label are used for training; if there are none, every prediction is zero. For the ``binomial``
    family the prediction is log odds.
    """
    features_sql = ", ".join(f"coalesce(double({feature}), 0D)" for feature in features)
    features_df, labelled_count = materialize_with_metric(
        df.selectExpr(
            "*", f"array({features_sql}) AS features", f"double({label}) AS label"
        ),
        count("label"),
    )
    terms = ["0D"]
    if labelled_count:
        training_df = features_df.filter("label IS NOT NULL").select(
            "label", array_to_vector(col("features")).alias("features")
        )
        model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
            training_df
        )
        terms = [
            f"{model.intercept:.{WEIGHT_DECIMALS}f}D",
            *(
                f"{w:.{WEIGHT_DECIMALS}f}D * features[{i}]"
                for i, w in enumerate(model.coefficients)
            ),
        ]
    return features_df.selectExpr(
        "* EXCEPT (features)", f"{' + '.join(terms)} AS linear"
    )
