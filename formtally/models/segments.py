"""Cluster companies by their distribution of defect causes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from formtally.catalog import DEFECT_CAUSES
from formtally.operators.facts import filter_to_companies, sum_metrics
from formtally.storage.workspace import materialize_with_metric

SEED = 1


def segment_by_causes(
    companies: DataFrame,
    form_ra: DataFrame,
    num_segments: int = 5,
    min_defects: int = 20,
) -> DataFrame:
    """Return each company's k-means ``segment`` and its ``distance`` from the segment centroid.

    Companies with fewer than ``min_defects`` are excluded, as their distribution is mostly noise.
    """
    causes = [f"greatest({name}, 0)" for name in DEFECT_CAUSES.names]
    proportions = ", ".join(f"double({cause}) / double(defects)" for cause in causes)
    profiles, profile_count = materialize_with_metric(
        filter_to_companies(sum_metrics(form_ra, DEFECT_CAUSES, {}), companies)
        .selectExpr("*", f"{' + '.join(causes)} AS defects")
        .filter(col("defects") >= min_defects)
        .selectExpr("company_id", "defects", f"array({proportions}) AS profile"),
        count("*"),
    )
    if not profile_count:
        return profiles.selectExpr(
            "company_id", "defects", "0L AS segment", "0D AS distance"
        )

    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    # Only the row solver handles having fewer distinct profiles than segments.
    kmeans = KMeans(k=num_segments, seed=SEED, solver="row", predictionCol="segment")
    clustered = kmeans.fit(features_df).transform(features_df)
    dimensions = range(len(causes))
    centroids = clustered.groupBy("segment").agg(
        expr(f"array({', '.join(f'avg(profile[{i}])' for i in dimensions)}) AS centre")
    )
    squared_dist = " + ".join(f"pow(profile[{i}] - centre[{i}], 2)" for i in dimensions)
    return clustered.join(broadcast(centroids), "segment").selectExpr(
        "company_id",
        "defects",
        "bigint(segment) AS segment",
        f"sqrt({squared_dist}) AS distance",
    )
