"""K-means customer segmentation, as an alternative to fixed score bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, bit_xor, col, expr, lit, log, xxhash64

from tallyhouse.functions.columns import deviation
from tallyhouse.functions.dates import DateLike
from tallyhouse.operators.rfm import rfm_metrics
from tallyhouse.primitives.ranking import assign_ntile_buckets
from tallyhouse.primitives.scratch import cached

_RFM_FEATURES = ("recency", "frequency", "monetary")

Centres = dict[int, list[float]]


def rfm_clusters(
    fact: DataFrame,
    as_of: DateLike | None = None,
    num_clusters: int = 5,
    max_iterations: int = 20,
) -> DataFrame:
    """Assign each customer with spend to a k-means cluster on RFM features, with the distance to its centre.

    Clusters are initialised from spend quantiles rather than random points, so results are deterministic
    and numbered roughly from low to high spend. MLlib's k-means does not support this initialisation.
    Each iteration is a single aggregation that returns one row per cluster.
    """
    bucketed = assign_ntile_buckets(
        rfm_metrics(fact, as_of),
        {"cluster_no": col("monetary")},
        "customer_key",
        num_clusters,
    )
    with cached(_standardise(bucketed)) as points:
        assignments, digests = points.withColumn("distance", lit(0.0)), {}
        for _ in range(max_iterations):
            centres, new_digests = _compute_centres(assignments)
            if new_digests == digests:
                break
            assignments, digests = (
                _assign_to_nearest_centre(points, centres),
                new_digests,
            )
    return assignments.select("customer_key", "cluster_no", "distance")


def _standardise(metrics: DataFrame) -> DataFrame:
    """Convert recency in days, log frequency and log spend to z-scores. Constant features become 0."""
    values = dict(
        zip(
            _RFM_FEATURES,
            [
                col("days_since_last_txn").cast("double"),
                log("frequency"),
                log("monetary"),
            ],
        )
    )
    stats = metrics.agg(
        *[
            array(avg(values[name]), deviation(values[name])).alias(name)
            for name in _RFM_FEATURES
        ]
    ).first()

    def z_score(name: str) -> Column:
        mean, stddev = stats[name]
        return ((values[name] - mean) / stddev if stddev else lit(0.0)).alias(name)

    return metrics.select("customer_key", "cluster_no", *map(z_score, _RFM_FEATURES))


def _compute_centres(assignments: DataFrame) -> tuple[Centres, dict[int, int]]:
    """Return each cluster's centre and a digest of its membership, used to detect convergence."""
    rows = (
        assignments.groupBy("cluster_no")
        .agg(
            array(*map(avg, _RFM_FEATURES)).alias("centre"),
            bit_xor(xxhash64("customer_key")).alias("digest"),
        )
        .collect()
    )
    return {row.cluster_no: row.centre for row in rows}, {
        row.cluster_no: row.digest for row in rows
    }


def _assign_to_nearest_centre(points: DataFrame, centres: Centres) -> DataFrame:
    """Assign each point to its nearest centre. Ties go to the lowest cluster number."""
    cluster_numbers = sorted(centres)

    def squared_distance(centre: list[float]) -> str:
        return " + ".join(
            f"({name} - ({coord!r}D)) * ({name} - ({coord!r}D))"
            for name, coord in zip(_RFM_FEATURES, centre)
        )

    distances = points.withColumns(
        {
            f"to_{cluster}": expr(squared_distance(centres[cluster]))
            for cluster in cluster_numbers
        }
    )
    min_distance = f"least({', '.join(f'to_{cluster}' for cluster in cluster_numbers)}, double('inf'))"
    when_clauses = " ".join(
        f"WHEN to_{cluster} THEN {cluster}" for cluster in cluster_numbers
    )
    return distances.selectExpr(
        "customer_key",
        *_RFM_FEATURES,
        f"CASE {min_distance} {when_clauses} END AS cluster_no",
        f"sqrt({min_distance}) AS distance",
    )
