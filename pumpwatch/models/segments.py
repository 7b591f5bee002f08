"""Market segmentation: cluster municipalities by their prices relative to the national mean."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from pumpwatch.domain import BOTTLED_GAS, DIESEL, ETHANOL, GASOLINE
from pumpwatch.functions.sql import aliased_exprs, quote, quote_all
from pumpwatch.operators.anomalies import PRODUCT_WEEK_KEY
from pumpwatch.operators.joins import lookup_join
from pumpwatch.operators.staging import PRICE_KEY
from pumpwatch.runtime import materialize, materialize_with_metrics

PROFILE_PRODUCTS = {
    "gasoline": GASOLINE,
    "ethanol": ETHANOL,
    "diesel": DIESEL,
    "bottled_gas": BOTTLED_GAS,
}

# Squared distances below this tolerance are treated as floating-point error.
_SQUARED_DISTANCE_TOLERANCE = 1e-20


def price_profiles(current_prices: DataFrame) -> DataFrame:
    """Compute each municipality's median price ratio to the national mean for four products, defaulting to 1."""
    eligible_prices = current_prices.filter(
        f"preco_medio_revenda > 0 AND produto IN ({quote_all(PROFILE_PRODUCTS.values())})"
    )
    prices = materialize(eligible_prices.select(*PRICE_KEY, "preco_medio_revenda"))
    national_means = prices.groupBy(*PRODUCT_WEEK_KEY).agg(
        *aliased_exprs(mean="double(sum(preco_medio_revenda)) / count(*)")
    )
    ratio_exprs = {
        name: f"coalesce(median(preco_medio_revenda / mean) FILTER (WHERE produto = {quote(product)}), 1)"
        for name, product in PROFILE_PRODUCTS.items()
    }
    return (
        lookup_join(prices, national_means, PRODUCT_WEEK_KEY)
        .groupBy("codigo_ibge")
        .agg(*aliased_exprs(**ratio_exprs))
    )


def segment(
    profiles: DataFrame, k: int = 4, tolerance: float = 0.01, max_passes: int = 200
) -> DataFrame:
    """Add a k-means ``segment`` to ``price_profiles``, iterating until at most a ``tolerance`` fraction is reassigned.

    Clusters are initialized from gasoline quantiles, which MLlib's KMeans does not support. This makes the result
    reproducible and numbers the segments roughly from cheapest to most expensive. Each pass is one aggregation
    that returns k rows. Raises ``RuntimeError`` if the segments have not converged after ``max_passes``.
    """
    quantiles = ", ".join(str(i / k) for i in range(1, k))
    points, metrics = materialize_with_metrics(
        profiles, n="count(*)", cuts=f"percentile_approx(gasoline, array({quantiles}))"
    )
    quantile_bucket = " + ".join(
        ["0", *(f"int(gasoline > {cutoff!r}D)" for cutoff in metrics["cuts"] or [])]
    )
    rule = _Rule(
        segment=quantile_bucket,
        distance=_squared_distance([1.0] * len(PROFILE_PRODUCTS)),
    )
    clusters = _summarize_clusters(points, rule, rule)
    for _ in range(max_passes):
        farthest = max((cluster.worst_fit for cluster in clusters), default=None)
        if farthest is None or farthest.distance < _SQUARED_DISTANCE_TOLERANCE:
            break
        # Reinitialize empty clusters at the point farthest from its centroid.
        centroids = {cluster.segment: cluster.centre for cluster in clusters}
        next_rule = _Rule.nearest(
            [centroids.get(segment_id, farthest.point) for segment_id in range(k)]
        )
        clusters = _summarize_clusters(points, next_rule, rule)
        if (
            len(centroids) == k
            and sum(cluster.n_moved for cluster in clusters) <= tolerance * metrics["n"]
        ):
            break
        rule = next_rule
    else:
        raise RuntimeError(f"The segments have not settled after {max_passes} passes.")
    return points.selectExpr("*", f"{rule.segment} AS segment")


@dataclass(frozen=True)
class _Rule:
    """Cluster assignment rule: SQL for a point's ``segment`` and its squared ``distance`` to that segment's centroid."""

    segment: str
    distance: str

    @classmethod
    def nearest(cls, centroids: Sequence[Sequence[float]]) -> "_Rule":
        distances = ", ".join(map(_squared_distance, centroids))
        return cls(
            f"int(array_position(array({distances}), least({distances}))) - 1",
            f"least({distances})",
        )


def _summarize_clusters(
    points: DataFrame, rule: _Rule, previous_rule: _Rule
) -> list[Row]:
    """Collect each segment's centroid, farthest point and number of points reassigned since ``previous_rule``."""
    agg_exprs = aliased_exprs(
        centre=f"array({', '.join(f'avg({name})' for name in PROFILE_PRODUCTS)})",
        worst_fit=f"max(struct({rule.distance} AS distance, array({', '.join(PROFILE_PRODUCTS)}) AS point))",
        n_moved=f"count_if(segment <> {previous_rule.segment})",
    )
    return (
        points.selectExpr("*", f"{rule.segment} AS segment")
        .groupBy("segment")
        .agg(*agg_exprs)
        .collect()
    )


def _squared_distance(centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow({name} - {value!r}D, 2)" for name, value in zip(PROFILE_PRODUCTS, centre)
    )
