"""Analyses of the per-station feed."""

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.operators import stations
from pumpwatch.plans.silver import Silver


def station_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate station prices into weekly municipal statistics, alongside the published mean."""
    silver = Silver.of_folder(spark, folder)
    return stations.station_weekly_summary(silver.quotes, silver.current)


def cheapest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three cheapest stations for each municipality, product and week."""
    return stations.cheapest_stations(Silver.of_folder(spark, folder).quotes)


def brand_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's price premium over other stations in the same municipality and week."""
    return stations.brand_premium(Silver.of_folder(spark, folder).quotes)


def station_margin_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station price's margin using an as-of join to its state's wholesale prices."""
    silver = Silver.of_folder(spark, folder)
    return stations.station_margin_asof(silver.quotes, silver.wholesale)


def approx_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct stations surveyed, by state and month and in total."""
    return stations.approx_station_counts(Silver.of_folder(spark, folder).quotes)
