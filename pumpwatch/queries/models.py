"""Queries that fit models to the survey data."""

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.models import (
    effects,
    error_scores,
    forecast,
    name_matcher,
    pass_through,
    segments,
)
from pumpwatch.operators.curation import unknown_names
from pumpwatch.plans.silver import Silver
from pumpwatch.runtime import new_scratch_path


def municipality_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each municipality's persistent price effect, controlling for the weeks it was surveyed."""
    return effects.municipality_price_effects(Silver.of_folder(spark, folder).current)


def wholesale_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate wholesale-to-retail price pass-through at lags of zero, one and two weeks."""
    silver = Silver.of_folder(spark, folder)
    return pass_through.wholesale_pass_through(silver.current, silver.wholesale)


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a one-week-ahead forecaster, and backtest it on the latest twelve weeks."""
    silver = Silver.of_folder(spark, folder)
    return forecast.backtest(
        silver.current, silver.wholesale, new_scratch_path(spark, "forecaster")
    )


def municipality_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster municipalities into four market segments by their prices relative to national prices."""
    current_prices = Silver.of_folder(spark, folder).current_of(
        *segments.PROFILE_PRODUCTS.values()
    )
    return segments.segment(segments.price_profiles(current_prices))


def learned_name_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest codes for unresolved names with a model trained on the name exceptions; include holdout predictions."""
    silver = Silver.of_folder(spark, folder)
    exceptions = silver.raw("name_exceptions")
    registry = silver.raw("registry_snapshots")
    return name_matcher.match_names(
        unknown_names(silver.resolved), exceptions, registry
    )


def learned_error_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank each priced survey row by how likely it is to be a recording error."""
    return error_scores.error_scores(Silver.of_folder(spark, folder).resolved)
