"""Data-quality checks, run on the raw tables without building a warehouse first."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.operators import audits, checks, loads, marts, places
from pumpwatch.plans import quality
from pumpwatch.plans.silver import Silver
from pumpwatch.queries._lakes import create_scratch_lake
from pumpwatch.runtime import materialize_step


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows of the name exceptions, silver and gold datasets with a null in a required column."""
    violations = quality.find_violations(
        _build_datasets_to_check(spark, folder), quality.NOT_NULL_CHECKS
    )
    return violations.select(
        "dataset", "column_name", "codigo_ibge", "uf_sigla", "produto", "data_inicial"
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return state codes and product labels outside the accepted values, with counts."""
    silver = Silver.of_folder(spark, folder)
    datasets = {
        "municipality_dimension": silver.dimension,
        "typed_prices": silver.typed,
    }
    violations = quality.find_violations(datasets, quality.ACCEPTED_VALUES_CHECKS)
    return violations.select("dataset", "column_name", "bad_value", "n_records")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate municipality codes in the dimension, which fan out price rows in joins."""
    return checks.check_unique(Silver.of_folder(spark, folder).dimension, "codigo_ibge")


def check_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows whose mean price is outside the plausible range for the product."""
    return checks.check_price_range(Silver.of_folder(spark, folder).typed)


def check_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row if more than two percent of price rows match no municipality."""
    return checks.check_match_rate(Silver.of_folder(spark, folder).resolved)


def check_price_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (week, location, product) keys, which the marts count more than once."""
    return checks.check_price_grain(Silver.of_folder(spark, folder).typed)


def check_price_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Return survey rows with internally inconsistent values."""
    return checks.check_price_consistency(Silver.of_folder(spark, folder).typed)


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column of the weekly survey by period."""
    return audits.profile_bronze(Silver.of_folder(spark, folder).raw("weekly_prices"))


def feed_freshness(
    spark: SparkSession,
    folder: str,
    max_age_days: Mapping[str, int] = loads.MAX_AGE_DAYS,
) -> DataFrame:
    """Report the age of the latest data per feed and state at each Monday run, and flag stale data."""
    silver = Silver.of_folder(spark, folder)
    feeds = {feed: silver.raw(f"{feed}_prices") for feed in max_age_days}
    return loads.feed_freshness(feeds, silver.raw("state_map"), max_age_days)


def store_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the violations from all checks to one audit table and read it back."""
    failures = quality.store_failures(
        _build_datasets_to_check(spark, folder), create_scratch_lake(spark, folder)
    )
    return failures.drop("dataset", "column_name")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all checks and report each result and the overall status."""
    return quality.run_checks(
        _build_datasets_to_check(spark, folder), create_scratch_lake(spark, folder)
    ).report.drop("run_at")


def _build_datasets_to_check(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    silver = Silver.of_folder(spark, folder)
    flagged_matches = materialize_step(
        silver.municipalities.resolve_marked(silver.typed)
    )
    resolved = flagged_matches.drop("first_match")
    return {
        "name_exceptions": silver.raw("name_exceptions"),
        "municipality_dimension": silver.dimension,
        "typed_prices": places.restore_unmatched_input(flagged_matches),
        "resolve_municipality": resolved,
        "state_weekly_prices": marts.state_weekly_prices(resolved),
        "price_dispersion": marts.price_dispersion(resolved),
    }
