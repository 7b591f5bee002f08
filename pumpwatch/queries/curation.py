"""Queries for measuring and improving place name matching."""

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.operators import curation
from pumpwatch.plans.silver import Silver
from pumpwatch.sources.tables import read_table


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each municipality spelling in the weekly survey with its normalized join key."""
    return curation.spelling_keys(read_table(spark, folder, "weekly_prices"))


def state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state spelling in the weekly survey with its state code. Rows without a code can never be matched."""
    return curation.state_spellings(
        read_table(spark, folder, "weekly_prices"),
        Silver.of_folder(spark, folder).states,
    )


def direct_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names that match the registry directly, with their row counts and date ranges."""
    return curation.summarize_matches_by_method(
        Silver.of_folder(spark, folder).resolved, "direto"
    )


def exception_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exception dictionary entries in use, with their matched row counts and when they were last used."""
    return curation.summarize_matches_by_method(
        Silver.of_folder(spark, folder).resolved, "exception_dict"
    )


def match_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how price rows were matched, by week and state."""
    return curation.match_rate_by_state(Silver.of_folder(spark, folder).resolved)


def match_audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Sample 20 random rows per state and match method for manual review."""
    return curation.match_audit_sample(
        Silver.of_folder(spark, folder).resolved, seed=seed
    )


def unresolved_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return all unmatched place names for manual curation."""
    return curation.unresolved_names(Silver.of_folder(spark, folder).resolved)


def suggest_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most similar official names in the same state for each unresolved name."""
    silver = Silver.of_folder(spark, folder)
    return curation.suggest_exceptions(
        curation.unknown_names(silver.resolved), silver.dimension
    )


def name_variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster spelling variants of unresolved names so that each cluster needs only one review."""
    return curation.name_variant_clusters(
        curation.unknown_names(Silver.of_folder(spark, folder).resolved)
    )


def audit_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exception entries that conflict, cause join fan-out, reference unknown codes or can never match."""
    silver = Silver.of_folder(spark, folder)
    return curation.audit_exceptions(silver.raw("name_exceptions"), silver.dimension)
