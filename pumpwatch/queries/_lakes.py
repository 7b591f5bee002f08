"""Scratch lakes for individual query runs."""

from pyspark.sql import SparkSession

from pumpwatch.runtime import new_scratch_path
from pumpwatch.sources.lake import Lake

LOOKUP_TABLES = ("state_map", "registry_snapshots", "name_exceptions")


def create_scratch_lake(spark: SparkSession, folder: str, *table_names: str) -> Lake:
    """Create a lake in the shared folder, initialized with the named tables from ``folder``."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    return lake.adopt(folder, *table_names) if table_names else lake
