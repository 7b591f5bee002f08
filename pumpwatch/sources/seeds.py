"""CSV import and export of the manually maintained seed tables: the state map and the name exceptions."""

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.domain import STATES
from pumpwatch.functions.sql import quote_all
from pumpwatch.sources.files import Folder
from pumpwatch.sources.tables import SCHEMAS

SEEDS = ("state_map", "name_exceptions")

# Standard CSV with quotes escaped by doubling. Whitespace and line breaks in values are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def default_state_map(spark: SparkSession) -> DataFrame:
    """Return the names and codes of the 27 states."""
    rows = ", ".join(f"({quote_all([name, code])})" for code, name in STATES.items())
    return spark.sql(f"SELECT * FROM VALUES {rows} AS states(uf_nome, uf_sigla)")


def read_seed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.csv`` with the seed's schema. Empty cells are null.

    A header that does not match the schema, or a malformed row, fails the job that reads it.
    """
    return spark.read.csv(
        f"{folder}/{name}.csv",
        SCHEMAS[name],
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_seeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the seeds in ``folder``, keyed by name. Raises ``FileNotFoundError`` if there are none."""
    seeds = {
        name: read_seed(spark, folder, name)
        for name in SEEDS
        if Folder(spark, folder).exists(f"{name}.csv")
    }
    if not seeds:
        raise FileNotFoundError(f"{folder} holds no seed file.")
    return seeds


def export_seed(rows: DataFrame, folder: str, name: str) -> None:
    """Write a seed to a new ``folder/name.csv`` for editing, in the format that ``read_seed`` expects."""
    rows.write.csv(f"{folder}/{name}.csv", quoteAll=True, **_CSV_OPTIONS)
