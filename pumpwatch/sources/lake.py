"""The storage layout of a data lake under one root folder.

bronze/prices/fonte=.../ano_mes=.../   raw cells of ingested files, append-only
bronze/compacted/                      compacted files that supersede small price files
bronze/journal/, bronze/ledger/        started and completed loads, append-only
quarantine/files/, .../released_files/ rejected files and those later released, append-only
bronze/registry/, seeds/..., silver/..., gold/..., quality/..., quarantine/...   published tables
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.domain import MONTHLY_FEED, STATION_FEED, WEEKLY_FEED, WHOLESALE_FEED
from pumpwatch.operators.joins import lookup_join
from pumpwatch.sources.bronze import BronzeStore
from pumpwatch.sources.files import Folder, VersionLog
from pumpwatch.sources.published import PublishedTable, empty_frame
from pumpwatch.sources.seeds import SEEDS, default_state_map
from pumpwatch.sources.tables import LINEAGE_COLUMNS, SCHEMAS, read_table

FEED_TABLES = {
    "weekly_prices": WEEKLY_FEED,
    "monthly_prices": MONTHLY_FEED,
    "station_prices": STATION_FEED,
    "wholesale_prices": WHOLESALE_FEED,
}
RETRACTED_LOADS = "silver/retracted_loads"


class Lake:
    """A stateless handle to the lake at ``root``. Everything is read from storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.bronze_store = BronzeStore(spark, f"{self.root}/bronze")
        self.journal_path = f"{self.root}/bronze/journal"
        self.ledger_path = f"{self.root}/bronze/ledger"
        self.refused_files_path = f"{self.root}/quarantine/files"
        self.released_files_path = f"{self.root}/quarantine/released_files"
        self._settings = VersionLog(spark, f"{self.root}/_settings")

    def adopt(self, folder: str, *names: str) -> "Lake":
        """Register the named raw tables in ``folder`` as historical data. They are read in place, never written."""
        settings = self._settings.current()
        table_folders = dict.fromkeys(names, Folder(self.spark, folder).absolute())
        self._settings.commit(
            settings, adopted=settings.get("adopted", {}) | table_folders
        )
        return self

    def table(
        self, name: str, partition_by: str | None = None, small_partitions: bool = False
    ) -> PublishedTable:
        """Return the published table ``name``, such as 'gold/price_anomalies'."""
        return PublishedTable(
            self.spark, f"{self.root}/{name}", partition_by, small_partitions
        )

    def registry_store(self) -> PublishedTable:
        """Return the table of ingested registry snapshots, partitioned by day."""
        return self.table("bronze/registry", partition_by="string(snapshot_date)")

    def appended(self, path: str, schema: str) -> DataFrame:
        """Read an append-only Parquet folder, or return an empty DataFrame if it does not exist yet."""
        if not Folder(self.spark, path).exists():
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def ledger(self) -> DataFrame:
        """Read the ingestion log of the files loaded into this lake."""
        return self.appended(self.ledger_path, SCHEMAS["ingestion_log"])

    def bronze(self, feed: str | None = None) -> DataFrame:
        """Read the ingested price rows. If ``feed`` is given, other feeds' partitions are pruned before listing."""
        return self.bronze_store.read(feed)

    def history(self, name: str) -> DataFrame:
        """Read a raw table's registered historical data, or return an empty DataFrame if there is none."""
        folder = self._adopted().get(name)
        return (
            read_table(self.spark, folder, name)
            if folder
            else empty_frame(self.spark, SCHEMAS[name])
        )

    def read(self, name: str) -> DataFrame:
        """Read a raw table, combining its historical data with the rows ingested since.

        If the lake has no state map, the default map of the 27 states is used.
        """
        if name in SEEDS and (seed_table := self.table(f"seeds/{name}")).exists():
            return seed_table.read()
        if name == "state_map" and name not in self._adopted():
            return default_state_map(self.spark)
        history_df = self.history(name)
        if name in FEED_TABLES:
            bronze_df = self.bronze(FEED_TABLES[name]).withColumn(
                "posto_id", F.expr("try_cast(posto_id AS BIGINT)")
            )
            return history_df.union(bronze_df.select(*history_df.columns))
        if name == "ingestion_log":
            return history_df.union(self.ledger())
        if name == "registry_snapshots" and (store := self.registry_store()).exists():
            return history_df.filter(
                ~F.col("snapshot_date").isin(store.progress()["days"])
            ).union(store.read())
        return history_df

    def without_retracted(self, weekly_df: DataFrame) -> DataFrame:
        """Filter out raw weekly survey rows that belong to retracted loads."""
        retracted_loads = self.table(RETRACTED_LOADS)
        if not retracted_loads.exists():
            return weekly_df
        return lookup_join(
            weekly_df, retracted_loads.read(), LINEAGE_COLUMNS, "left_anti"
        ).select(*weekly_df.columns)

    def _adopted(self) -> dict[str, str]:
        return self._settings.current().get("adopted", {})
