"""Schema definitions and a Parquet reader for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

SURVEY_COLUMNS = (
    "data_inicial",
    "data_final",
    "regiao",
    "estado",
    "municipio",
    "produto",
    "numero_de_postos_pesquisados",
    "unidade_de_medida",
    "preco_medio_revenda",
    "desvio_padrao_revenda",
    "preco_minimo_revenda",
    "preco_maximo_revenda",
    "margem_media_revenda",
    "coef_de_variacao_revenda",
)
STATION_COLUMNS = (
    "posto_id",
    "estado",
    "municipio",
    "revenda",
    "bandeira",
    "produto",
    "data_da_coleta",
    "valor_de_venda",
    "unidade_de_medida",
)
WHOLESALE_COLUMNS = (
    "data_inicial",
    "data_final",
    "estado",
    "produto",
    "unidade_de_medida",
    "preco_medio_distribuicao",
)
LINEAGE_COLUMNS = ("_ingested_at", "_source_file")
PARTITION_COLUMNS = ("fonte", "ano_mes")


def string_schema(*columns: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} STRING" for column in columns)


_BRONZE_METADATA_SCHEMA = string_schema(*LINEAGE_COLUMNS, *PARTITION_COLUMNS)

SCHEMAS = {
    "weekly_prices": f"{string_schema(*SURVEY_COLUMNS)}, {_BRONZE_METADATA_SCHEMA}",
    "monthly_prices": f"{string_schema(*SURVEY_COLUMNS)}, {_BRONZE_METADATA_SCHEMA}",
    "station_prices": f"posto_id BIGINT, {string_schema(*STATION_COLUMNS[1:])}, {_BRONZE_METADATA_SCHEMA}",
    "wholesale_prices": f"{string_schema(*WHOLESALE_COLUMNS)}, {_BRONZE_METADATA_SCHEMA}",
    "landed_files": "file_path STRING, fonte STRING, ano_mes STRING, received_at TIMESTAMP_NTZ, file_bytes BINARY",
    "ingestion_log": (
        "file_hash STRING, logged_at STRING, input_file STRING, fonte STRING, ano_mes STRING, "
        "header_row_detected INT, n_rows BIGINT, n_cols INT, schema_detected ARRAY<STRING>, output_path STRING"
    ),
    "registry_snapshots": (
        "codigo_ibge BIGINT, nome_municipio STRING, uf_sigla STRING, uf_nome STRING, regiao STRING, "
        "_ingested_at STRING, snapshot_date DATE"
    ),
    "registry_payloads": "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, formato STRING, payload STRING",
    "name_exceptions": "nome_anp_normalizado STRING, uf_sigla STRING, codigo_ibge BIGINT, nome_ibge_correto STRING",
    "state_map": "uf_nome STRING, uf_sigla STRING",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, which may be a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema. Columns missing from a file are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
