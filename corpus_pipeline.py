"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all but the last
preserve the input columns. Extra columns pass through regardless of name, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm import queries
from pumpwatch.llm.line_dedup import remove_similar_lines
from pumpwatch.llm.packing import pack_pieces
from pumpwatch.llm.repeats import remove_repeats
from pumpwatch.llm.simhash import drop_near_duplicates
from pumpwatch.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from pumpwatch.llm.workspace import Workspace
from pumpwatch.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the compression classifier, including those with null or blank text."""
    return queries.fit_quality_classifier(docs, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left blank. Already blank texts pass through."""
    cleaned = remove_similar_lines(_wrap_columns(docs), queries.LINE_SIMILARITY)
    return _unwrap_with_cleaned_text(
        cleaned, F.col("text"), changed=F.size("removed_lines") > 0
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Exact duplicates also cluster, as do all blank texts."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier substrings and drop documents left blank. Null texts pass through."""
    cleaned = remove_repeats(_wrap_columns(docs), queries.REPEAT_BYTES)
    return _unwrap_with_cleaned_text(
        cleaned, F.col("kept").cast("string"), changed=F.size("removed_spans") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return each piece with its token ids and packed position."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER),
        queries.SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_substrings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared workspace for the next stage."""
    docs = source = spark.read.parquet(table_path(sf_dir, "documents"))
    with Workspace(spark, "corpus") as workspace:
        for _, stage in STAGES:
            previous, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if previous is not source:
                workspace.release(previous)
        return workspace.keep(docs)


def _wrap_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns that an operator adds."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unwrap_with_cleaned_text(
    cleaned: DataFrame, text: Column, changed: Column
) -> DataFrame:
    """Restore the input columns. Update the text and length of ``changed`` rows, dropping any left blank."""
    row = F.col("row").withField("text", F.when(changed, text).otherwise(F.col("text")))
    if "n_chars" in cleaned.schema["row"].dataType.names:
        row = row.withField(
            "n_chars", F.when(changed, F.length(text)).otherwise(F.col("row.n_chars"))
        )
    return (
        cleaned.filter(~changed | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
