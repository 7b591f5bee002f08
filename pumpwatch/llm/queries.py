"""Run each operator with production settings on a folder of ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.compression_quality import CompressionClassifier
from pumpwatch.llm.language_id import LanguageIdentifier
from pumpwatch.llm.language_model import LanguageModel
from pumpwatch.llm.line_dedup import remove_similar_lines
from pumpwatch.llm.multi_index import MultiIndex
from pumpwatch.llm.nn_descent import find_embedding_duplicates
from pumpwatch.llm.packing import pack_pieces
from pumpwatch.llm.repeats import remove_repeats
from pumpwatch.llm.segmentation import encode_n_best
from pumpwatch.llm.simhash import find_near_duplicate_groups
from pumpwatch.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from pumpwatch.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
LINE_SIMILARITY = 0.8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
REPEAT_BYTES = 100
SEQUENCE_TOKENS = 2048
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with the compression classifier, holding out a quarter of the labels."""
    documents = _read(spark, folder, "documents")
    classifier = fit_quality_classifier(documents, folder)
    scores = documents.select(
        "doc_id", _held_out_flag(4), classifier.score().alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group at a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(_read(spark, folder, "embeddings"), threshold=0.95)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model, holding out a seventh of the documents."""
    documents = _read(spark, folder, "documents")
    model = LanguageModel.fit(_filter_training_rows(documents, 7))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    scores = model.score(documents)
    return scores.select(
        "doc_id",
        _held_out_flag(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = _read(spark, folder, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    deduplicated_df = remove_similar_lines(
        _read(spark, folder, "documents"), LINE_SIMILARITY
    )
    return deduplicated_df.selectExpr(
        "doc_id", "text", "n_lines", "size(removed_lines) AS n_removed", "removed_lines"
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate byte count, removed spans and a SHA-256 digest of the remaining bytes."""
    deduplicated_df = remove_repeats(
        _read(spark, folder, "documents"), REPEAT_BYTES, whole_characters=False
    )
    n_bytes = "bigint(coalesce(octet_length(text), 0))"
    summary_cols = aliased_exprs(
        n_bytes=n_bytes,
        n_removed=f"{n_bytes} - length(kept)",
        n_spans="bigint(size(removed_spans))",
        kept_sha256="sha2(kept, 256)",
    )
    return deduplicated_df.select("doc_id", *summary_cols, "removed_spans")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_folder)
    pieces = tokenize_into_pieces(
        _read(spark, folder, "documents"), tokenizer_path, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_segmentations(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the three best SentencePiece segmentations of each document, with a round-trip decoding check."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_folder)
    return encode_n_best(
        _read(spark, folder, "documents"), model_path, n_best=3
    ).withColumn("n_pieces", F.size("ids"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = _read(spark, folder, "documents")
    predictions = LanguageIdentifier.fit(_filter_training_rows(documents, 4)).identify(
        documents
    )
    return predictions.select(
        "doc_id", _held_out_flag(4), "lang_pred", "score", "ambiguous"
    )


def fit_quality_classifier(documents: DataFrame, folder: str) -> CompressionClassifier:
    """Fit the quality classifier on ``documents`` and the labels in ``folder``, holding out a quarter of the labels."""
    return CompressionClassifier.fit(
        documents,
        _filter_training_rows(_read(documents.sparkSession, folder, "labels"), 4),
    )


def _read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table_name))


def _in_held_out_fold(n_folds: int) -> Column:
    """Return the held-out fold predicate. It is null for null ids, so those rows are in neither split."""
    return F.expr(f"crc32(string(doc_id)) % {n_folds} = 2")


def _held_out_flag(n_folds: int) -> Column:
    return F.coalesce(_in_held_out_fold(n_folds), F.lit(False)).alias("held_out")


def _filter_training_rows(df: DataFrame, n_folds: int) -> DataFrame:
    return df.filter(~_in_held_out_fold(n_folds))
