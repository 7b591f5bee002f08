"""Test the pipeline on synthetic cases and the named queries on the sample tables."""

import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pumpwatch.llm import queries
from pumpwatch.llm.workspace import Workspace
from tests.building import make_df
from tests.llm.corpus import make_documents_df, apply_random_edits, junk, prose


def write_input_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id LONG, quality INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = Random(1)
    clean_docs = {n: "\n".join(prose(rng, 80) for _ in range(3)) for n in range(200)}
    passage = " ".join(clean_docs[3].split()[10:70])
    duplicates = {
        300: clean_docs[0],
        301: f"{prose(rng, 50)}\n{apply_random_edits(rng, clean_docs[1].splitlines()[1], 2)}",
        302: clean_docs[2].replace("\n", " "),
        303: f"{prose(rng, 70)} <{passage}> {prose(rng, 70)}",
    }
    rows = [
        *clean_docs.items(),
        *duplicates.items(),
        *((n, junk(rng, 200)) for n in range(200, 280)),
    ]
    rows += [(5, clean_docs[5]), (None, clean_docs[6]), (400, None), (401, "")]
    data_dir = write_input_tables(
        spark, tmp_path, rows, [(n, int(n < 200)) for n in range(280)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    with Workspace(spark, "test") as workspace:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            schema, docs_df = docs_df.dtypes, workspace.store(
                stage(spark, docs_df, data_dir)
            )
            assert docs_df.dtypes == schema
            assert (
                docs_df.filter(
                    "n_chars <> length(text) OR kept <> 'extra' OR n_lines <> 'extra'"
                ).count()
                == 0
            )
            stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
            assert clean_docs.items() <= stage_outputs[-1].items()
        packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()

    filtered, line_deduped, doc_deduped, substring_deduped = stage_outputs
    assert duplicates.keys() <= filtered.keys() and not filtered.keys() & {
        *range(200, 280),
        400,
        401,
    }
    assert (
        not {300, None} & line_deduped.keys()
        and line_deduped[301] == duplicates[301].splitlines()[0]
    )
    assert 302 in line_deduped.keys() - doc_deduped.keys()
    assert doc_deduped[303] == duplicates[303] and substring_deduped[303] == duplicates[
        303
    ].replace(passage, "")
    assert sorted(row.doc_id for row in packed_rows) == sorted(substring_deduped)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "table", "correct", "least_accuracy"),
    [
        (queries.quality_scores, "labels", "predicted = quality", 0.95),
        (queries.predicted_languages, "documents", "lang_pred = lang", 0.98),
    ],
)
def test_held_out_accuracy_on_sample_tables(
    spark, medium_tables, query, table, correct, least_accuracy
):
    evaluation_df = query(spark, medium_tables).join(
        spark.read.parquet(f"{medium_tables}/{table}.parquet"), "doc_id"
    )
    rows = evaluation_df.selectExpr(
        "doc_id", "held_out", f"{correct} AS correct"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    outcomes = [row.correct for row in rows if row.held_out]
    assert sum(outcomes) >= least_accuracy * len(outcomes) > 50


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [n for n in range(40) if zlib.crc32(str(n).encode()) % 4 == 2]
    labels = [(n, int(n not in held_out_ids)) for n in range(40)]
    data_dir = write_input_tables(
        spark, tmp_path, [(n, f"text {n}") for n in range(40)], labels
    )
    assert queries.quality_scores(spark, data_dir).select(
        "score"
    ).distinct().collect() == [(1,)]
