"""Test the jobs and the pipeline on the sample corpus, edge cases and empty tables."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from clickcast.llm import (
    buckets,
    jobs,
    jobs_sql,
    line_matching,
    neighbour_blocks,
    quality,
    tables,
)
from clickcast.llm.language_model import LanguageModel
from clickcast.llm.storage import stored
from tests.llm import corpus
from tests.support import assert_same_rows

JOBS = [
    corpus_pipeline.run,
    jobs.deduplicate_substrings,
    jobs.score_quality,
    jobs.score_with_language_model,
    jobs.encode_and_decode,
    jobs.find_contamination,
    jobs.find_near_duplicates,
    jobs.deduplicate_lines,
    jobs.pseudonymise_documents,
    jobs.find_nearest_neighbours,
]


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("blank")
    for name, schema in tables.SCHEMAS.items():
        table = pa.Table.from_pylist([], to_arrow_schema(StructType.fromDDL(schema)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(sql: str, documents_path: str | Path, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(str(documents_path)).create_view("documents")
        connection.read_parquet(f"{data_dir}/benchmark.parquet").create_view(
            "benchmark"
        )
        return connection.sql(sql).to_arrow_table()


@pytest.mark.runs(corpus_pipeline.run, "sample")
def test_pipeline_applies_every_stage(spark, outcome):
    stage_paths = [outcome.out_dir / name for name, _ in corpus_pipeline.STAGES]
    filtered, line_deduped, doc_deduped, decontaminated, encoded = map(
        pd.read_parquet, stage_paths
    )
    labels = read(outcome.data_dir, "labels")
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.97
    assert list(decontaminated.columns) == list(
        read(outcome.data_dir, "documents").columns
    )

    assert sorted(line_deduped.doc_id) == sorted(filtered.doc_id)
    remaining_lines = line_deduped.text.str.split("\n").explode()
    assert remaining_lines[remaining_lines.str.contains("[a-z]")].is_unique
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()
    assert (
        doc_deduped.text.is_unique
        and len(doc_deduped) >= 0.98 * line_deduped.text.nunique()
    )

    contamination = run_sql(
        jobs_sql.CONTAINED_TEST_ITEMS_SQL,
        stage_paths[2] / "*.parquet",
        outcome.data_dir,
    )
    contamination = contamination.to_pandas()
    assert contamination.contaminated.any()
    assert sorted(contamination.doc_id[~contamination.contaminated]) == sorted(
        encoded.doc_id
    )
    assert encoded.round_trip.all()

    output_files = sorted(outcome.out_dir.rglob("*"))
    assert corpus_pipeline.run(
        spark, outcome.data_dir, str(outcome.out_dir)
    ).count() == len(decontaminated)
    assert sorted(outcome.out_dir.rglob("*")) == output_files


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, id=job.__name__, marks=pytest.mark.runs(job, "sample"))
        for job, sql in [
            (jobs.deduplicate_substrings, jobs_sql.WORDS_OUTSIDE_REPEATED_WINDOWS_SQL),
            (jobs.find_contamination, jobs_sql.CONTAINED_TEST_ITEMS_SQL),
        ]
    ],
)
def test_job_matches_reference_sql(outcome, sql):
    expected = run_sql(sql, f"{outcome.data_dir}/documents.parquet", outcome.data_dir)
    assert outcome.table.schema.types == expected.schema.types
    assert_same_rows(outcome.table, expected)


@pytest.mark.runs(jobs.score_quality, "sample")
def test_predicts_held_out_quality_labels(outcome):
    rows = outcome.frame.merge(read(outcome.data_dir, "labels")).query("held_out")
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() >= 0.9


@pytest.mark.runs(jobs.score_with_language_model, "tiny")
def test_both_language_models_score_every_document(outcome):
    rows = outcome.frame
    assert sorted(rows.doc_id) == sorted(read(outcome.data_dir, "documents").doc_id)
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    assert (rows.n_known == rows.n_tokens)[~rows.held_out].all()
    assert (rows.score < 0).all() and rows.score.corr(rows.base_score) > 0.9


@pytest.mark.runs(jobs.find_nearest_neighbours, "sample")
def test_nearest_neighbour_recall_on_sample_embeddings(outcome):
    embeddings = read(outcome.data_dir, "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    expected = {
        (query_id, neighbour_id)
        for query_id in range(0, len(vectors), 100)
        for neighbour_id in np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1)
        )[1:11]
    }
    actual = set(zip(outcome.frame.query_id, outcome.frame.vec_id, strict=True))
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    (),
    [
        pytest.param(id=job.__name__, marks=pytest.mark.runs(job, "blank"))
        for job in JOBS
    ],
)
def test_empty_input_returns_empty_result(outcome):
    assert len(outcome.table) == 0


@pytest.mark.parametrize(
    ("stage", "n_dropped"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [3, 0, 4, 0, 0])),
)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, blank_dir, stage, n_dropped
):
    docs = corpus.make_documents_df(spark, corpus.EDGE_CASE_ROWS).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    result = stored(stage(spark, docs, blank_dir))
    assert result.columns[: len(docs.columns)] == docs.columns
    assert result.count() == len(corpus.EDGE_CASE_ROWS) - n_dropped
    corpus.assert_extra_columns_preserved(result.collect())


def test_executor_code_unpickles_without_package_installed():
    executor_code = (
        buckets.Matcher,
        line_matching,
        quality.Norms,
        LanguageModel,
        neighbour_blocks,
    )
    script = "import pickle, sys; sys.modules['clickcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_code),
        check=True,
    )
