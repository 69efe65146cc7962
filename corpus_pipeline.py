"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. All but the last return the same columns as their input, so extra columns pass through.
Every stage handles empty tables, nulls, duplicate rows and texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm import pieces
from clickcast.llm.decontamination import drop_contaminated
from clickcast.llm.lines import remove_repeated_lines
from clickcast.llm.near_duplicates import drop_near_duplicates
from clickcast.llm.quality import fit_quality_model
from clickcast.llm.tables import read_table, read_trusted_ids
from clickcast.runtime import resolve_output_dir, spread
from clickcast.sources.documents import require_settings
from clickcast.sources.folders import write_atomic_if_absent

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    model = fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    return docs.filter(model.score("text") >= 0.5)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Rows whose text becomes empty are kept."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark test item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, adding or replacing ``token_ids``, ``n_tokens`` and ``round_trip``."""
    return pieces.with_tokens(docs, pieces.load_piece_model())


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode_documents),
]


def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, path: str) -> DataFrame:
    spark = docs.sparkSession
    write_atomic_if_absent(
        spark,
        path,
        lambda staging_path: stage(spark, docs, sf_dir).write.parquet(staging_path),
    )
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents, writing each result as Parquet for the next stage to read.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    folder = resolve_output_dir(spark, out_dir)
    require_settings(spark, folder, tables=sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _write_stage(stage, spread(docs, "doc_id"), sf_dir, f"{folder}/{name}")
    return docs
