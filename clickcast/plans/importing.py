"""Ingestion job that converts raw text files into the Parquet tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators.joins import union_with_tag
from clickcast.runtime import parallel_map_names, resolve_output_dir
from clickcast.schemas import LABELS, LINES, TABLES
from clickcast.sources import raw
from clickcast.sources.folders import list_dir, write_atomic_if_absent
from clickcast.sources.tables import read_table


def _read_raw_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    if TABLES[table] is LINES:
        return raw.read_lines(spark, path)
    if TABLES[table] is LABELS:
        return raw.read_label_tsv(spark, path)
    return raw.read_tsv(spark, path, TABLES[table])


def import_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert TSV exports into the Parquet input tables and return each table's row count.

    An export is a file or directory in ``data_dir`` named after its table, with any extension, e.g.
    ``train_log.csv``, or ``log_lines`` for a directory of delivered files. Tables that already
    exist in ``out_dir`` are skipped, so an interrupted import is safe to rerun.
    """
    source_paths = {
        name.partition(".")[0]: f"{data_dir}/{name}"
        for name in list_dir(spark, data_dir)
    }
    tables = [table for table in TABLES if table in source_paths]
    if not tables:
        raise FileNotFoundError(
            f"Nothing in {data_dir} is named after one of {', '.join(TABLES)}"
        )
    output_root = resolve_output_dir(spark, out_dir)

    def import_table(table: str) -> DataFrame:
        def write_parquet(path: str) -> None:
            _read_raw_table(spark, source_paths[table], table).write.parquet(path)

        write_atomic_if_absent(spark, f"{output_root}/{table}.parquet", write_parquet)
        return read_table(spark, output_root, table).selectExpr("count(*) AS n_rows")

    return union_with_tag(parallel_map_names(spark, import_table, tables), "table_name")
