"""Tests for job input and output files. All unusual strings are synthetic test data."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from clickcast.operators import encoding
from clickcast.plans import activity, cleaning, evaluation, inputs
from clickcast.plans.importing import import_raw_files
from clickcast.runtime import create_small_df
from clickcast.schemas import LOG
from clickcast.sources import raw
from clickcast.sources.delimited import read_csv, read_scores, materialize_csv
from clickcast.sources.tables import SchemaError, read_table
from tests import datasets
from tests.support import assert_same_rows, rows_of


def read_header(folder: Path, delimiter: str = ",") -> list[str]:
    (header,) = {part.read_text().partition("\n")[0] for part in folder.glob("part-*")}
    return header.split(delimiter)


def read_records(folder: Path) -> list[dict[str, str]]:
    records = []
    for part in folder.glob("part-*"):
        with part.open(newline="") as file:
            records.extend(csv.DictReader(file))
    return records


TEXT_STRATEGY = st.text(
    st.sampled_from(' ,"\\\r\n\t#a') | st.characters(codec="utf-8"), max_size=6
)
ROW_STRATEGY = st.tuples(
    *[
        st.none() | strategy
        for strategy in (TEXT_STRATEGY, st.floats(allow_nan=False), st.datetimes())
    ]
)


@given(st.lists(ROW_STRATEGY, max_size=40))
@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    input_df = create_small_df(
        spark, rows, "text string, number double, time timestamp_ntz"
    )
    csv_df = materialize_csv(input_df, str(tmp_path_factory.mktemp("csv") / "table"))
    assert rows_of(csv_df) == rows_of(input_df)
    assert csv_df.count() == len(rows)


def test_read_csv_infers_types_or_validates_header_against_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("usrid,rst\n1,0.5\n2,\n")
    assert rows_of(read_csv(spark, str(tmp_path))) == [(1, 0.5), (2, None)]
    swapped_schema = create_small_df(spark, [], "rst double, usrid double").schema
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), swapped_schema).collect()


def test_click_log_csv_is_splittable(spark, tiny_dir, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "20k")
    log_df = read_table(spark, tiny_dir, "train_log")
    csv_df = materialize_csv(log_df.coalesce(1), str(tmp_path / "log"))
    assert len(csv_df.inputFiles()) == 1 and csv_df.rdd.getNumPartitions() > 4
    assert_same_rows(csv_df, log_df)


@pytest.mark.parametrize("job", [cleaning.clean_both_logs])
def test_writes_all_train_and_test_rows(spark, tiny_dir, tmp_path, job):
    result_df = job(spark, tiny_dir, str(tmp_path))
    assert read_header(tmp_path / "train") == read_header(tmp_path / "test")
    for name in "train", "test":
        expected_ids = [
            row.usrid
            for row in result_df.filter(result_df.population == name).collect()
        ]
        written_ids = [
            record["usrid"] or "None" for record in read_records(tmp_path / name)
        ]
        assert sorted(written_ids) == sorted(map(str, expected_ids))


def test_schema_error_lists_mismatched_and_missing_columns(spark, tmp_path):
    data_dir = datasets.write(tmp_path, {})
    pq.write_table(pa.table({"usrid": ["1"]}), tmp_path / "train_flg.parquet")
    message = "train_flg .* usrid is string but must be bigint; column flag is missing"
    with pytest.raises(SchemaError, match=message):
        cleaning.check_input_integrity(spark, data_dir)


def test_job_does_not_overwrite_existing_output(spark, tiny_dir, tmp_path):
    (tmp_path / "scores").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        evaluation.blend_scores(spark, tiny_dir, str(tmp_path))


@given(st.sets(st.text("aA_5f0 .", min_size=1, max_size=5)))
@settings(database=None)
def test_module_column_names_are_unique_ignoring_case(codes):
    assert len({encoding.module_column(code).lower() for code in codes}) == len(codes)


def test_oversized_vocabulary_raises_instead_of_truncating(spark, tiny_dir):
    spark = spark.newSession()
    spark.conf.set(encoding.MAX_VOCABULARY_SETTING, 3)
    with pytest.raises(ValueError, match="more than 3 level-1 module codes"):
        activity.activity_features(spark, tiny_dir)


def test_model_input_report_matches_output_row_and_column_counts(
    spark, tiny_dir, tmp_path
):
    inputs.build_model_input(spark, tiny_dir, str(tmp_path))
    assert read_header(tmp_path / "input" / "train") == read_header(
        tmp_path / "input" / "test"
    )
    report = read_records(tmp_path / "report")
    assert len(report) == 6
    for record in report:
        table_dir = tmp_path / record["table_name"] / record["population"]
        assert int(record["n_rows"]) == len(read_records(table_dir))
        assert int(record["n_columns"]) == len(read_header(table_dir))


def test_scores_file_is_tab_separated(spark, tiny_dir, tmp_path):
    blended_df = evaluation.blend_scores(spark, tiny_dir, str(tmp_path))
    assert read_header(tmp_path / "scores", "\t") == ["USRID", "RST"]
    assert rows_of(read_scores(spark, str(tmp_path / "scores"))) == rows_of(
        blended_df.drop("n_models")
    )


def test_imports_raw_exports_as_input_tables(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    (exports_dir / "flg_lines").mkdir(parents=True)
    (exports_dir / "flg_lines" / "late-12.tsv").write_text("a\tb\n3\t1\n")
    (exports_dir / "train_flg.csv").write_text("who\twave\tbought\n1\tx\t0\n2\ty\t1\n")
    time = datetime(2018, 3, 11, 2, 30)
    (exports_dir / "train_log.csv").write_text(
        f'OCC_TIM\tUSRID\tEVT_LBL\tTCH_TYP\n{time}\t1\t"a-b\t\n'
    )
    tables_dir = str(tmp_path / "tables")
    counts_df = import_raw_files(spark, str(exports_dir), tables_dir)
    assert rows_of(counts_df) == [("flg_lines", 2), ("train_flg", 2), ("train_log", 1)]
    assert rows_of(read_table(spark, tables_dir, "train_log")) == [
        (1, '"a-b', time, None)
    ]
    assert rows_of(read_table(spark, tables_dir, "train_flg")) == [(1, 0), (2, 1)]
    assert rows_of(read_table(spark, tables_dir, "flg_lines")) == [
        (12, 1, "a\tb"),
        (12, 2, "3\t1"),
    ]


@pytest.mark.parametrize("line", ["1\ta-b-c", "x\ta-b-c\t2018-03-01 00:00:00\t0"])
def test_read_tsv_raises_on_malformed_row(spark, tmp_path, line):
    (tmp_path / "log.tsv").write_text(f"{datasets.CLICK_HEADER}\n{line}\n")
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="MALFORMED|CAST_INVALID_INPUT"
    ):
        raw.read_tsv(spark, str(tmp_path), LOG).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 500)
    files = {9: [f"line {n}\r" if n % 7 else "" for n in range(400)], 10: ["only"]}
    for file_id, lines in files.items():
        (tmp_path / f"{file_id}.tsv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    expected = [
        row
        for file_id, lines in files.items()
        for row in datasets.make_file_rows(file_id, *lines)
    ]
    assert rows_of(raw.read_lines(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("names", [["late.tsv"], ["a1.tsv", "b1.tsv"]])
def test_read_lines_raises_on_missing_or_duplicate_file_id(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).write_text("header\n")
    with pytest.raises(PySparkException, match="No number of its own"):
        raw.read_lines(spark, str(tmp_path)).collect()
