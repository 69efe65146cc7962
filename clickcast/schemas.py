"""Input table schemas and profile column groups."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POPULATIONS = ("train", "test")

# A profile has thirty anonymized attributes, three of which are categorical.
ATTRIBUTES = tuple(f"v{number}" for number in range(1, 31))
CATEGORICAL = ("v2", "v4", "v5")
NUMERIC = tuple(name for name in ATTRIBUTES if name not in CATEGORICAL)

# Raw attributes retained alongside rank features and selected feature crosses, respectively.
RAW_COLUMNS_WITH_RANKS = tuple(name for name in NUMERIC if name not in ("v3", "v6"))
RAW_COLUMNS_WITH_CROSSES = tuple(name for name in NUMERIC if name != "v3")

# Fill value for missing features, used in both training and scoring.
MISSING = -999


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


LOG = _schema(
    usrid=LongType(),
    evt_lbl=StringType(),
    occ_tim=TimestampNTZType(),
    tch_typ=StringType(),
)
CLEAN_LOG = _schema(
    usrid=LongType(),
    **dict.fromkeys(("evt_lbl", "s1", "s2", "s3"), StringType()),
    **dict.fromkeys(("day", "is_weekend", "is_wednesday"), IntegerType()),
    occ_tim=TimestampNTZType(),
    tch_typ=StringType(),
)
PROFILES = _schema(usrid=LongType(), **dict.fromkeys(ATTRIBUTES, DoubleType()))
LABELS = _schema(usrid=LongType(), flag=IntegerType())
LINES = _schema(file_id=LongType(), line_no=LongType(), line=StringType())
SCORES = _schema(usrid=LongType(), model_name=StringType(), rst=DoubleType())
CURVES = _schema(
    run_id=LongType(), fold=IntegerType(), round_no=IntegerType(), auc=DoubleType()
)
IMPORTANCE = _schema(
    list_name=StringType(), feature_name=StringType(), score=LongType()
)

TABLES = {
    "train_log": LOG,
    "test_log": LOG,
    "train_agg": PROFILES,
    "test_agg": PROFILES,
    "train_flg": LABELS,
    "next_log": LOG,
    "next_agg": PROFILES,
    "next_flg": LABELS,
    "log_lines": LINES,
    "agg_lines": LINES,
    "flg_lines": LINES,
    "outside_scores": SCORES,
    "outside_curves": CURVES,
    "outside_importance": IMPORTANCE,
}
