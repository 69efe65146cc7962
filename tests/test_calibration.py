"""Tests for score calibration, with a max-min reference implementation of isotonic regression."""

from __future__ import annotations

import numpy as np
import pytest

from clickcast.models.calibration import calibrate
from clickcast.plans.evaluation import calibrate_scores
from clickcast.runtime import create_small_df
from tests.support import rows_of

VALID_SCORES_SQL = """
SELECT DISTINCT model_name, usrid, rst, if(flag IN (0, 1), flag, NULL)
FROM outside_scores LEFT JOIN train_flg USING (usrid) WHERE isfinite(rst)
"""


def reference_isotonic_regression(
    buyer_counts: np.ndarray, user_counts: np.ndarray
) -> np.ndarray:
    """Fit point i as the max over start <= i of the min over end >= i of the pooled buyer rate."""
    fitted = np.zeros(len(user_counts))
    for start in range(len(user_counts)):
        rates = np.cumsum(buyer_counts[start:]) / np.cumsum(user_counts[start:])
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted


def test_model_without_labelled_users_is_not_calibrated(spark):
    rows = [(1, "a", 0.3), (2, "a", 0.9), (2, "b", 0.5)]
    scores_df = create_small_df(
        spark, rows, "usrid long, model_name string, rst double"
    )
    result_df = calibrate(
        scores_df, create_small_df(spark, [(1, 1)], "usrid long, flag int")
    )
    assert [row[-1] for row in rows_of(result_df)] == [1.0, 1.0, None]
