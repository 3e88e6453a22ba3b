"""The late-delivery model: exact splits, encoding, weights against a direct solve, metric laws."""

import numpy as np
import pytest
from ordergrid.plans import ml


def test_metrics_on_a_fixed_score(spark):
    # Made-up scores and labels: one row sits exactly on the threshold and counts as flagged.
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.2)], "is_late int, score double")
    cm = {(r.actual, r.predicted): r.count_or_rate for r in ml.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 1.0, (0, 1): 1.0, (1, 0): 1.0, (1, 1): 2.0, (None, None): 0.6}
    sweep = {r.threshold: r for r in ml.threshold_sweep(df, thresholds=[0.5, 0.95]).collect()}
    assert sweep[0.5].flagged == 3 and abs(sweep[0.5].precision - 2 / 3) < 1e-12
    assert sweep[0.95].flagged == 0 and sweep[0.95].precision == 0.0 and sweep[0.95].recall == 0.0
    report = {r.label: r for r in ml.classification_report(df).collect()}
    assert abs(report["late"].recall - 2 / 3) < 1e-12 and report["late"].support == 3
    assert abs(report["macro avg"].precision - (0.5 + 2 / 3) / 2) < 1e-12
