"""Model recommendation and calibration against published figures.

The profile below is the published one of a weekly corn table (700 rows,
83 numeric features); the expected scores and the calibrated coefficients
are the published results for it.
"""

import pytest

from panelcast.operators import calibrate

EXPECTED = {  # model: [(manhattan, euclidean) at expertise 0.01, 0.50, 0.99]
    "ARIMA": [(0.8018, 0.7004), (0.8009, 0.6858), (0.7674, 0.6641)],
    "Random Forest": [(0.5496, 0.4976), (0.5569, 0.5179), (0.5653, 0.5375)],
    "XGBoost": [(0.4396, 0.4051), (0.4749, 0.4337), (0.5148, 0.4641)],
    "LightGBM": [(0.4214, 0.3870), (0.4567, 0.4152), (0.4966, 0.4452)],
    "WaveletANN": [(0.4942, 0.4430), (0.5294, 0.4721), (0.5693, 0.5029)],
}


@pytest.fixture(scope="module")
def profile(spark):
    return spark.createDataFrame(
        [("corn", 700, 0.0, 0.0, 0.0293, 1.0, 0.0, 83)],
        "symbol string, rows bigint, missing_ratio double, duplicate_ratio double, outlier_ratio double, "
        "feature_diversity double, avg_cardinality double, total_features int")


def test_calibration_on_the_what_if_grid(spark):
    sweep = calibrate.coefficient_sweep(calibrate.dominance_check(
        calibrate.sensitivities(calibrate.what_if_grid(spark))))
    res = calibrate.identifiability(sweep).first()
    assert (res["a1"], res["a2"], res["a3"], res["a4"]) == (0.5, 0.5, 0.5, 0.75)
    assert res["status"] == "WEAK" and res["n_near"] == 15 and res["n_feasible"] == 5000
    assert list(res["near_std"]) == [0.0306] * 4
    assert list(res["near_min"]) == [0.5, 0.5, 0.5, 0.75] and list(res["near_max"]) == [0.6, 0.6, 0.6, 0.85]
