import math

import numpy as np
import pytest

from orchard.plans import sensors
from conftest import assert_same_rows

CASES = [
    (sensors.sensor_ingest_alerts, sensors.SENSOR_INGEST_ALERTS_SQL),
    (sensors.sensor_daily_stats, sensors.SENSOR_DAILY_STATS_SQL),
    (sensors.sensor_consecutive_runs, sensors.SENSOR_CONSECUTIVE_RUNS_SQL),
    (sensors.sensor_moving_average, sensors.SENSOR_MOVING_AVERAGE_SQL),
    (sensors.sensor_iqr_outliers, sensors.SENSOR_IQR_OUTLIERS_SQL),
    (sensors.sensor_sigma_filter, sensors.SENSOR_SIGMA_FILTER_SQL),
    (sensors.sensor_correlation, sensors.SENSOR_CORRELATION_SQL),
    (sensors.sensor_kernel_density, sensors.SENSOR_KERNEL_DENSITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, fn, sql):
    assert_same_rows(fn(spark, base), duck, sql)


def _values(duck, m):
    return np.array([r[0] for r in duck.sql(f"SELECT {m} FROM sensor_readings WHERE {m} IS NOT NULL").fetchall()])


def test_ks_statistic_brute_force(spark, base, duck):
    got = {r.measure: r for r in sensors.sensor_ks_test(spark, base).collect()}
    for m in sensors.MEASURES:
        x = np.sort(_values(duck, m))
        n, mean, sd = len(x), x.mean(), x.std(ddof=1)
        cdf = np.array([0.5 * (1 + math.erf((v - mean) / (sd * math.sqrt(2)))) for v in x])
        i = np.arange(1, n + 1)
        d = max(np.max(i / n - cdf), np.max(cdf - (i - 1) / n))
        assert got[m].n == n and got[m].statistic == pytest.approx(d, rel=1e-9)
        assert 0.0 <= got[m].p_value <= 1.0


def test_principal_components_match_numpy(spark, base, duck):
    full = " AND ".join(f"{m} IS NOT NULL" for m in sensors.MEASURES)
    x = np.array(duck.sql(f"SELECT {', '.join(sensors.MEASURES)} FROM sensor_readings WHERE {full}").fetchall())
    ev = np.sort(np.linalg.eigvalsh(np.corrcoef(x, rowvar=False)))[::-1]
    got = sensors.sensor_principal_components(spark, base).orderBy("component").collect()
    assert [r.eigenvalue for r in got] == pytest.approx(list(ev), rel=1e-6)
    assert got[-1].cumulative == pytest.approx(1.0)


def test_online_linear_model_equals_batch_fit(spark, base, duck):
    full = " AND ".join(f"{m} IS NOT NULL" for m in sensors.MEASURES)
    feats = [m for m in sensors.MEASURES if m != "psi"]
    rows = np.array(duck.sql(f"SELECT {', '.join(feats)}, psi FROM sensor_readings WHERE {full}").fetchall())
    x = np.column_stack([np.ones(len(rows)), rows[:, :-1]])
    want = np.linalg.lstsq(x, rows[:, -1], rcond=None)[0]
    got = sensors.stream_linear_model(spark, base)
    last = got.agg({"batch_id": "max"}).first()[0]
    coef = {r.term: r.coefficient for r in got.where(got.batch_id == last).collect()}
    assert [coef[t] for t in ["intercept", *feats]] == pytest.approx(list(want), rel=1e-5, abs=1e-6)


def test_stream_kmeans_centres(spark, base):
    got = sensors.sensor_stream_kmeans(spark, base, k=3).collect()
    assert len(got) == 3 and sum(r.weight for r in got) > 0


def test_forward_fill_matches_sql(spark, base, duck):
    assert_same_rows(sensors.sensor_forward_fill(spark, base), duck, sensors.SENSOR_FORWARD_FILL_SQL)
