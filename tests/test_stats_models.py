"""Statistics and models: exact checks where a closed form exists, quality
bars and reload checks otherwise."""

import glob
import hashlib
import os
import struct

import numpy as np
import pandas as pd

from quarry.plans import demand as D
from quarry.plans import weblog as W
from quarry.plans import weblog_sql
from quarry.session import storage_root
from tests.oracle import duck


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_approx_visitors_within_bounds(spark, sf001):
    exact = duck(sf001, weblog_sql.DAILY_UNIQUE_VISITORS_SQL)
    got = W.run_approx_daily_visitors(spark, sf001).toPandas()
    m = exact.merge(got, on=["day", "cms_type"])
    assert len(m) == len(exact) == len(got)
    small = m.visitors < 100
    assert (m.visitors_approx[small] == m.visitors[small]).all()
    assert ((m.visitors_approx - m.visitors).abs() <= 0.1 * m.visitors).all()
    assert (m.visits_x == m.visits_y).all()


def test_traffic_quantiles_rank_tolerance(spark, sf001):
    visits = duck(sf001, weblog_sql.ACCESS_LOG_CLEAN_SQL)
    for r in W.run_traffic_quantiles(spark, sf001).collect():
        vals = np.sort(visits[visits.cms_type == r.cms_type].traffic.to_numpy())
        n = len(vals)
        assert n == r.n
        for p, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            target = int(np.ceil(p * n))
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_bootstrap_close_to_standard_error(spark, sf001):
    lab = _pd(sf001, "rental_hours").dropna(subset=["count"])
    for r in D.run_demand_bootstrap(spark, sf001).collect():
        g = lab[lab.station_id == r.station_id]["count"]
        assert r.n == len(g) and abs(r.mean - g.mean()) < 1e-9
        if len(g) >= 30:
            se = g.std(ddof=1) / np.sqrt(len(g))
            assert abs(r.se - se) <= 0.25 * se


def test_collinearity_matches_numpy(spark, sf001):
    x = _pd(sf001, "rental_hours")[D.WEATHER].to_numpy(float)
    want = np.diag(np.linalg.inv(np.corrcoef(x, rowvar=False)))
    got = {r.feature: r.vif for r in D.run_demand_collinearity(spark, sf001).collect()}
    assert np.allclose([got[f] for f in D.WEATHER], want, rtol=1e-8)


def test_poisson_glm_matches_irls(spark, sf001):
    feats = ["temp", "humidity", "windspeed", "workingday", "weather"]
    lab = _pd(sf001, "rental_hours").dropna(subset=["count"])
    x = np.column_stack([np.ones(len(lab)), lab[feats].to_numpy(float)])
    y = lab["count"].to_numpy(float)
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(y.mean())
    for _ in range(100):
        mu = np.exp(x @ beta)
        beta = beta + np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (y - mu))
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * np.exp(x @ beta)[:, None]))))
    got = {r.term: r for r in D.run_demand_glm(spark, sf001).collect()}
    names = ["(Intercept)", *feats]
    assert np.allclose([got[n].coefficient for n in names], beta, rtol=1e-5, atol=1e-8)
    assert np.allclose([got[n].std_error for n in names], se, rtol=1e-4)


def _latest(spark, job, part):
    paths = glob.glob(f"{storage_root(spark)}/quarry/*/runs/{job}/*/{part}")
    return max(paths, key=os.path.getmtime)


def test_forecast_beats_mean(spark, sf001):
    out = D.run_demand_forecast(spark, sf001).toPandas()
    hours = _pd(sf001, "rental_hours")
    assert len(out) == hours["count"].isna().sum() and (out.forecast >= 0).all()
    m = pd.read_parquet(_latest(spark, "demand_forecast", "metrics"))
    assert m.rmsle[0] < m.mean_baseline_rmsle[0]


def test_ridge_path_starts_at_least_squares(spark, sf001):
    got = D.run_demand_ridge_path(spark, sf001).toPandas()
    lab = _pd(sf001, "rental_hours").dropna(subset=["count"])
    lab = lab[lab.datetime.dt.day != 19]
    x = np.column_stack([np.ones(len(lab)), lab[D.PATH_FEATURES].to_numpy(float)])
    beta = np.linalg.lstsq(x, lab["count"].to_numpy(float), rcond=None)[0]
    for penalty in ("ridge", "lasso"):
        ols = got[(got.penalty == penalty) & (got.alpha == 0.0)].set_index("term").coefficient
        assert np.allclose([ols[t] for t in ["(Intercept)", *D.PATH_FEATURES]], beta, rtol=1e-4, atol=1e-6)
    ridge = got[(got.penalty == "ridge") & (got.term != "(Intercept)")]
    norms = ridge.groupby("alpha").coefficient.apply(lambda c: float((c ** 2).sum())).sort_index().to_numpy()
    assert (np.diff(norms) <= 1e-9).all()
