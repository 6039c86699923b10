"""Purchase models: simulated customers with known parameters, series checks, laws."""

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import prediction as pr
from tillroll.operators.fitting import PenalisedFit
from tillroll.plans import prediction_jobs


def simulate_bgnbd(n, r, alpha, a, b, T, seed=1):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        lam = rng.gamma(r, 1.0 / alpha)
        p = rng.beta(a, b)
        t, x, tx = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam)
            if t > T:
                break
            x, tx = x + 1, t
            if rng.random() < p:
                break
        out.append(("t", f"c{i}", x, int(tx), int(T), 0.0))
    return out


def simulate_gg(n, p, q, gamma, seed=2):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        nu = rng.gamma(q, 1.0 / gamma)
        x = int(rng.integers(1, 8))
        m = float(rng.gamma(p, 1.0 / nu, size=x).mean())
        out.append(("t", f"c{i}", x, 0, 0, m))
    return out


SCHEMA = "tenant string, phone string, x bigint, tx int, t_obs int, m double"


def test_bgnbd_fit_recovers_simulated_parameters(spark):
    truth = {"r": 0.8, "alpha": 20.0, "a": 2.2, "b": 3.0}
    rfm = spark.createDataFrame(simulate_bgnbd(4000, T=100.0, **truth), SCHEMA)
    res = pr.fit_bgnbd(rfm, penalty=0.0)[0]
    assert res.converged
    # Likelihood at the estimate is at least as good as at the truth.
    fitter_truth = PenalisedFit(pr._fit_frame(rfm, ["x", "tx", "t_obs"]), "tenant", pr.BGNBD_PARAMS,
                                pr.bgnbd_loglik_np, 0.0)
    at_truth = fitter_truth._evaluate({("t", 0): np.log([truth[k] for k in pr.BGNBD_PARAMS])})[("t", 0)]
    assert res.objective <= at_truth + 1e-9
    assert abs(res.params["r"] / truth["r"] - 1) < 0.2
    assert abs(res.params["alpha"] / truth["alpha"] - 1) < 0.25


def test_gamma_gamma_fit_recovers_simulated_parameters(spark):
    truth = {"p": 6.0, "q": 4.0, "gamma": 15.0}
    rfm = spark.createDataFrame(simulate_gg(3000, **truth), SCHEMA)
    res = pr.fit_gamma_gamma(rfm, penalty=0.0)[0]
    assert res.converged
    for k in ("p", "q", "gamma"):
        assert abs(res.params[k] / truth[k] - 1) < 0.3, (k, res.params)


def _direct_expected(x, tx, T, t, r, alpha, a, b):
    z = t / (alpha + T + t)
    A, B, C = r + x, b + x, a + b + x - 1
    term, total = 1.0, 1.0
    for k in range(200000):
        term *= (A + k) * (B + k) / ((C + k) * (k + 1)) * z
        total += term
        if abs(term) < 1e-18 * total:
            break
    num = (a + b + x - 1) / (a - 1) * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * total)
    den = 1 + (a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x) if x > 0 else 0)
    return num / den


def test_expected_purchases_against_direct_series_and_monotone(spark):
    params = {"r": 0.8, "alpha": 20.0, "a": 2.2, "b": 3.0}
    cust = [("t", f"c{i}", x, tx, T, 0.0) for i, (x, tx, T) in enumerate(
        [(0, 0, 0), (0, 0, 300), (1, 5, 10), (3, 80, 100), (12, 400, 401), (40, 390, 400), (120, 700, 700)])]
    rfm = spark.createDataFrame(cust, SCHEMA)
    prev = None
    for horizon in (7, 30, 90, 365):
        got = {r.phone: r.expected for r in pr.expected_purchases(rfm, params, horizon).collect()}
        for _, phone, x, tx, T, _ in cust:
            ref = _direct_expected(x, tx, T, horizon, **params)
            assert abs(got[phone] - ref) <= 1e-8 * max(1.0, abs(ref)), (phone, horizon, got[phone], ref)
        if prev:
            assert all(got[k] >= prev[k] - 1e-12 for k in got)
        prev = got


def test_rfm_laws_on_tables(spark, data_root):
    rfm = prediction_jobs.rfm_summary(spark, os.path.join(data_root, "sf0.001"))
    bad = rfm.filter((F.col("tx") < 0) | (F.col("tx") > F.col("t_obs")) | ((F.col("x") == 0) & (F.col("tx") != 0))
                     | ((F.col("x") == 0) & (F.col("m") != 0)))
    assert rfm.count() > 0 and bad.count() == 0


def test_score_text_rounds_half_even(spark):
    e = spark.createDataFrame([("t", "a", 0.375), ("t", "b", 1.7), ("t", "c", 0.00125)], "tenant string, phone string, expected double")
    v = spark.createDataFrame([("t", "a", 10.0)], "tenant string, phone string, value double")
    got = {r.phone: (r.p_buy, r.p_buy_text, r.avg_value, r.rank) for r in pr.score_table(e, v).collect()}
    assert got == {"b": (1.0, "100.00%", 0.0, 1), "a": (0.375, "37.50%", 10.0, 2), "c": (0.00125, "0.12%", 0.0, 3)}


def test_expected_purchases_near_their_limits(spark):
    """Where the power series needs thousands of terms and more, as for tenants with hardly any repeat buyers."""
    cust = [("t", f"c{i}", x, tx, T, 0.0) for i, (x, tx, T) in enumerate([(0, 0, 0), (0, 0, 1), (1, 1, 1), (3, 2, 2), (0, 0, 200)])]
    rfm = spark.createDataFrame(cust, SCHEMA)
    for params in ({"r": 0.3, "alpha": 0.05, "a": 0.4, "b": 1.7}, {"r": 0.01, "alpha": 0.01, "a": 0.01, "b": 0.02},
                   {"r": 2.5, "alpha": 0.4, "a": 3.2, "b": 6.0}, {"r": 0.9, "alpha": 0.03, "a": 1e-5, "b": 2e-5}):
        got = {r.phone: r.expected for r in pr.expected_purchases(rfm, params, 30).collect()}
        for _, phone, x, tx, T, _ in cust:
            ref = _direct_expected(x, tx, T, 30, **params)
            assert abs(got[phone] - ref) <= 1e-7 * max(1.0, abs(ref)), (params, phone, got[phone], ref)
    # Without repeat buyers nobody is expected back, not even who bought on the last day.
    once = rfm.filter("x = 0")
    fits = pr.fits_frame(spark, pr.fit_bgnbd(once), pr.BGNBD_PARAMS)
    assert all(0 <= r.expected < 0.001 for r in pr.expected_purchases(once, fits, 30).collect())


def test_backtest_compares_forecast_and_purchases(spark):
    start = dt.date(2019, 1, 1)
    rng = random.Random(2)
    rows = [("t", f"p{i}", start + dt.timedelta(days=d), 1.0) for i in range(120)
            for d in sorted(rng.sample(range(rng.randrange(100), 181), rng.choice([1, 1, 2, 5])))]
    rows += [("t", "p0", start + dt.timedelta(days=180), 1.0)] * 2
    rows += [("once", f"q{i}", start + dt.timedelta(days=i), 1.0) for i in range(90)]  # no repeat buyers
    days = spark.createDataFrame(rows, "tenant string, phone string, day date, amount double")
    got = {(r.tenant, r.x): r for r in pr.backtest(days, 30).collect()}
    expected = Counter()
    for tenant, cut in (("t", start + dt.timedelta(days=150)), ("once", start + dt.timedelta(days=59))):
        for phone in {r[1] for r in rows if r[0] == tenant}:
            bought = {r[2] for r in rows if r[:2] == (tenant, phone)}
            before = sum(d <= cut for d in bought)
            if before:
                expected[tenant, before - 1, "customers"] += 1
                expected[tenant, before - 1, "actual"] += len(bought) - before
    assert {(*k, f): r[f] for k, r in got.items() for f in ("customers", "actual") if r[f]} == +expected
    assert got["once", 0].actual == 0 and 0 <= got["once", 0].expected < 1
    assert all(0 < r.expected < 3 * r.customers for k, r in got.items() if k[0] == "t")


def test_likelihoods_compute_each_purchase_count_once(monkeypatch):
    computed, log_gamma = [], pr.np_log_gamma
    monkeypatch.setattr(pr, "np_log_gamma", lambda z: computed.append(np.size(z)) or log_gamma(z))
    n, points = 1000, np.array([0.5, 1.0, 2.0])
    x = np.arange(n) % 4
    pr.bgnbd_loglik_np(pd.DataFrame({"x": x, "tx": x * 7, "t_obs": x * 7 + np.arange(n)}), dict.fromkeys(pr.BGNBD_PARAMS, points))
    pr.gg_loglik_np(pd.DataFrame({"x": x + 1, "m": np.arange(n) + 1.0}), dict.fromkeys(pr.GG_PARAMS, points))
    assert max(computed) == 4 * len(points)
