"""Customer-base analysis: who buys again, how soon and for how much.

Purchase frequency follows BG/NBD (Fader, Hardie & Lee 2005) and spend per purchase
Gamma-Gamma (Fader & Hardie 2013), both on the RFM summary of each customer:
x repeat purchase days, tx days between first and last purchase day, t_obs days
between first purchase day and the end of observation, m mean spend of repeat days.
All per-customer formulas are native column expressions; model fitting is distributed
(see ``fitting``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_iso_or_t_time
from tillroll.functions.special import hyp2f1, log_gamma, np_log_gamma, series_terms
from tillroll.operators.fitting import FitResult, PenalisedFit
from tillroll.functions.phones import is_digits
from tillroll.operators.indexing import ordered_index

CUSTOMER = ("tenant", "phone")
BGNBD_PARAMS = ("r", "alpha", "a", "b")
GG_PARAMS = ("p", "q", "gamma")
# Penalty coefficients of the two fits.
BGNBD_PENALTY = 0.01
GG_PENALTY = 0.001


def clean_transactions(master: DataFrame) -> DataFrame:
    """Master rows usable as purchases: all five fields present, amount plain digits,
    order time exactly 19 characters in an ISO layout, buyer name at most 10 characters."""
    date = F.col("date_text")
    parsed = parse_iso_or_t_time(date)
    ok = (F.col("phone").isNotNull() & F.col("buyer_name").isNotNull() & F.col("product_name").isNotNull()
          & date.isNotNull() & F.col("amount_text").isNotNull()
          & is_digits(F.col("amount_text")) & (F.length(date) == 19) & parsed.isNotNull()
          & (F.length("buyer_name") <= 10))
    return master.filter(ok).select("tenant", "upload_id", "line_no", "phone", F.to_date(parsed).alias("day"),
                                    F.col("amount_text").cast("double").alias("amount"))


def rfm_summary(transactions: DataFrame, end: str | DataFrame | None = None) -> DataFrame:
    """Per customer x, tx, t_obs and m. Several orders on one day form one purchase.
    The observation end is the tenant's latest day unless given, as one day or as a table of ``tenant`` and ``end``."""
    days = transactions.groupBy(*CUSTOMER, "day").agg(F.sum("amount").alias("_amt"))
    cust = days.groupBy(*CUSTOMER).agg(
        F.count(F.lit(1)).alias("_k"), F.min("day").alias("_first"), F.max("day").alias("_last"),
        F.sum("_amt").alias("_total"), F.min_by("_amt", "day").alias("_first_amt"))
    if end is None:
        ends = cust.groupBy("tenant").agg(F.max("_last").alias("_end"))
        cust = cust.join(ends, "tenant")
    elif isinstance(end, DataFrame):
        cust = cust.join(end.select("tenant", F.col("end").alias("_end")), "tenant")
    else:
        cust = cust.withColumn("_end", F.lit(end).cast("date"))
    x = (F.col("_k") - 1).cast("bigint")
    m = F.when(x > 0, (F.col("_total") - F.col("_first_amt")) / x).otherwise(F.lit(0.0))
    return cust.select(*CUSTOMER, x.alias("x"), F.datediff("_last", "_first").cast("int").alias("tx"),
                       F.datediff("_end", "_first").cast("int").alias("t_obs"), m.cast("double").alias("m"))


def purchase_cycle(rfm: DataFrame) -> DataFrame:
    """Average days between repeat purchases: tx / x, 0 without repeats."""
    return rfm.select(*CUSTOMER, F.when(F.col("x") > 0, F.col("tx") / F.col("x")).otherwise(F.lit(0.0))
                      .cast("double").alias("cycle"))


def _softplus(z: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def _per_count(fn, counts):
    """``fn`` of a column of purchase counts, computed once for each of the few distinct ones."""
    import numpy as np

    distinct, row = np.unique(counts, return_inverse=True)
    return fn(distinct[:, None])[row.ravel()]


def _log_sum(rows, trial):
    """log(trial + rows), computed once for each distinct trial value: most trial points share theirs."""
    import numpy as np

    distinct, point = np.unique(trial, return_inverse=True)
    return np.log(distinct[None, :] + rows)[:, point.ravel()]


def bgnbd_loglik_np(pdf, p):
    """Per-customer BG/NBD log-likelihood for a pandas batch (columns x, tx, t_obs) and
    arrays of trial parameters; returns a (rows x points) array. x is an integer, so
    the Beta/Gamma ratios are exact log-gamma differences."""
    import numpy as np

    x = pdf["x"].to_numpy(dtype=float)[:, None]
    tx = pdf["tx"].to_numpy(dtype=float)[:, None]
    t = pdf["t_obs"].to_numpy(dtype=float)[:, None]
    r, alpha, a, b = (np.asarray(p[n], dtype=float)[None, :] for n in BGNBD_PARAMS)
    log_t = _log_sum(t, alpha)
    ll = _per_count(lambda n: np_log_gamma(r + n) - np_log_gamma(r) + np_log_gamma(b + n) - np_log_gamma(b)
                    - np_log_gamma(a + b + n) + np_log_gamma(a + b) + r * np.log(alpha), x) - (r + x) * log_t
    back = x[:, 0] > 0  # only these customers bought again
    with np.errstate(divide="ignore", invalid="ignore"):
        log_tx = _log_sum(tx[back], alpha)
        z = _per_count(lambda n: np.log(a) - np.log(b + n - 1.0), x[back]) + (r + x[back]) * (log_t[back] - log_tx)
    ll[back] += np.logaddexp(0.0, z)
    return ll


def _expected_by_sum(r: Column, a: Column, b: Column, s: Column, t: Column) -> Column:
    """Expected purchases in ``t`` days of a customer still active, whose rate is Gamma(r, s)
    and whose dropout chance p is Beta(a, b): the mean of g(p) / p, g(p) = 1 - (1 + p t / s)^-r.

    k p + (g(1) - k) p^2, with k = r t / s, agrees with g at both ends and has a mean in closed
    form. What is left is smooth, so a sum over even steps of the logit of p gives it to
    rounding accuracy, also where a, b or s tend to 0 and the power series needs endless terms.
    """
    k, whole = r * t / s, -F.expm1(-r * F.log1p(t / s))
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    step, reach = 0.25, 36.0
    first = F.least(F.log(s / t), F.lit(0.0)) - reach

    def add(total, i):
        u = first + i * step
        log_p, log_q = -_softplus(-u), -_softplus(u)
        p = F.exp(log_p)
        rest = -F.expm1(-r * F.log1p(p * t / s)) - k * p - (whole - k) * p * p
        return total + rest * F.exp((a - 1) * log_p + b * log_q - log_beta)

    steps = F.sequence(F.lit(0), F.ceil((F.lit(reach) - first) / step).cast("int"))
    return k + (whole - k) * a / (a + b) + step * F.aggregate(steps, F.lit(0.0), add)


# Beyond this number of terms the sum above is used instead of the power series.
_MOST_TERMS = 400


def bgnbd_expected(p: Mapping[str, Column], x: Column, tx: Column, t_obs: Column, horizon: Column) -> Column:
    """E[purchases in the next ``horizon`` days | x, tx, T] under BG/NBD.

    Uses the Euler transform (1-z)^(r+x) 2F1(r+x, b+x; c; z) =
    (1-z)^(a-1) 2F1(c-r-x, c-b-x; c; z), c = a+b+x-1, which keeps the series small
    for customers with many purchases.
    """
    r, alpha, a, b = p["r"], p["alpha"], p["a"], p["b"]
    xd, T, t = x.cast("double"), t_obs.cast("double"), horizon.cast("double")
    c = a + b + xd - F.lit(1.0)
    z = t / (alpha + T + t)
    A, B = a + b - F.lit(1.0) - r, a - F.lit(1.0)
    terms = series_terms(A + B - c, z)
    series = hyp2f1(A, B, c, z, F.least(terms, F.lit(_MOST_TERMS)))
    num = F.when(terms <= _MOST_TERMS, (c / (a - F.lit(1.0))) * (F.lit(1.0) - F.pow(F.lit(1.0) - z, a - F.lit(1.0)) * series)
                 ).otherwise(_expected_by_sum(r + xd, a, b + xd, alpha + T, t))
    lz = F.log(a) - F.log(b + xd - F.lit(1.0)) + (r + xd) * (F.log(alpha + T) - F.log(alpha + tx.cast("double")))
    return F.when(x > 0, num * F.exp(-_softplus(lz))).otherwise(num)


def gg_loglik_np(pdf, p):
    """Per-customer Gamma-Gamma log-likelihood of mean spend m over x repeat days for a
    pandas batch (columns x, m) and arrays of trial parameters (rows x points)."""
    import numpy as np

    x = pdf["x"].to_numpy(dtype=float)[:, None]
    m = pdf["m"].to_numpy(dtype=float)[:, None]
    pp, q, g = (np.asarray(p[n], dtype=float)[None, :] for n in GG_PARAMS)
    px = pp * x
    ll = _per_count(lambda n: np_log_gamma(pp * n + q) - np_log_gamma(pp * n) - np_log_gamma(q) + q * np.log(g), x)
    return ll + (px - 1.0) * np.log(m) + px * np.log(x) - (px + q) * _log_sum(x * m, g)


def _param_cols(df: DataFrame, params, names) -> tuple[DataFrame, dict[str, Column]]:
    """Attach model parameters: a mapping applies to every tenant, a DataFrame
    (tenant + parameter columns, one row per tenant) is joined per tenant."""
    if isinstance(params, DataFrame):
        j = df.join(params.select("tenant", *[F.col(n).alias(f"_p_{n}") for n in names]), "tenant")
        return j, {n: F.col(f"_p_{n}") for n in names}
    return df, {n: F.lit(float(params[n])) for n in names}


def expected_purchases(rfm: DataFrame, params, horizon: int = 30) -> DataFrame:
    """Expected purchases of each customer in the next ``horizon`` days."""
    df, p = _param_cols(rfm, params, BGNBD_PARAMS)
    e = bgnbd_expected(p, F.col("x"), F.col("tx"), F.col("t_obs"), F.lit(float(horizon)))
    return df.select(*CUSTOMER, e.alias("expected"))


def expected_value(rfm: DataFrame, params) -> DataFrame:
    """Expected average transaction value: p (gamma + m x) / (p x + q - 1) for returning
    customers with spend, else 0."""
    df, p = _param_cols(rfm, params, GG_PARAMS)
    v = p["p"] * (p["gamma"] + F.col("m") * F.col("x")) / (p["p"] * F.col("x") + p["q"] - F.lit(1.0))
    return df.select(*CUSTOMER, F.when((F.col("x") > 0) & (F.col("m") > 0), v).otherwise(F.lit(0.0))
                     .cast("double").alias("value"))


def scores(expected: DataFrame, value: DataFrame) -> DataFrame:
    """Purchase probability capped at one, as percent text, with expected value."""
    j = expected.join(value, list(CUSTOMER), "left")
    p_buy = F.least(F.col("expected"), F.lit(1.0))
    return j.select(*CUSTOMER, p_buy.alias("p_buy"),
                    F.format_string("%.2f%%", F.bround(p_buy * F.lit(100.0), 2)).alias("p_buy_text"),
                    F.coalesce(F.col("value"), F.lit(0.0)).alias("avg_value"))


def score_table(expected: DataFrame, value: DataFrame) -> DataFrame:
    """``scores`` with each customer's rank in its tenant, by probability descending, ties by phone."""
    ranked = ordered_index(scores(expected, value), [F.col("p_buy").desc_nulls_last(), F.col("phone").asc()], group=["tenant"])
    return ranked.select(*CUSTOMER, "p_buy", "p_buy_text", "avg_value", (F.col("position") + 1).alias("rank"))


def top_prospects(scores: DataFrame, statuses: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` due customers per tenant with the highest purchase probability (ties
    by phone).

    Written as ``row_number() <= n`` over the tenant, which Spark plans as a partial
    top-n in every task before the shuffle (WindowGroupLimit): at most n rows per task
    and tenant cross the network, however many customers a tenant has."""
    due = statuses.filter(F.col("status") == "due").select(*CUSTOMER)
    cand = scores.join(due, list(CUSTOMER), "left_semi")
    w = Window.partitionBy("tenant").orderBy(F.col("p_buy").desc_nulls_last(), F.col("phone").asc())
    return cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select(
        *CUSTOMER, "p_buy", "avg_value")


def _fit_frame(rows: DataFrame, features: list[str]) -> DataFrame:
    """Customers grouped by identical model inputs (a weight n per distinct input)."""
    return rows.groupBy("tenant", *features).agg(F.count(F.lit(1)).alias("n"))


def fit_bgnbd(rfm: DataFrame, penalty: float = BGNBD_PENALTY, max_iter: int = 80):
    """Per tenant penalised ML estimate of (r, alpha, a, b); returns a list of FitResult.

    Where nobody bought twice, all parameters tend to 0, r the fastest: the best model is that nobody comes back.
    """
    data = _fit_frame(rfm, ["x", "tx", "t_obs"]).persist(StorageLevel.MEMORY_AND_DISK)
    tenants = data.groupBy("tenant").agg(F.sum("n").alias("c"), F.max("x").alias("most")).collect()
    counts = {r["tenant"]: r["c"] for r in tenants if r["most"] > 0}
    limit = dict(zip(BGNBD_PARAMS, (1e-12, 1e-6, 1e-6, 1e-6)))
    never = [FitResult(r["tenant"], limit, 0.0, r["c"], True) for r in tenants if r["most"] == 0]
    # a and b often run to 0 (a boundary optimum): long steps reach it sooner.
    fitter = PenalisedFit(data, "tenant", BGNBD_PARAMS, bgnbd_loglik_np, penalty,
                          start=[1.0, 1.0, 1.0, 1.0], max_iter=max_iter, max_step=5.0)
    fits = fitter.fit(sorted(counts), counts) if counts else []
    data.unpersist()
    return fits + never


def fit_gamma_gamma(rfm: DataFrame, penalty: float = GG_PENALTY, max_iter: int = 80):
    """Per tenant penalised ML estimate of (p, q, gamma) on returning customers with spend."""
    returning = rfm.filter((F.col("x") > 0) & (F.col("m") > 0))
    data = _fit_frame(returning, ["x", "m"]).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["tenant"]: r["c"] for r in data.groupBy("tenant").agg(F.sum("n").alias("c")).collect()}
    fitter = PenalisedFit(data, "tenant", GG_PARAMS, gg_loglik_np, penalty,
                          start=[1.0, 1.0, 1.0], max_iter=max_iter)
    fits = fitter.fit(sorted(counts), counts)
    data.unpersist()
    return fits


def backtest(transactions: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast each tenant's last ``horizon`` days from the days before, and compare with what was bought.

    One row per tenant and number x of repeat purchase days before the cut: the customers with it, the
    purchase days that they had after the cut, and the sum of their forecasts. Customers first seen after
    the cut don't count. ``transactions`` is read several times; store it if it is costly.
    """
    cuts = transactions.groupBy("tenant").agg(F.date_sub(F.max("day"), horizon).alias("end"))
    dated = transactions.join(cuts, "tenant")
    rfm = rfm_summary(dated.filter(F.col("day") <= F.col("end")).drop("end"), cuts)
    params = fits_frame(transactions.sparkSession, fit_bgnbd(rfm), BGNBD_PARAMS)
    later = (dated.filter(F.col("day") > F.col("end")).select(*CUSTOMER, "day").distinct()
             .groupBy(*CUSTOMER).agg(F.count(F.lit(1)).alias("bought")))
    return (rfm.select(*CUSTOMER, "x").join(expected_purchases(rfm, params, horizon), list(CUSTOMER))
            .join(later, list(CUSTOMER), "left").groupBy("tenant", "x")
            .agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("bought"), F.lit(0)).alias("actual"),
                 F.sum("expected").alias("expected")))


def fits_frame(spark, results, names) -> DataFrame:
    """Fit results as a DataFrame (tenant, params..., customers, objective, converged)."""
    rows = [(r.group, *[r.params[n] for n in names], int(r.customers), float(r.objective), bool(r.converged))
            for r in results]
    schema = ("tenant string, " + ", ".join(f"{n} double" for n in names)
              + ", customers bigint, objective double, converged boolean")
    return spark.createDataFrame(rows, schema)
