"""Prediction jobs: purchase models per tenant, scores, cooling-off and the ledger rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ledger, prediction as pr
from tillroll.plans import ledger_jobs
from tillroll.plans.ingest_jobs import INGEST_ORDER_UPLOAD_SQL, master_of
from tillroll.sources.scratch import Scratch
from tillroll.sources.tables import Tables

TODAY = "2019-07-01"
HORIZON_DAYS = 30
# Model parameters used when none are fitted or given (applied to every tenant).
BGNBD_DEFAULTS = {"r": 0.8, "alpha": 20.0, "a": 2.2, "b": 3.0}
GG_DEFAULTS = {"p": 6.25, "q": 3.74, "gamma": 15.44}


def transactions_of(spark, base):
    return pr.clean_transactions(master_of(spark, base))


def rfm_of(spark, base, reuse: bool = False):
    """RFM summary of the tables; ``reuse`` stores it (one row per customer) for jobs
    that read it several times, instead of recomputing it from the raw orders."""
    rfm = pr.rfm_summary(transactions_of(spark, base))
    return Scratch(spark).store("rfm", rfm) if reuse else rfm


def clean_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Master rows usable as purchase transactions."""
    return transactions_of(spark, base)


def rfm_summary(spark, base):
    """Per customer x, tx, t_obs and m, the inputs of the purchase models."""
    return rfm_of(spark, base)


def purchase_cycle(spark, base):
    """Average days between repeat purchases per customer."""
    return pr.purchase_cycle(rfm_of(spark, base))


def fit_bgnbd(spark, base):
    """Penalised ML fit of BG/NBD per tenant."""
    res = pr.fit_bgnbd(rfm_of(spark, base))
    return pr.fits_frame(spark, res, pr.BGNBD_PARAMS).drop("converged")


def fit_gamma_gamma(spark, base):
    """Penalised ML fit of Gamma-Gamma per tenant on returning customers."""
    res = pr.fit_gamma_gamma(rfm_of(spark, base))
    return pr.fits_frame(spark, res, pr.GG_PARAMS).drop("converged")


def backtest_purchase_model(spark, base, horizon: int = HORIZON_DAYS):
    """Forecasts for each tenant's last days, made from the days before them, beside the purchases that followed."""
    days = transactions_of(spark, base).groupBy(*pr.CUSTOMER, "day").agg(F.sum("amount").alias("amount"))
    return pr.backtest(Scratch(spark).store("days", days), horizon)


def expected_purchases(spark, base, params=None, horizon: int = HORIZON_DAYS):
    """Expected purchases per customer in the horizon under given BG/NBD parameters."""
    return pr.expected_purchases(rfm_of(spark, base), params or BGNBD_DEFAULTS, horizon)


def expected_value(spark, base, params=None):
    """Expected average transaction value per customer under given Gamma-Gamma parameters."""
    return pr.expected_value(rfm_of(spark, base), params or GG_DEFAULTS)


def _scores(rfm, bg, gg, horizon):
    return pr.scores(pr.expected_purchases(rfm, bg, horizon), pr.expected_value(rfm, gg))


def score_table(spark, base, bg=None, gg=None, horizon: int = HORIZON_DAYS):
    """Purchase probability (capped at one, as percent) and expected value, ranked per tenant."""
    rfm = rfm_of(spark, base, reuse=True)
    return pr.score_table(pr.expected_purchases(rfm, bg or BGNBD_DEFAULTS, horizon), pr.expected_value(rfm, gg or GG_DEFAULTS))


def cooling_off_split(spark, base, today: str = TODAY):
    """Customers held back by a future next-contact date versus those due."""
    cur = ledger.current_ledger(Tables(spark, base).contact_ledger)
    return ledger.cooling_off_split(rfm_of(spark, base), cur, today)


def next_contact_dates(spark, base, today: str = TODAY):
    """New earliest contact date of due customers: purchase cycle x engagement factor."""
    rfm = rfm_of(spark, base, reuse=True)
    cur = ledger.current_ledger(Tables(spark, base).contact_ledger)
    due = ledger.cooling_off_split(rfm, cur, today).filter(F.col("status") == "due")
    return ledger.next_contact_dates(due, pr.purchase_cycle(rfm), ledger.engagement_level(cur), today)


def refresh_ledger(spark, base, today: str = TODAY, keep_unmatched: bool = True,
                   current: DataFrame | None = None):
    """Ledger rewrite: due customers get their new date, the others keep theirs.
    ``current`` as in ``predict_next_purchase``."""
    rfm = rfm_of(spark, base, reuse=True)
    cur = current if current is not None else ledger.current_ledger(Tables(spark, base).contact_ledger)
    statuses = ledger.cooling_off_split(rfm, cur, today)
    due = statuses.filter(F.col("status") == "due")
    dates = ledger.next_contact_dates(due, pr.purchase_cycle(rfm), ledger.engagement_level(cur), today)
    return ledger.refresh_ledger(cur, statuses, dates, keep_unmatched)


def top_prospects(spark, base, today: str = TODAY, n: int = 100, horizon: int = HORIZON_DAYS, bg=None, gg=None):
    """The n due customers per tenant most likely to buy within the horizon."""
    rfm = rfm_of(spark, base, reuse=True)
    cur = ledger.current_ledger(Tables(spark, base).contact_ledger)
    statuses = ledger.cooling_off_split(rfm, cur, today)
    return pr.top_prospects(_scores(rfm, bg or BGNBD_DEFAULTS, gg or GG_DEFAULTS, horizon), statuses, n)


def predict_next_purchase(spark, base, today: str = TODAY, n: int = 100, horizon: int = HORIZON_DAYS,
                          current: DataFrame | None = None):
    """Fit both models per tenant, score the customers due for contact and list the top n.
    Tenants whose fit does not converge give no rows. ``current`` is the ledger state
    (tenant, phone, user_label, next_contact); by default the latest entries of the
    contact_ledger table."""
    rfm = rfm_of(spark, base, reuse=True)
    bg = pr.fits_frame(spark, pr.fit_bgnbd(rfm), pr.BGNBD_PARAMS).filter("converged")
    gg = pr.fits_frame(spark, pr.fit_gamma_gamma(rfm), pr.GG_PARAMS).filter("converged")
    bg = bg.join(gg.select("tenant"), "tenant", "left_semi")  # both fits are needed
    cur = current if current is not None else ledger.current_ledger(Tables(spark, base).contact_ledger)
    statuses = ledger.cooling_off_split(rfm, cur, today)
    scores = _scores(rfm, bg, gg, horizon)
    return pr.top_prospects(scores, statuses, n)


# --- SQL statements of the same results ------------------------------------------------

CLEAN_TRANSACTIONS_SQL = f"""
WITH m AS ({INGEST_ORDER_UPLOAD_SQL})
SELECT tenant, upload_id, line_no, phone,
  CAST(coalesce(CASE WHEN regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END,
                CASE WHEN regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%S') END) AS DATE) AS day,
  CAST(amount_text AS DOUBLE) AS amount
FROM m
WHERE phone IS NOT NULL AND buyer_name IS NOT NULL AND product_name IS NOT NULL AND date_text IS NOT NULL AND amount_text IS NOT NULL
  AND regexp_matches(amount_text, '^[0-9]+$') AND length(date_text) = 19 AND length(buyer_name) <= 10
  AND coalesce(CASE WHEN regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%S') END) IS NOT NULL
"""

RFM_SUMMARY_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}),
d AS (SELECT tenant, phone, day, sum(amount) AS amt FROM t GROUP BY ALL),
e AS (SELECT tenant, max(day) AS end_day FROM d GROUP BY tenant),
c AS (SELECT tenant, phone, count(*) AS k, min(day) AS first_day, max(day) AS last_day, sum(amt) AS total,
             arg_min(amt, day) AS first_amt FROM d GROUP BY tenant, phone)
SELECT c.tenant, c.phone, k - 1 AS x, CAST(last_day - first_day AS INTEGER) AS tx, CAST(end_day - first_day AS INTEGER) AS t_obs,
  CASE WHEN k > 1 THEN (total - first_amt) / (k - 1) ELSE 0.0 END AS m
FROM c JOIN e ON c.tenant = e.tenant
"""

PURCHASE_CYCLE_SQL = f"""
SELECT tenant, phone, CASE WHEN x > 0 THEN tx / x ELSE 0.0 END AS cycle FROM ({RFM_SUMMARY_SQL})
"""

_BG = BGNBD_DEFAULTS
# Direct series of 2F1(r+x, b+x; a+b+x-1; z) with log-gamma terms (independent of the
# transformed series used by the job).
EXPECTED_PURCHASES_SQL = f"""
WITH f AS ({RFM_SUMMARY_SQL}),
p AS (SELECT *, CAST({_BG['r']} AS DOUBLE) AS r, CAST({_BG['alpha']} AS DOUBLE) AS alpha, CAST({_BG['a']} AS DOUBLE) AS a,
             CAST({_BG['b']} AS DOUBLE) AS b FROM f),
s AS (SELECT p.*, 30.0 / (alpha + t_obs + 30.0) AS z, r + x AS s1, b + x AS s2, a + b + x - 1 AS s3 FROM p),
terms AS (SELECT tenant, phone, sum(exp(lgamma(s1 + k) - lgamma(s1) + lgamma(s2 + k) - lgamma(s2) - lgamma(s3 + k) + lgamma(s3)
                                       - lgamma(k + 1) + k * ln(z))) AS h
          FROM s, range(0, 1500) t(k) GROUP BY tenant, phone)
SELECT s.tenant, s.phone,
  (a + b + x - 1) / (a - 1) * (1 - pow((alpha + t_obs) / (alpha + t_obs + 30.0), r + x) * terms.h)
  / (1 + CASE WHEN x > 0 THEN a / (b + x - 1) * pow((alpha + t_obs) / (alpha + tx), r + x) ELSE 0 END) AS expected
FROM s JOIN terms ON s.tenant = terms.tenant AND s.phone = terms.phone
"""

_GG = GG_DEFAULTS
EXPECTED_VALUE_SQL = f"""
SELECT tenant, phone, CASE WHEN x > 0 AND m > 0
  THEN CAST({_GG['p']} AS DOUBLE) * (CAST({_GG['gamma']} AS DOUBLE) + m * x) / (CAST({_GG['p']} AS DOUBLE) * x + CAST({_GG['q']} AS DOUBLE) - 1)
  ELSE 0.0 END AS value FROM ({RFM_SUMMARY_SQL})
"""

SCORE_TABLE_SQL = f"""
WITH e AS ({EXPECTED_PURCHASES_SQL}), v AS ({EXPECTED_VALUE_SQL}),
s AS (SELECT e.tenant, e.phone, least(e.expected, 1.0) AS p_buy, coalesce(v.value, 0.0) AS avg_value
      FROM e LEFT JOIN v ON e.tenant = v.tenant AND e.phone = v.phone)
SELECT tenant, phone, p_buy, printf('%.2f%%', round_even(p_buy * 100, 2)) AS p_buy_text, avg_value,
  row_number() OVER (PARTITION BY tenant ORDER BY p_buy DESC, phone) AS rank FROM s
"""

_CURRENT_LEDGER = ledger_jobs.CURRENT_LEDGER_SQL

COOLING_OFF_SPLIT_SQL = f"""
WITH rfm AS ({RFM_SUMMARY_SQL}), cur AS ({_CURRENT_LEDGER})
SELECT r.tenant, r.phone,
  CASE WHEN EXISTS (SELECT 1 FROM cur c WHERE c.tenant = r.tenant AND c.phone = r.phone
                    AND c.next_contact >= DATE '{TODAY}') THEN 'held' ELSE 'due' END AS status
FROM rfm r
"""

NEXT_CONTACT_DATES_SQL = f"""
WITH st AS ({COOLING_OFF_SPLIT_SQL}), cyc AS ({PURCHASE_CYCLE_SQL}), lvl AS ({ledger_jobs.ENGAGEMENT_LEVEL_SQL}),
d AS (SELECT s.tenant, s.phone, CAST(round_even(coalesce(c.cycle, 0.0) * coalesce(l.factor, 0.0), 0) AS INTEGER) AS days
      FROM st s LEFT JOIN cyc c ON s.tenant = c.tenant AND s.phone = c.phone
      LEFT JOIN lvl l ON s.tenant = l.tenant AND s.phone = l.phone WHERE s.status = 'due')
SELECT tenant, phone, days, CASE WHEN days > 0 THEN CAST(DATE '{TODAY}' + days AS DATE) END AS next_contact FROM d
"""

REFRESH_LEDGER_SQL = f"""
WITH cur AS ({_CURRENT_LEDGER}), nd AS ({NEXT_CONTACT_DATES_SQL})
SELECT c.tenant, c.phone, c.user_label, coalesce(n.next_contact, c.next_contact) AS next_contact
FROM cur c LEFT JOIN nd n ON c.tenant = n.tenant AND c.phone = n.phone
"""

TOP_PROSPECTS_SQL = f"""
WITH sc AS ({SCORE_TABLE_SQL}), st AS ({COOLING_OFF_SPLIT_SQL}),
r AS (SELECT sc.tenant, sc.phone, sc.p_buy, sc.avg_value,
             row_number() OVER (PARTITION BY sc.tenant ORDER BY sc.p_buy DESC, sc.phone) AS rn
      FROM sc JOIN st ON sc.tenant = st.tenant AND sc.phone = st.phone WHERE st.status = 'due')
SELECT tenant, phone, p_buy, avg_value FROM r WHERE rn <= 100
"""
