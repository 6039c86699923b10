"""Penalised maximum likelihood per group (tenant), distributed over the customers.

The data stay on the executors: every objective evaluation is one Spark job in which
each task scores its rows for all trial points with a vectorised numpy kernel
(``mapInPandas``) and the per-(tenant, point) partial sums are combined by an
aggregate. The driver only holds, per tenant, a few parameters and the trial points of
the next step, so driver state grows with the number of tenants, never with the data.

Method: damped Newton (Levenberg-Marquardt) in log-parameter space. One job evaluates,
for every active tenant, a finite-difference stencil around its candidate point: the
centre decides acceptance, the rest give gradient and Hessian for the next step.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


# Parameters are searched in log space within [1e-8, 1e8].
LOG_LOWER, LOG_UPPER = math.log(1e-8), math.log(1e8)


@dataclass
class FitResult:
    group: str
    params: dict[str, float]
    objective: float
    customers: int
    converged: bool
    iterations: int = 0


def _ship_kernel(fn) -> None:
    """Send the likelihood kernel (and the modules it uses from this package) to the
    Python workers by value, so the fit also runs where the package is not installed
    on the executors."""
    import sys

    from pyspark import cloudpickle

    for name in {fn.__module__, __name__, "tillroll.functions.special"}:
        module = sys.modules.get(name)
        if module is not None and name.startswith("tillroll"):
            try:
                cloudpickle.register_pickle_by_value(module)
            except ValueError:
                pass


def _stencil(theta: np.ndarray, h: float) -> list[np.ndarray]:
    d = len(theta)
    pts = [theta.copy()]
    for i in range(d):
        for s in (1, -1):
            p = theta.copy(); p[i] += s * h; pts.append(p)
    for i, j in itertools.combinations(range(d), 2):
        for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
            p = theta.copy(); p[i] += si * h; p[j] += sj * h; pts.append(p)
    return pts


def _derivatives(vals: Sequence[float], d: int, h: float):
    f0 = vals[0]
    g = np.zeros(d)
    H = np.zeros((d, d))
    for i in range(d):
        fp, fm = vals[1 + 2 * i], vals[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        H[i, i] = (fp - 2 * f0 + fm) / (h * h)
    k = 1 + 2 * d
    for i, j in itertools.combinations(range(d), 2):
        fpp, fpm, fmp, fmm = vals[k:k + 4]
        k += 4
        H[i, j] = H[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
    return f0, g, H


class PenalisedFit:
    """Minimise, per group, mean(-ll) + penalty * sum(params^2) with params > 0.

    ``data`` holds the model inputs with one row per distinct input and a weight column
    ``n`` (customers with those inputs). ``loglik(pdf, params)`` returns a (rows x
    points) numpy array of log-likelihoods for a pandas batch and a dict of parameter
    arrays (one entry per trial point).
    """

    def __init__(self, data: DataFrame, group: str, names: Sequence[str],
                 loglik: Callable[[pd.DataFrame, dict[str, np.ndarray]], np.ndarray], penalty: float,
                 start: Sequence[float] | None = None, step: float = 1e-4, max_iter: int = 60,
                 tol: float = 1e-10, max_step: float = 2.0):
        # Every evaluation is a new small job over ``data``: cut the lineage once, into
        # the cluster's shared checkpoint folder so a lost executor costs nothing.
        checkpoint_dir(data.sparkSession)
        # Dealt out in order, so that there are no more tasks than the data need, and each scores long
        # stretches of few groups instead of a piece of every group.
        self.data = data.repartitionByRange(*data.columns).sortWithinPartitions(group).checkpoint(eager=True)
        self.group = group
        self.names = list(names)
        self.loglik = loglik
        self.penalty = penalty
        self.start = np.log(np.array(start if start is not None else [1.0] * len(self.names), dtype=float))
        self.h = step
        self.max_step = max_step  # largest move of one step in log space
        self.max_iter = max_iter
        self.tol = tol

    def _evaluate(self, points: dict[tuple[str, int], np.ndarray]) -> dict[tuple[str, int], float]:
        """Objective at every (group, point id) in one Spark job."""
        _ship_kernel(self.loglik)
        group, names, loglik = self.group, self.names, self.loglik
        per_group: dict[str, tuple[list[int], np.ndarray]] = {}
        for (g, pid), theta in points.items():
            ids, rows = per_group.setdefault(g, ([], []))
            ids.append(pid)
            rows.append(np.exp(theta))
        plan = {g: (ids, np.array(rows)) for g, (ids, rows) in per_group.items()}

        def score(batches):
            for pdf in batches:
                out = []
                for g, sub in pdf.groupby(group, sort=False):
                    if g not in plan:
                        continue
                    ids, params = plan[g]
                    ll = loglik(sub, {n: params[:, j] for j, n in enumerate(names)})
                    w = sub["n"].to_numpy(dtype=float)
                    sums = w @ ll
                    total = float(w.sum())
                    out.extend((g, pid, float(s), total) for pid, s in zip(ids, sums))
                yield pd.DataFrame(out, columns=[group, "_pid", "_ll", "_n"])

        schema = f"{group} string, _pid int, _ll double, _n double"
        agg = (self.data.mapInPandas(score, schema)
               .groupBy(group, "_pid").agg(F.sum("_ll").alias("_ll"), F.sum("_n").alias("_n")))
        out = {}
        for r in agg.collect():
            theta = points[(r[group], r["_pid"])]
            val = -r["_ll"] / r["_n"] + self.penalty * float(np.sum(np.exp(2 * theta)))
            out[(r[group], r["_pid"])] = val if math.isfinite(val) else float("inf")
        return out

    def _step(self, theta: np.ndarray, g: np.ndarray, H: np.ndarray, mu: float) -> np.ndarray:
        """Damped Newton step; coordinates resting on the lower bound that the gradient
        pushes further down are held there (projected Newton), so a parameter whose
        optimum is 0 does not slow the others down."""
        free = ~((theta <= LOG_LOWER + 1e-9) & (g > 0))
        s = np.zeros_like(theta)
        if free.any():
            Hf, gf = H[np.ix_(free, free)], g[free]
            w, V = np.linalg.eigh(Hf)
            scale = max(float(np.abs(w).max()), 1e-12)
            w = np.maximum(w, 1e-10 * scale) + mu * scale
            s[free] = -V @ ((V.T @ gf) / w)
        norm = float(np.linalg.norm(s))
        s = s * (self.max_step / norm) if norm > self.max_step else s
        return np.clip(theta + s, LOG_LOWER, LOG_UPPER) - theta

    def fit(self, groups: Sequence[str], counts: dict[str, int]) -> list[FitResult]:
        d, h = len(self.names), self.h
        n_pts = 1 + 2 * d + 2 * d * (d - 1)
        theta = {g: self.start.copy() for g in groups}
        f = {g: float("inf") for g in groups}
        grad, hess = {}, {}
        mu = {g: 1e-3 for g in groups}
        cand = {g: self.start.copy() for g in groups}
        status: dict[str, bool] = {}
        flat = {g: 0 for g in groups}
        iters = {g: 0 for g in groups}
        active = set(groups)
        for _ in range(self.max_iter):
            if not active:
                break
            pts = {(g, k): p for g in active for k, p in enumerate(_stencil(cand[g], h))}
            vals = self._evaluate(pts)
            for g in list(active):
                iters[g] += 1
                v = [vals.get((g, k), float("inf")) for k in range(n_pts)]
                first = g not in grad
                if all(math.isfinite(x) for x in v) and (first or v[0] < f[g]):
                    f_new, g_new, h_new = _derivatives(v, d, h)
                    gain = f[g] - f_new
                    move = float(np.abs(cand[g] - theta[g]).max())
                    theta[g], f[g], grad[g], hess[g] = cand[g], f_new, g_new, h_new
                    mu[g] = max(mu[g] / 3.0, 1e-9)
                    # Converged when the objective stops moving: at an interior optimum
                    # the step vanishes too; on a flat boundary ridge (a parameter
                    # running to 0) three flat steps in a row end the search.
                    flat[g] = flat[g] + 1 if gain <= self.tol * max(1.0, abs(f_new)) else 0
                    if not first and ((flat[g] and move < 1e-6) or flat[g] >= 3
                                      or float(np.abs(g_new).max()) < 1e-10):
                        active.discard(g)
                        status[g] = True
                        continue
                elif first:
                    active.discard(g)
                    status[g] = False
                    continue
                else:
                    mu[g] *= 10.0
                    if mu[g] > 1e8:
                        # No damped step improves any more: a (boundary) minimum.
                        active.discard(g)
                        status[g] = True
                        continue
                cand[g] = theta[g] + self._step(theta[g], grad[g], hess[g], mu[g])
        for g in active:
            status[g] = False
        return [FitResult(g, {n: float(math.exp(v)) for n, v in zip(self.names, theta[g])}, f[g],
                          counts.get(g, 0), status.get(g, False) and math.isfinite(f[g]), iters[g])
                for g in groups]
