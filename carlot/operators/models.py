"""Price models on prepared features.

Linear models are fitted from sufficient statistics: one distributed pass
computes, per cross-validation fold, the Gram matrix ``XᵀX``, ``Xᵀy``,
``yᵀy`` and the sums of ``X`` and ``y`` (per-partition partials in Arrow
batches, merged by a Spark aggregation).  Those few kilobytes go to the
driver, where every penalty of a search grid is solved on a p×p system, so a
grid of 750 fits reads the data once.  Predictions are a native linear
expression over the feature columns.

Random forests are those of :mod:`carlot.operators.forest`; boosted trees are MLlib's.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.operators.forest import Forest, fit_forest

# ------------------------------------------------------- sufficient stats

@dataclass
class Moments:
    """Sufficient statistics of a least-squares problem on one row set."""
    n: float
    sx: np.ndarray
    sy: float
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.xtx + other.xtx,
                       self.xty + other.xty, self.yty + other.yty)


def fold_moments(df: DataFrame, features: Sequence[str], label: str, fold: Column | None = None) -> dict[int, Moments]:
    """Moments per fold (fold 0 when ``fold`` is None), in one pass over ``df``."""
    features = list(features)
    p = len(features)
    data = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                     F.col(label).cast("double").alias("y"),
                     (fold if fold is not None else F.lit(0)).cast("int").alias("fold"))
    width = 1 + p + 1 + p * p + p + 1

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, np.ndarray] = {}
        cols = [f"x{i}" for i in range(p)]
        for b in batches:
            for f, g in b.groupby("fold"):
                x = g[cols].to_numpy(dtype=float)
                y = g["y"].to_numpy(dtype=float)
                v = np.concatenate([[len(y)], x.sum(0), [y.sum()], (x.T @ x).ravel(), x.T @ y, [y @ y]])
                acc[int(f)] = acc.get(int(f), 0) + v
        rows = [(f, i, float(val)) for f, v in acc.items() for i, val in enumerate(v) if val != 0.0]
        yield pd.DataFrame(rows, columns=["fold", "i", "v"])

    long = data.mapInPandas(partials, "fold int, i int, v double")
    rows = long.groupBy("fold", "i").agg(F.sum("v").alias("v")).collect()
    vecs: dict[int, np.ndarray] = {}
    for r in rows:
        vecs.setdefault(r["fold"], np.zeros(width))[r["i"]] = r["v"]
    out = {}
    for f, v in vecs.items():
        k = 0
        n = v[k]; k += 1
        sx = v[k:k + p]; k += p
        sy = v[k]; k += 1
        xtx = v[k:k + p * p].reshape(p, p); k += p * p
        xty = v[k:k + p]; k += p
        out[f] = Moments(n, sx, sy, xtx, xty, v[k])
    return out


# --------------------------------------------------------------- solvers

@dataclass
class LinearFit:
    coef: np.ndarray
    intercept: float
    params: dict = field(default_factory=dict)

    def predict_column(self, features: Sequence[str]) -> Column:
        expr = F.lit(float(self.intercept))
        for c, b in zip(features, self.coef):
            if b != 0.0:
                expr = expr + F.col(c).cast("double") * F.lit(float(b))
        return expr

    def to_json(self) -> str:
        return json.dumps({"coef": [float(b) for b in self.coef], "intercept": float(self.intercept),
                           "params": self.params})


def _centered(m: Moments):
    mx, my = m.sx / m.n, m.sy / m.n
    sxx = m.xtx - m.n * np.outer(mx, mx)
    sxy = m.xty - m.n * mx * my
    return mx, my, sxx, sxy


def solve_ridge(m: Moments, alpha: float) -> LinearFit:
    """Minimise Σ(y − ŷ)² + α‖β‖² with an unpenalised intercept (α = 0: least squares)."""
    mx, my, sxx, sxy = _centered(m)
    p = len(mx)
    if alpha > 0:
        beta = np.linalg.solve(sxx + alpha * np.eye(p), sxy)
    else:
        beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    return LinearFit(beta, float(my - mx @ beta), {"alpha": alpha})


def solve_elastic_net(m: Moments, alpha: float, l1_ratio: float, start: np.ndarray | None = None,
                      tol: float = 1e-10, max_iter: int = 10000) -> LinearFit:
    """Minimise (1/2n)Σ(y − ŷ)² + αρ‖β‖₁ + (α(1−ρ)/2)‖β‖² by coordinate descent on the Gram matrix."""
    mx, my, sxx, sxy = _centered(m)
    p, n = len(mx), m.n
    beta = np.zeros(p) if start is None else start.copy()
    l1, l2 = n * alpha * l1_ratio, n * alpha * (1 - l1_ratio)
    diag = np.diag(sxx) + l2
    grad = sxy - sxx @ beta
    scale = max(float(np.max(np.abs(sxy))), 1.0)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            z = grad[j] + sxx[j, j] * beta[j]
            new = math.copysign(max(abs(z) - l1, 0.0), z) / diag[j]
            d = new - beta[j]
            if d != 0.0:
                grad -= sxx[:, j] * d
                beta[j] = new
                biggest = max(biggest, abs(d) * diag[j])
        if biggest <= tol * scale:
            break
    return LinearFit(beta, float(my - mx @ beta), {"alpha": alpha, "l1_ratio": l1_ratio})


def elastic_net_path(m: Moments, alphas: Sequence[float], l1_ratio: float, tol: float = 1e-5,
                     max_iter: int = 50000) -> list[LinearFit]:
    """Elastic-net fits for every ``alpha`` at once by accelerated proximal gradient.

    All penalties are iterated together as the columns of one p×K matrix, so
    an iteration is one small matrix product; momentum restarts per column
    when it stops helping.  Same objective as :func:`solve_elastic_net`.

    Features are brought to unit spread while solving, with penalties to match.
    At a minimum the slope of the squared error equals the L1 penalty for
    coefficients in use and stays below it for the others.  Steps end when no
    slope misses this by more than ``tol`` times the largest slope at zero;
    ArithmeticError is raised if that takes more than ``max_iter`` steps.
    """
    mx, my, sxx, sxy = _centered(m)
    a = np.asarray(alphas, dtype=float)
    spread = np.sqrt(np.maximum(np.diag(sxx) / m.n, 0.0))
    spread[spread <= 1e-12 * np.maximum(np.abs(mx), 1.0)] = 1.0
    s = sxx / m.n / np.outer(spread, spread)
    c = (sxy / m.n / spread)[:, None]
    l1 = a * l1_ratio / spread[:, None]
    l2 = a * (1 - l1_ratio) / spread[:, None] ** 2
    step = 1.0 / np.maximum(float(np.linalg.eigvalsh(s).max()) + l2.max(axis=0), 1e-300)
    x = np.zeros((len(mx), len(a)))
    y, t = x.copy(), np.ones(len(a))
    for i in range(max_iter):
        if i % 50 == 0:
            slope = c - s @ x - l2 * x
            miss = np.where(x != 0, np.abs(slope - l1 * np.sign(x)), np.abs(slope) - l1)
            if np.max(miss, initial=0.0) <= tol * np.max(np.abs(c), initial=0.0):
                break
        z = y - step * (s @ y - c + l2 * y)
        x_new = np.sign(z) * np.maximum(np.abs(z) - step * l1, 0.0)
        restart = np.einsum("ij,ij->j", y - x_new, x_new - x) > 0
        t_new = np.where(restart, 1.0, (1 + np.sqrt(1 + 4 * t * t)) / 2)
        y = x_new + np.where(restart, 0.0, (t - 1) / t_new) * (x_new - x)
        x, t = x_new, t_new
    else:
        raise ArithmeticError(f"no minimum found in {max_iter} steps")
    x = x / spread[:, None]
    return [LinearFit(x[:, i].copy(), float(my - mx @ x[:, i]), {"alpha": float(al), "l1_ratio": l1_ratio})
            for i, al in enumerate(a)]


def cv_elastic_net(folds: dict[int, Moments], alphas: Sequence[float], l1_ratios: Sequence[float]) -> SearchResult:
    """Best mean held-out R² over the (alpha, l1_ratio) grid, refitted on all rows."""
    scores = []
    for r in l1_ratios:
        per_fold = {}
        for f, held in sorted(folds.items()):
            train = _total({k: v for k, v in folds.items() if k != f})
            per_fold[f] = [r2_on(held, fit) for fit in elastic_net_path(train, alphas, r)]
        for i, al in enumerate(alphas):
            scores.append(({"alpha": float(al), "l1_ratio": float(r)},
                           float(np.nanmean([per_fold[f][i] for f in per_fold]))))
    best = max(range(len(scores)), key=lambda i: (scores[i][1], -i))
    params = scores[best][0]
    fit = elastic_net_path(_total(folds), [params["alpha"]], params["l1_ratio"])[0]
    return SearchResult(fit, scores)


def r2_on(m: Moments, fit: LinearFit) -> float:
    """1 − SSE/SST of ``fit`` on the rows summarised by ``m`` (mean of those rows)."""
    b, b0 = fit.coef, fit.intercept
    sse = (m.yty - 2 * b @ m.xty - 2 * b0 * m.sy + b @ m.xtx @ b + 2 * b0 * (b @ m.sx) + m.n * b0 * b0)
    sst = m.yty - m.sy * m.sy / m.n
    return float(1 - sse / sst) if sst > 0 else float("nan")


def logspace(lo: float, hi: float, num: int) -> list[float]:
    return [float(v) for v in np.logspace(lo, hi, num)]


@dataclass
class SearchResult:
    fit: LinearFit
    scores: list  # (params, mean cv r2)


def cv_search(folds: dict[int, Moments], candidates: Sequence[dict], solve) -> SearchResult:
    """Best mean held-out R² over ``candidates``; refit on all rows with the winner."""
    total = _total(folds)
    scores = []
    warm: dict = {}
    for params in candidates:
        rs = []
        for f, held in sorted(folds.items()):
            train = _total({k: v for k, v in folds.items() if k != f})
            fit = solve(train, params, warm.get(f))
            warm[f] = fit.coef
            rs.append(r2_on(held, fit))
        scores.append((params, float(np.nanmean(rs))))
    best = max(range(len(scores)), key=lambda i: (scores[i][1], -i))
    fit = solve(total, scores[best][0], None)
    fit.params.update(scores[best][0])
    return SearchResult(fit, scores)


def _total(folds: dict[int, Moments]) -> Moments:
    items = list(folds.values())
    acc = items[0]
    for m in items[1:]:
        acc = acc + m
    return acc


def ridge_candidates(alphas) -> list[dict]:
    return [{"alpha": a} for a in alphas]


def ridge_solver(m, params, _start):
    return solve_ridge(m, params["alpha"])


# ------------------------------------------------------------ trees

def fit_random_forest(train: DataFrame, features: Sequence[str], label: str = "price", id: str = "id",
                      num_trees: int = 300, max_depth: int = 15, min_leaf: int = 2, min_split: int = 5,
                      seed: int = 42) -> Forest:
    """Random forest with the forest settings of the default trainer."""
    return fit_forest(train, features, label, id, num_trees, max_depth, min_leaf, min_split, seed)


GBT_PRESETS = {
    "v3": {"rounds": 500, "rate": 0.03, "depth": 8, "subsample": 0.8, "colsample": 0.8},
    "v2": {"rounds": 200, "rate": 0.05, "depth": 6, "subsample": 1.0, "colsample": 1.0},
    "study": {"rounds": 300, "rate": 0.1, "depth": 8, "subsample": 1.0, "colsample": 1.0},
}


def fit_boosted_trees(train: DataFrame, preset: str = "v3", features_col: str = "features", label: str = "price",
                      validation: Column | None = None, seed: int = 42, **overrides):
    """Squared-error gradient-boosted trees; ``validation`` marks early-stopping rows (taken from train)."""
    from pyspark.ml.regression import GBTRegressor
    cfg = {**GBT_PRESETS[preset], **overrides}
    kwargs = dict(featuresCol=features_col, labelCol=label, maxIter=int(cfg["rounds"]), stepSize=float(cfg["rate"]),
                  maxDepth=int(cfg["depth"]), subsamplingRate=float(cfg["subsample"]),
                  featureSubsetStrategy=str(cfg["colsample"]) if cfg["colsample"] < 1 else "all",
                  lossType="squared", seed=seed, maxBins=64)
    data = train
    if validation is not None:
        data = train.withColumn("__valid", validation)
        kwargs["validationIndicatorCol"] = "__valid"
        # Stop only when the held-out error stops improving (MLlib's default
        # tolerance is relative and ends small-step boosting after one round).
        kwargs["validationTol"] = float(cfg.get("validation_tol", 1e-6))
    return GBTRegressor(**kwargs).fit(data)


def random_param_maps(trials: int, seed: int = 42) -> list[dict]:
    """Seeded draws of boosted-tree settings (n_estimators, depth, rate, subsample, colsample)."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        out.append({
            "n_estimators": int(rng.integers(200, 601)),
            "max_depth": int(rng.integers(5, 16)),
            "learning_rate": float(math.exp(rng.uniform(math.log(0.01), math.log(0.2)))),
            "subsample": float(rng.uniform(0.7, 0.95)),
            "colsample": float(rng.uniform(0.7, 0.95)),
        })
    return out


def r2_score(actual: np.ndarray, predicted: np.ndarray) -> float:
    ss = float(((actual - actual.mean()) ** 2).sum())
    return 1 - float(((actual - predicted) ** 2).sum()) / ss if ss > 0 else float("nan")
