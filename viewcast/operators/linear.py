"""Ordinary least squares over a distributed design table.

Two passes over the rows, each a ``mapInPandas`` that folds its partition into
small matrices which Spark then sums by cell:

1. ``Z'Z`` for ``Z = [X | y]`` (gives X'X, X'y, y'y and n);
2. with the coefficients and ``(X'X)^-1`` shipped to the tasks: residual sums,
   the Breusch-Pagan auxiliary sums ``X'e^2``, and the HC3 "meat"
   ``sum x x' (e / (1 - h))^2``.

Only k x k matrices (k = design width) reach the Spark driver, where they are
inverted; rows never leave the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewcast.functions import special
from viewcast.session import ship_package


def finite_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        v = F.col(c).cast("double")
        cond = cond & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return df.where(cond)


def _matrix(rows: list, size: int) -> np.ndarray:
    m = np.zeros(size * size)
    for cell, value in rows:
        m[cell] = value
    return m.reshape(size, size)


def _fold_partitions(df: DataFrame, fn, size: int) -> np.ndarray:
    """Sum per-partition ``size x size`` matrices cell by cell (in Spark) and collect."""
    ship_package(df.sparkSession)
    parts = df.mapInPandas(fn, "cell int, value double")
    summed = parts.groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return _matrix([(r["cell"], r["value"]) for r in summed], size)


def _stack(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    return np.column_stack([pdf[c].to_numpy(dtype=float) for c in cols]) if len(pdf) else np.zeros((0, len(cols)))


def gram_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    """``Z'Z`` of the listed numeric columns."""
    k = len(cols)

    def fold(batches):
        acc = np.zeros((k, k))
        seen = False
        for pdf in batches:
            z = _stack(pdf, cols)
            acc += z.T @ z
            seen = True
        if seen:
            yield pd.DataFrame({"cell": np.arange(k * k, dtype=np.int32), "value": acc.ravel()})

    return _fold_partitions(df.select(*cols), fold, k)


@dataclass
class OlsFit:
    names: list[str]
    x_cols: list[str]
    y_col: str
    n: int
    k: int
    beta: np.ndarray
    xtx: np.ndarray
    xtx_inv: np.ndarray
    rss: float
    tss: float
    mse: float
    plain_cov: np.ndarray
    hc3_cov: np.ndarray
    bp_lm: float
    bp_f: float
    aux_r2: float
    resid_mean: float
    resid_std: float
    extra: dict = field(default_factory=dict)

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def plain_se(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.plain_cov), 0, None))

    @property
    def robust_se(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.hc3_cov), 0, None))

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid

    def p_values(self, se: np.ndarray) -> list[float | None]:
        out = []
        for b, s in zip(self.beta, se):
            out.append(float(special.t_two_sided_p(float(b / s), self.df_resid)) if s > 0 else None)
        return out

    def wald_f(self, cov: np.ndarray) -> float:
        """Wald F of all non-intercept terms with a defined error (intercept is column 0)."""
        known = np.flatnonzero(~np.isnan(np.diag(cov)[1:])) + 1
        b = self.beta[known]
        v = cov[np.ix_(known, known)]
        q = len(b)
        return float(b @ np.linalg.pinv(v) @ b) / q if q else float("nan")

    @property
    def f_stat(self) -> float:
        q = self.k - 1
        return ((self.tss - self.rss) / q) / (self.rss / self.df_resid)

    @property
    def bp_lm_p(self) -> float:
        return special.chi2_sf(float(self.bp_lm), self.k - 1)

    @property
    def bp_f_p(self) -> float:
        return special.f_sf(float(self.bp_f), self.k - 1, self.df_resid)

    @property
    def heteroskedastic(self) -> bool:
        return self.bp_lm_p < 0.05


def fit_ols(df: DataFrame, x_cols: list[str], y_col: str, names: list[str] | None = None) -> OlsFit:
    """Fit y on the given columns (include an all-ones column for an intercept).

    ``df`` should already be free of null and non-finite values and be
    materialised (it is scanned twice).  A term that a single row decides has no robust
    (HC3) error; the errors of all others are those without that row's share.
    """
    names = names or x_cols
    k = len(x_cols)
    g = gram_matrix(df, [*x_cols, y_col])
    xtx, xty, yty = g[:k, :k], g[:k, k], g[k, k]
    n = int(round(xtx[0, 0])) if x_cols else 0
    xtx_inv = np.linalg.pinv(xtx)
    beta = xtx_inv @ xty
    ybar = xty[0] / n
    tss = float(yty - n * ybar * ybar)

    def fold(batches):
        size = 2 * k + 6
        acc = np.zeros((size, size))
        seen = False
        for pdf in batches:
            x = _stack(pdf, x_cols)
            y = pdf[y_col].to_numpy(dtype=float)
            e = y - x @ beta
            h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
            u = e * e
            alone = h > 1 - 1e-8  # fitted exactly, by a term that no other row has
            w = np.where(alone, 0.0, e / np.where(alone, 1.0, 1.0 - h)) ** 2
            acc[k + 2, :k] += np.abs(x[alone] @ xtx_inv).sum(0)
            m = (x * w[:, None]).T @ x
            acc[:k, :k] += m
            acc[k, :k] += x.T @ u
            acc[k + 1, 0] += u.sum()
            acc[k + 1, 1] += (u * u).sum()
            acc[k + 1, 2] += e.sum()
            acc[k + 1, 3] += np.abs(e).sum()
            seen = True
        if seen:
            yield pd.DataFrame({"cell": np.arange(size * size, dtype=np.int32), "value": acc.ravel()})

    p2 = _fold_partitions(df.select(*x_cols, y_col), fold, 2 * k + 6)
    meat = p2[:k, :k]
    xtu = p2[k, :k]
    su, suu, se_sum, sabs = p2[k + 1, 0], p2[k + 1, 1], p2[k + 1, 2], p2[k + 1, 3]
    rss = float(su)
    df_resid = n - k
    mse = rss / df_resid
    hc3 = xtx_inv @ meat @ xtx_inv
    # A term that rests on such a row has no robust error: its residual says nothing.
    undefined = p2[k + 2, :k] * np.sqrt(np.diag(xtx)) > 1e-6
    hc3[undefined, :] = hc3[:, undefined] = np.nan
    # Breusch-Pagan (studentized): n R^2 of e^2 regressed on the design.
    b_aux = xtx_inv @ xtu
    rss_aux = float(suu - 2 * b_aux @ xtu + b_aux @ xtx @ b_aux)
    tss_aux = float(suu - su * su / n)
    aux_r2 = 1.0 - rss_aux / tss_aux if tss_aux > 0 else 0.0
    bp_lm = n * aux_r2
    bp_f = (aux_r2 / (k - 1)) / ((1.0 - aux_r2) / df_resid) if k > 1 and aux_r2 < 1 else float("inf")
    resid_mean = se_sum / n
    resid_var = (rss - n * resid_mean * resid_mean) / (n - 1) if n > 1 else float("nan")
    return OlsFit(
        names=names,
        x_cols=x_cols,
        y_col=y_col,
        n=n,
        k=k,
        beta=beta,
        xtx=xtx,
        xtx_inv=xtx_inv,
        rss=rss,
        tss=tss,
        mse=mse,
        plain_cov=mse * xtx_inv,
        hc3_cov=hc3,
        bp_lm=bp_lm,
        bp_f=bp_f,
        aux_r2=aux_r2,
        resid_mean=resid_mean,
        resid_std=math.sqrt(resid_var) if resid_var >= 0 else float("nan"),
        extra={"mae": sabs / n},
    )


def row_diagnostics(df: DataFrame, fit: OlsFit, keep: list[str]) -> DataFrame:
    """Per row: kept columns, y, fitted, residual, standardized residual, leverage, Cook's distance."""
    x_cols, y_col = fit.x_cols, fit.y_col
    beta, xtx_inv, mse, k = fit.beta, fit.xtx_inv, fit.mse, fit.k
    in_fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(
        in_fields
        + [
            T.StructField(name, T.DoubleType())
            for name in ["y", "fitted", "residual", "standardized", "leverage", "cooks_distance", "pred_var"]
        ]
    )

    def score(batches):
        for pdf in batches:
            x = _stack(pdf, x_cols)
            y = pdf[y_col].to_numpy(dtype=float)
            fitted = x @ beta
            e = y - fitted
            h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
            out = pdf[[f.name for f in in_fields]].copy()
            out["y"] = y
            out["fitted"] = fitted
            out["residual"] = e
            out["standardized"] = e / math.sqrt(mse)
            out["leverage"] = h
            with np.errstate(divide="ignore", invalid="ignore"):
                out["cooks_distance"] = e * e * h / (k * mse * (1.0 - h) ** 2)
            out["pred_var"] = mse * h
            yield out

    ship_package(df.sparkSession)
    return df.select(*keep, *[c for c in x_cols if c not in keep], *([y_col] if y_col not in keep else [])).mapInPandas(
        score, schema
    )


def vif_from_gram(xtx: np.ndarray, cols: list[int], tol: float = 1e-10) -> list[float]:
    """VIF of each listed design column regressed on the other listed ones plus a constant.

    ``xtx`` is the raw cross-product matrix whose column 0 is the constant, so
    the centred cross-products follow without another pass over the rows.
    """
    n = xtx[0, 0]
    means = xtx[0, :] / n
    c = xtx - n * np.outer(means, means)
    c = c[np.ix_(cols, cols)]
    out = []
    for j in range(len(cols)):
        others = [i for i in range(len(cols)) if i != j]
        cjj = c[j, j]
        if cjj <= tol * xtx[cols[j], cols[j]]:  # constant: a multiple of the constant column
            out.append(float("nan") if cols[j] == 0 else float("inf"))
            continue
        if others:
            coo = c[np.ix_(others, others)]
            cjo = c[j, others]
            rss = cjj - cjo @ np.linalg.pinv(coo) @ cjo
        else:
            rss = cjj
        out.append(float("inf") if rss <= tol * cjj else float(cjj / rss))
    return out


def lit_col(x: float) -> Column:
    return F.lit(float(x))
