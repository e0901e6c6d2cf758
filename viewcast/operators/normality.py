"""Shapiro-Wilk W and p (Royston's approximation, Applied Statistics algorithm R94).

Runs per group inside ``applyInPandas`` on groups capped at a fixed sample
size, so a task never holds more than that many values.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_N = NormalDist()

# Polynomial coefficients (in u = 1/sqrt(n)) of the two largest weights, and of
# the mean and log-deviation of log(1 - W), from Royston (1995).
C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
C6 = [-0.4803, -0.082676, 0.0030302]
G = [-2.273, 0.459]


def _poly(c: list[float], x: float) -> float:
    return sum(ci * x**i for i, ci in enumerate(c))


def shapiro_wilk(values: np.ndarray) -> tuple[float | None, float | None]:
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 3 or x[-1] - x[0] == 0:
        return None, None
    m = np.array([_N.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    ssq = float(m @ m)
    u = 1.0 / math.sqrt(n)
    c = m / math.sqrt(ssq)
    a = np.zeros(n)
    an = c[-1] + _poly(C1, u)
    if n > 5:
        an1 = c[-2] + _poly(C2, u)
        phi = (ssq - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
        a[2:-2] = m[2:-2] / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    elif n > 3:
        phi = (ssq - 2 * m[-1] ** 2) / (1 - 2 * an**2)
        a[1:-1] = m[1:-1] / math.sqrt(phi)
        a[-1], a[0] = an, -an
    else:
        a[0], a[-1] = -math.sqrt(0.5), math.sqrt(0.5)
    w = float((a @ x) ** 2 / ((x - x.mean()) @ (x - x.mean())))
    w = min(w, 1.0)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, min(1.0, p))
    if w >= 1.0:
        return w, 1.0
    if n <= 11:
        gamma = _poly(G, n)
        y = -math.log(gamma - math.log1p(-w))
        mu, sigma = _poly(C3, n), math.exp(_poly(C4, n))
    else:
        ln = math.log(n)
        y = math.log1p(-w)
        mu, sigma = _poly(C5, ln), math.exp(_poly(C6, ln))
    return w, _N.cdf(-(y - mu) / sigma)
