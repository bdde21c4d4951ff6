"""Special functions as JVM-side column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649015329
_EXACT_UP_TO = 12


def _digamma_exact(n: int) -> float:
    return -EULER_GAMMA + sum(1.0 / j for j in range(1, n))


def digamma_int(col: str | Column) -> Column:
    """Digamma of a positive integer column.

    psi(n) = H(n-1) - gamma exactly for small n (a literal table), and the
    asymptotic series ln n - 1/(2n) - 1/(12n^2) + 1/(120n^4) - 1/(252n^6)
    (error below 1e-12) above.
    """
    n = (F.col(col) if isinstance(col, str) else col).cast("double")
    table = F.array(*[F.lit(_digamma_exact(i)) for i in range(1, _EXACT_UP_TO + 1)])
    inv = F.lit(1.0) / n
    inv2 = inv * inv
    series = F.log(n) - inv / 2 - inv2 / 12 + inv2 * inv2 / 120 - inv2 * inv2 * inv2 / 252
    return F.when(n <= _EXACT_UP_TO, F.element_at(table, n.cast("int"))).otherwise(series)


def digamma_value(n: int) -> float:
    """The same function on the driver, for tests and small constants."""
    if n <= _EXACT_UP_TO:
        return _digamma_exact(n)
    return math.log(n) - 1 / (2 * n) - 1 / (12 * n ** 2) + 1 / (120 * n ** 4) - 1 / (252 * n ** 6)
