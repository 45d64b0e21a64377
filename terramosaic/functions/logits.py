"""Column expressions over per-pixel model outputs (arrays of class logits)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import LABEL_SMOOTHING, N_CLASSES


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.col(v)


def argmax(logits) -> Column:
    """0-based position of the largest value; the lowest position wins ties."""
    arr = _c(logits)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def softmax(logits) -> Column:
    """Numerically stable softmax as ``array<double>``."""
    arr = F.transform(_c(logits), lambda v: v.cast("double"))
    m = F.array_max(arr)
    ex = F.transform(arr, lambda v: F.exp(v - m))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(ex, lambda v: v / total)


def log_softmax(logits) -> Column:
    arr = F.transform(_c(logits), lambda v: v.cast("double"))
    m = F.array_max(arr)
    log_total = F.log(F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    return F.transform(arr, lambda v: v - m - log_total)


def smoothed_cross_entropy(logits, truth, smoothing: float = LABEL_SMOOTHING, n_classes: int = N_CLASSES) -> Column:
    """``-sum_k q_k ln p_k`` with ``q = (1 - smoothing) * onehot(truth) + smoothing / K``."""
    lp = log_softmax(logits)
    t = _c(truth)
    return -F.aggregate(
        F.transform(lp, lambda v, k: v * (F.when(k == t, F.lit(1.0 - smoothing)).otherwise(F.lit(0.0))
                                          + F.lit(smoothing / n_classes))),
        F.lit(0.0), lambda acc, v: acc + v)
