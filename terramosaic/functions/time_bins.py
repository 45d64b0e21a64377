"""Composite time axis: fixed-length bins closed on the right.

Bin ``k`` holds instants in ``(origin + k*L, origin + (k+1)*L]``.  The index is
``floor((micros(ts) - micros(origin) - 1) / L)``: the ``- 1`` moves an instant
sitting exactly on an edge into the bin that ends there, and ``floor`` (not
integer division, which truncates toward zero) keeps the origin itself out of
bin 0.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import BIN_DAYS, BIN_ORIGIN, N_BINS

_MICROS_PER_DAY = 86_400_000_000


def _origin_micros(origin: _dt.datetime) -> int:
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    delta = origin - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def bin_index(ts: Column | str, origin: _dt.datetime = BIN_ORIGIN, days: int = BIN_DAYS) -> Column:
    """Right-closed bin number of a timestamp column (may be negative or beyond the last bin)."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    length = days * _MICROS_PER_DAY
    offset = F.unix_micros(ts_col) - F.lit(_origin_micros(origin)) - F.lit(1)
    return F.floor(offset / F.lit(length)).cast("int")


def bin_start(bin_col: Column | str, origin: _dt.datetime = BIN_ORIGIN, days: int = BIN_DAYS) -> Column:
    """Left edge of a bin as a timestamp."""
    b = F.col(bin_col) if isinstance(bin_col, str) else bin_col
    micros = F.lit(_origin_micros(origin)) + b.cast("long") * F.lit(days * _MICROS_PER_DAY)
    return F.timestamp_micros(micros)


def in_bins(ts: Column | str, origin: _dt.datetime = BIN_ORIGIN, days: int = BIN_DAYS,
            n_bins: int = N_BINS) -> Column:
    """Predicate ``origin < ts <= origin + n_bins * L`` written on the raw column.

    Stated as plain comparisons against literals so Catalyst pushes it into the
    Parquet scan (row-group skipping on ``ts`` statistics).
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    lo = origin
    hi = origin + _dt.timedelta(days=days * n_bins)
    return (ts_col > F.lit(lo)) & (ts_col <= F.lit(hi))
