"""Column expressions over scene-classification codes and band values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import BAND_MAX, BAND_MIN, BANDS, CLOUD_ONLY_SCL, CLOUDY_SCL, SCL_MAX, SCL_MIN


def is_clear(scl: Column | str = "scl", cloudy: tuple[int, ...] = CLOUDY_SCL) -> Column:
    """True where the observation is usable (SCL not in the cloudy/no-data set)."""
    c = F.col(scl) if isinstance(scl, str) else scl
    return ~c.isin(*cloudy)


def is_cloud(scl: Column | str = "scl") -> Column:
    c = F.col(scl) if isinstance(scl, str) else scl
    return c.isin(*CLOUD_ONLY_SCL)



def is_fill(scl: str = "scl", bands: tuple[str, ...] = BANDS) -> Column:
    """A fill row: the scene did not cover the pixel (SCL 0 and every band 0)."""
    cond = F.col(scl) == 0
    for b in bands:
        cond = cond & (F.col(b) == 0)
    return cond


def out_of_range(scl: str = "scl", bands: tuple[str, ...] = BANDS) -> Column:
    """True when SCL is outside 0..11 or any band outside the uint16 range."""
    cond = (F.col(scl) < SCL_MIN) | (F.col(scl) > SCL_MAX)
    for b in bands:
        cond = cond | (F.col(b) < BAND_MIN) | (F.col(b) > BAND_MAX)
    return F.coalesce(cond, F.lit(False))


def floor_int(c: Column) -> Column:
    """Round down to an int (truncating cast of a non-negative median)."""
    return F.floor(c).cast("int")


def stretch_8bit(c: Column, top: float = 3000.0) -> Column:
    """Linear 0..top -> 0..255 stretch, clipped and rounded down; NULL stays NULL.

    ``least``/``greatest`` skip NULL arguments, so the NULL case is kept explicitly.
    """
    stretched = F.floor(F.least(F.lit(255.0), F.greatest(F.lit(0.0), F.lit(255.0) * c / F.lit(top)))).cast("int")
    return F.when(c.isNotNull(), stretched)
