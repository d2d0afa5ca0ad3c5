"""Numeric helpers: fills, relatives, rounding and thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lifeboat import presets
from lifeboat.functions.encoding import _col


def fill_constant(c: Column | str, value: float = 0.0) -> Column:
    """Cast to double and replace null with ``value``; NaN and zeros stay."""
    return F.coalesce(_col(c).cast("double"), F.lit(float(value)))


def missing_as_null(c: Column | str) -> Column:
    """Cast to double and turn NaN into null, so ``avg``/``min``/``max`` skip it."""
    d = _col(c).cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def family_size(sibsp: Column | str, parch: Column | str) -> Column:
    """Relatives aboard, not counting the passenger; nulls count as 0."""
    return fill_constant(sibsp) + fill_constant(parch)


def is_alone(family: Column) -> Column:
    """1 when the passenger travels without relatives, else 0."""
    return (family == F.lit(0.0)).cast("int")


def round_half_up(c: Column | str) -> Column:
    """``floor(x + 0.5)`` as a double: -0.5 -> 0.0, 0.5 -> 1.0 (unlike ``round``)."""
    return F.floor(_col(c) + F.lit(0.5)).cast("double")


def truncate_to_int(c: Column | str) -> Column:
    """Truncate toward zero to an int (1.7 -> 1); null stays null."""
    return _col(c).try_cast("int")


def threshold_classify(score: Column | str, threshold: float = presets.CLASS_THRESHOLD) -> Column:
    """1 when the score is strictly above ``threshold``, else 0; null stays null."""
    return (_col(score) > F.lit(float(threshold))).cast("int")
