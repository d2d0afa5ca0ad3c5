"""Fixed category codes.

Codes come from a literal mapping rather than ``StringIndexer``: an indexer
derives codes from value frequencies in the data, so the same passenger could
get a different code in another batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lifeboat import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode(c: Column | str, mapping: Mapping[str, float], default: float | None = None) -> Column:
    """Map exact (case-sensitive, untrimmed) values to doubles; others to ``default``.

    A null input matches no key and takes the default.
    """
    c = _col(c)
    expr = None
    for key, code in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(float(code))) if expr is None else expr.when(cond, F.lit(float(code)))
    fallback = F.lit(None).cast("double") if default is None else F.lit(float(default))
    if expr is None:
        return fallback
    return expr.otherwise(fallback)


def sex_code_v1(c: Column | str) -> Column:
    """male -> 1.0, female -> 0.0, anything else or null -> null."""
    return encode(c, presets.V1_SEX_CODES, None)


def sex_code_v2(c: Column | str) -> Column:
    """male -> 0.0, everything else (null included) -> 1.0."""
    return encode(c, presets.V2_SEX_CODES, presets.V2_SEX_DEFAULT)


def port_code(c: Column | str) -> Column:
    """Q -> 0.0, S -> 1.0, anything else (null, lower case, empty) -> 2.0."""
    return encode(c, presets.PORT_CODES, presets.PORT_DEFAULT)


def literal_map(mapping: Mapping) -> Column:
    """A constant ``map`` column; Catalyst folds it into the plan once."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def lookup(c: Column | str, mapping: Mapping, default) -> Column:
    """``mapping[c]``, or ``default`` when absent or null; ``c`` is evaluated once."""
    return F.coalesce(F.try_element_at(literal_map(mapping), _col(c)), F.lit(default))


def title_code(group: Column | str) -> Column:
    """Numeric code of a title group; unknown groups get 0.0."""
    return lookup(group, presets.TITLE_CODES, presets.TITLE_CODE_DEFAULT)
