"""Missing numbers filled from what similar passengers have.

Every gap holds what a linear fit of its column on all others says, and the fits in
turn are made with the gaps filled. The fits need only sums of products, and a row's
fills are a linear function of its known values that depends on which are missing.
So one pass sums up the rows by what they lack, the fits are repeated on those few sums
until they settle, and a second pass fills the rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat import presets
from lifeboat.functions import sex_code_v1, title_feature

COLUMNS = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare"]
TITLES = sorted({presets.TITLE_CODE_DEFAULT, *presets.TITLE_CODES.values()})
SETTLED = 1e-9  # change of standardised coefficients at which fitting ends
MOST_ROUNDS = 2_000


def _known(value: Column) -> Column:
    """``value`` as a double, null where it is no finite number."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _sums(rows: DataFrame) -> dict[int, np.ndarray]:
    """For each set of missing columns (as bits), the summed products of all rows that lack just those.

    The first places stand for the titles, one each, the others for ``COLUMNS``; what is missing counts as 0.
    """
    value = {name: F.coalesce(name, F.lit(0.0)) for name in COLUMNS}
    pairs = list(combinations_with_replacement(range(len(COLUMNS)), 2))
    totals = [F.sum(value[name]) for name in COLUMNS] + [F.sum(value[COLUMNS[i]] * value[COLUMNS[j]]) for i, j in pairs]
    found: dict[int, np.ndarray] = {}
    first = len(TITLES)
    for missing, title, n, *sums in rows.groupBy("missing", "title").agg(F.count(F.lit(1)), *totals).collect():
        total = found.setdefault(missing, np.zeros((first + len(COLUMNS),) * 2))
        at = TITLES.index(title)
        total[at, at] += n
        total[at, first:] += sums[: len(COLUMNS)]
        total[first:, at] += sums[: len(COLUMNS)]
        for (i, j), product in zip(pairs, sums[len(COLUMNS) :]):
            total[first + i, first + j] += product
            if i != j:
                total[first + j, first + i] += product
    return found


def _fills(sums: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each set of missing columns the matrix that turns a row's titles and known values into all of its values."""
    first, size = len(TITLES), len(TITLES) + len(COLUMNS)
    lacks = lambda missing, c: missing >> (c - first) & 1
    mean, spread = np.zeros(size), np.ones(size)
    used = []
    for c in range(first, size):
        having = [total for missing, total in sums.items() if not lacks(missing, c)]
        n = sum(total[:first, :first].sum() for total in having)
        if n:
            used.append(c)
            mean[c] = sum(total[:first, c].sum() for total in having) / n
            spread[c] = np.sqrt(max(sum(total[c, c] for total in having) / n - mean[c] ** 2, 0)) or 1
    # Fits are made on standardised values: (value - mean) / spread, where the titles' places add up to 1.
    scaled, standard = {}, {}
    for missing, total in sums.items():
        change = np.diag([1.0 if c < first else 0 if lacks(missing, c) else 1 / spread[c] for c in range(size)])
        for c in used:
            if not lacks(missing, c):
                change[c, :first] = -mean[c] / spread[c]
        scaled[missing], standard[missing] = change, change @ total @ change.T
    fits = np.zeros((size, size))
    for _ in range(MOST_ROUNDS):
        complete = {}
        for missing in sums:
            gaps = [c for c in used if lacks(missing, c)]
            whole = np.eye(size)
            if gaps:
                among = np.eye(len(gaps)) - fits[np.ix_(gaps, gaps)]
                given = fits[gaps].copy()
                given[:, gaps] = 0
                whole[gaps] = np.linalg.lstsq(among, given, rcond=None)[0]
            complete[missing] = whole
        before, fits = fits, np.zeros((size, size))
        for c in used:
            total = sum(complete[m] @ standard[m] @ complete[m].T for m in sums if not lacks(m, c))
            others = [o for o in range(size) if o < first or o in used and o != c]
            fits[c, others] = np.linalg.lstsq(total[np.ix_(others, others)], total[others, c], rcond=1e-12)[0]
        if np.abs(fits - before).max() < SETTLED:
            break
    result = {}
    for missing in sums:
        values = np.diag(spread) @ complete[missing] @ scaled[missing]
        values[first:, :first] += mean[first:, None]
        result[missing] = values
    return result


def impute_from_similar(passengers: DataFrame) -> DataFrame:
    """``passengers`` with every gap in ``COLUMNS`` filled from similar passengers.

    Nulls, NaN and infinite values are gaps; all other values stay. A gap holds what a linear
    least-squares fit with intercept says from the other five columns and the title, whose codes
    are categories. The fit of a column uses all rows that have it. ``Survived`` plays no part.
    A column without any known value stays null.
    """
    values = {name: _known(sex_code_v1("Sex") if name == "Sex" else F.col(name)).alias(name) for name in COLUMNS}
    missing = sum((F.when(value.isNull(), 1 << at).otherwise(0) for at, value in enumerate(values.values())), F.lit(0))
    rows = passengers.select("PassengerId", "Survived", *values.values(), title_feature("Name").alias("title"), missing.alias("missing"))
    fills = _fills(_sums(rows))
    first = len(TITLES)
    table = [(key, [[float(x) for x in row] for row in matrix[first:]]) for key, matrix in fills.items()]
    spark = passengers.sparkSession
    # At most one row for each set of missing columns.
    weights = F.broadcast(spark.createDataFrame(table, "missing int, weights array<array<double>>"))
    empty = {name for at, name in enumerate(COLUMNS) if all(key >> at & 1 for key in fills)}

    def filled(at: int, name: str) -> Column:
        weight = F.col("weights")[at]
        known = (weight[first + i] * F.coalesce(other, F.lit(0.0)) for i, other in enumerate(COLUMNS))
        title = weight[F.array_position(F.array(*map(F.lit, TITLES)), F.col("title")).cast("int") - 1]
        return F.lit(None).cast("double").alias(name) if name in empty else F.coalesce(F.col(name), sum(known, title)).alias(name)

    return rows.join(weights, "missing").select("PassengerId", "Survived", *(filled(at, name) for at, name in enumerate(COLUMNS)))
