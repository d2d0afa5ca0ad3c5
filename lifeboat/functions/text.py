"""Text features: honorific titles and cabin counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lifeboat import presets
from lifeboat.functions.encoding import _col, literal_map, lookup


def title_extract(name: Column | str) -> Column:
    """Group 1 of the leftmost match of ``([^ ]+)[.]``, lower-cased.

    The pattern is not anchored to the comma after the surname, so
    ``"Hale,Mr. H."`` yields ``"hale,mr"``. No match or a null name gives
    ``"rare"``. ``regexp_extract`` returns ``""`` when nothing matches, and the
    group can never be empty on a match, so ``""`` means no match.
    """
    raw = F.regexp_extract(_col(name), presets.TITLE_PATTERN, 1)
    return F.coalesce(F.nullif(F.lower(raw), F.lit("")), F.lit(presets.TITLE_MISSING))


# Extracted title -> group, from the group lists.
GROUP_OF_TITLE = {title: group for group, members in presets.TITLE_GROUPS.items() for title in members}

# Extracted title -> code in one step: the title's group (or the title itself
# when it is in no group) looked up in the group codes.
CODE_OF_TITLE = {
    title: presets.TITLE_CODES.get(GROUP_OF_TITLE.get(title, title), presets.TITLE_CODE_DEFAULT)
    for title in set(GROUP_OF_TITLE) | set(presets.TITLE_CODES)
}


def title_normalize(title: Column | str) -> Column:
    """Fold extracted titles into groups; titles in no group stay as they are."""
    title = _col(title)
    return F.coalesce(F.try_element_at(literal_map(GROUP_OF_TITLE), title), title)


def title_feature(name: Column | str) -> Column:
    """Name -> title -> group -> numeric code, the v2 ``title`` feature.

    One map lookup on the extracted title, so the regular expression runs
    once per row.
    """
    return lookup(title_extract(name), CODE_OF_TITLE, presets.TITLE_CODE_DEFAULT)


def token_count(cabin: Column | str) -> Column:
    """Number of space-separated pieces of a cabin text, as a double.

    Follows the splitting rule of the v2 loader: trailing empty pieces are
    dropped while leading and inner ones count. Null gives 0, ``""`` gives 1,
    text of spaces only gives 0, otherwise trailing spaces are removed and
    the remainder is split on every single space.
    """
    cabin = _col(cabin)
    trimmed = F.rtrim(cabin)
    return (
        F.when(cabin.isNull(), F.lit(0.0))
        .when(cabin == F.lit(""), F.lit(1.0))
        .when(trimmed == F.lit(""), F.lit(0.0))
        .otherwise(F.size(F.split(trimmed, " ", -1)).cast("double"))
    )
