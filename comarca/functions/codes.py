"""Code and category expressions: bands, recodes, parent codes, flags, rates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.config import CODE_STEP, FLAG_TRUE, PROVINCE_SHORT_NAMES


def bucketize(c: Column, bounds: Iterable[tuple[float, str]]) -> Column:
    """Label of the first inclusive upper bound the value does not exceed.

    Values above every bound, and NULL, get NULL.
    """
    out = None
    for upper, label in bounds:
        out = F.when(c <= upper, label) if out is None else out.when(c <= upper, label)
    return out


def recode_by_pattern(test: Column, rules: Iterable[tuple[str, object]], default: Column) -> Column:
    """First rule whose text is contained in ``test`` (case-sensitive) gives
    its value; otherwise ``default``. The tested column may differ from the
    recoded one."""
    out = None
    for word, value in rules:
        cond = test.contains(word)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return default if out is None else out.otherwise(default)


def remap_values(c: Column, mapping: Mapping[object, object]) -> Column:
    """Replace listed values, pass others through (NULL stays NULL)."""
    out = None
    for old, new in mapping.items():
        out = F.when(c == old, new) if out is None else out.when(c == old, new)
    return c if out is None else out.otherwise(c)


def parent_code(c: Column, step: int = CODE_STEP) -> Column:
    """Enclosing geographic code: floor(code / step) as bigint."""
    return F.floor(c / F.lit(step)).cast("bigint")


def province_short_name(province: Column) -> Column:
    """Short province name used by the reports ('CABA', 'Tierra del Fuego')."""
    return recode_by_pattern(province, PROVINCE_SHORT_NAMES, province)


def flag_set(c: Column, truthy: str = FLAG_TRUE) -> Column:
    """True only when the text cell equals ``truthy`` exactly; NULL is false."""
    return F.coalesce(c == truthy, F.lit(False))


def any_flag(cols: Iterable[str], code: int = 1, truthy: str = FLAG_TRUE) -> Column:
    """``code`` if any of the text columns equals ``truthy``, else 0."""
    cond = reduce(lambda a, b: a | b, [flag_set(F.col(c), truthy) for c in cols])
    return F.when(cond, F.lit(code)).otherwise(F.lit(0))


def rate_per_thousand(count: Column, base: Column) -> Column:
    """1000 * count / base with real division; NULL when base is 0 or NULL."""
    return F.when(base != 0, F.lit(1000.0) * count.cast("double") / base.cast("double"))


def floor_or_zero(c: Column) -> Column:
    """Floor of a double as bigint, with NULL and NaN both becoming 0."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0)).otherwise(F.floor(c)).cast("bigint")
