"""Column expressions used across jobs; all run inside Spark's generated code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarml.schema import FEATURES, LABEL

INF = float("inf")

# A plain decimal number: optional minus, digits, optionally '.' and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# An integer written without a fractional part.
PLAIN_INTEGER = r"^-?[0-9]+$"
# White space a line or field may carry at either end (carriage returns included).
EDGE_SPACE = r"^\s+|\s+$"
# A whole field in double quotes (capturing the inside), or edge white space.
QUOTED_OR_EDGE_SPACE = r'^\s*"(.*)"\s*$|^\s+|\s+$'


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, non-infinite number (NaN compares above infinity)."""
    c = col(c)
    return c.isNotNull() & (F.abs(c) < F.lit(INF))


def all_true(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def features_finite(features: list[str] = FEATURES) -> Column:
    return all_true([is_finite(f) for f in features])


def quality_in_range(label: str = LABEL) -> Column:
    return F.col(label).isNotNull() & F.col(label).between(0, 9)


def round_half_even(c: str | Column) -> Column:
    """Nearest whole number, halves to the even neighbour, no clamping.

    NaN and infinity pass through; adding 0.0 turns -0.0 into 0.0.
    """
    return F.bround(col(c).cast("double"), 0) + F.lit(0.0)


def trim_space(c: str | Column) -> Column:
    return F.regexp_replace(col(c), EDGE_SPACE, "")


def clean_field(c: str | Column) -> Column:
    """Trim a text field and strip one pair of surrounding double quotes.

    One regular expression does both: a field that is quoted after trimming
    is replaced by its inside; otherwise only the edge white space goes.
    """
    return F.regexp_replace(col(c), QUOTED_OR_EDGE_SPACE, "$1")


def feature_array(features: list[str] = FEATURES) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])
