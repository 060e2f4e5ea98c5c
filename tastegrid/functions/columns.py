"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating scale and the upload's "unrated" marker.
SCALE_MIN = -10.0
SCALE_MAX = 10.0
UNRATED_MARKER = 99.0

# Label prefixes used in templates and prediction files.
USER_PREFIX = "User"
ITEM_PREFIX = "Restaurant"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(c: str | Column) -> Column:
    """True for a non-null, non-NaN value inside the rating scale."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (x >= F.lit(SCALE_MIN)) & (x <= F.lit(SCALE_MAX))


def parse_label_id(c: str | Column) -> Column:
    """The first run of ASCII digits in a label, as a bigint; NULL when there is none.

    Prefix, case and trailing text are ignored ('user12', ' User 12', 'User12 x 7'
    all give 12).  Full-width digits are not ASCII digits.  An overlong run that
    does not fit a bigint gives NULL.
    """
    digits = F.regexp_extract(F.coalesce(col(c), F.lit("")), r"[0-9]+", 0)
    return digits.try_cast("bigint")


def user_label(c: str | Column) -> Column:
    """Id to 'User<id>'."""
    return F.concat(F.lit(USER_PREFIX), col(c).cast("string"))


def item_label(c: str | Column) -> Column:
    """Id to 'Restaurant<id>'."""
    return F.concat(F.lit(ITEM_PREFIX), col(c).cast("string"))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Half-to-even rounding that never yields a negative zero."""
    return F.bround(col(c), digits) + F.lit(0.0)


def round_to_int(c: str | Column) -> Column:
    """Half-to-even rounding to an integer (2.5 -> 2, -0.25 -> 0)."""
    return F.bround(col(c), 0).cast("int")


def clip_to_scale(c: str | Column) -> Column:
    """Clamp a non-null value into the rating scale; NULL stays NULL."""
    x = col(c)
    return F.when(x.isNull(), x).otherwise(F.least(F.lit(SCALE_MAX), F.greatest(F.lit(SCALE_MIN), x)))


def format_four_decimals(c: str | Column) -> Column:
    """Text with exactly four decimals after half-even rounding; NULL stays NULL."""
    x = col(c)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.format_string("%.4f", F.bround(x, 4)))


def split_hash(seed: int, *cols: str | Column) -> Column:
    """A reproducible 32-bit hash of a seed and key columns.

    The first eight hex digits of md5('<seed>:<k1>:<k2>...') read as an unsigned
    number.  It depends on the key values alone, so any partitioning of the
    data gives the same answer.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
