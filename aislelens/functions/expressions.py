"""Small column expressions shared by every analysis.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """``num / den`` as a double, or 0.0 when the denominator is zero or null."""
    return F.coalesce(F.try_divide(col_(num).cast("double"), col_(den).cast("double")), F.lit(0.0))


def null_div(num, den) -> Column:
    """``num / den`` as a double, or null when the denominator is zero."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def half_even(c, digits: int = 6) -> Column:
    """Round a double half to even at ``digits`` decimals on the scaled value.

    This is ``rint(x * 10**d) / 10**d``, the rounding the result tables use,
    with ``+ 0.0`` turning a negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(col_(c).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def zero_if_null(c, dtype: str = "decimal(18,2)") -> Column:
    return F.coalesce(col_(c), F.lit(0).cast(dtype))


def neg_part_abs(c) -> Column:
    """The negative part of a discount made positive: ``-min(x, 0)``."""
    return -F.least(col_(c), F.lit(0))


def dec_to_double(c) -> Column:
    return col_(c).cast("double")


def money_text(c) -> Column:
    """Money as ``$1,234.56`` (negative as ``$-1,234.56``), from a value rounded first."""
    v = F.round(col_(c).cast("decimal(38,2)"), 2)
    return F.concat(F.lit("$"), F.when(v < 0, F.lit("-")).otherwise(F.lit("")),
                    F.format_number(F.abs(v), 2))
