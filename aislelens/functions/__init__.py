"""Column expressions and distributed ranking helpers."""

from aislelens.functions.expressions import (
    dec_to_double, half_even, money_text, neg_part_abs, safe_div, zero_if_null,
)
