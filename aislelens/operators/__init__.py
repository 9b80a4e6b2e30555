"""DataFrame operators of the retail analyses, one module per analysis.

The ``*_sql`` modules beside them hold DuckDB statements that state what a
query returns; ``reference_sql(name)`` looks one up by query name.
"""

from __future__ import annotations

import importlib

_SQL_MODULES = ["rfm_sql", "promotion_sql", "coupons_sql", "baskets_sql", "effects_sql", "misc_sql"]


def reference_sql_map() -> dict[str, str]:
    """All DuckDB statements by query name."""
    out: dict[str, str] = {}
    for mod in _SQL_MODULES:
        m = importlib.import_module(f"aislelens.operators.{mod}")
        for attr, value in vars(m).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[:-4].lower()] = value
    return out


def reference_sql(name: str) -> str:
    return reference_sql_map()[name]
