"""Every query with a DuckDB statement agrees with it on the small and the odd tables."""

import os

import pytest

from aislelens.operators import reference_sql_map
from aislelens.plans import analyses, evidence, offers, operations
from tests.compare import diff_results

SQL = reference_sql_map()


def job(name):
    for module in (analyses, evidence, offers, operations):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    problems = diff_results(job(name)(spark, base), base, SQL[name])
    assert not problems, "\n".join(problems)
