"""Joint campaign effects against a least-squares fit over every household and day."""

import os

import numpy as np
import pytest

from aislelens.plans import analyses
from aislelens.plans.context import RetailAnalyses
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_effects_equal_a_fit_over_all_cells(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = {r.campaign: r for r in analyses.campaign_joint_effects(spark, base).collect()}
    ra = RetailAnalyses(spark, base)
    windows = {r.campaign: (r.start_day, r.end_day) for r in ra.campaign_windows.collect()}
    sales = duckdb_rows(base, "SELECT household_key, DAY, sum(SALES_VALUE)::DOUBLE FROM transaction_data GROUP BY ALL")[1]
    households, days = sorted({h for h, *_ in sales}), range(min(d for _, d, _ in sales), max(d for _, d, _ in sales) + 1)
    place = {h: i for i, h in enumerate(households)}
    grid = np.zeros((len(households), len(days)))
    for h, d, value in sales:
        grid[place[h], d - days.start] = value

    def without_levels(x):
        return x - x.mean(0) - x.mean(1, keepdims=True) + x.mean()

    columns = []
    for campaign in sorted(got):
        cells = np.zeros_like(grid)
        rows = [place[h] for _, h in map(tuple, ra.tables.exposures().where(f"campaign = {campaign}").collect()) if h in place]
        start, end = windows[campaign]
        cells[rows, max(start - days.start, 0):end - days.start + 1] = 1
        assert got[campaign].active_cells == cells.sum()
        columns.append(without_levels(cells).ravel())
    columns = np.stack(columns, 1)
    fitted, _, rank, _ = np.linalg.lstsq(columns, without_levels(grid).ravel(), rcond=1e-10)
    effects = [got[c].effect_per_household_day for c in sorted(got)]
    if rank == len(got):
        assert effects == pytest.approx(fitted, rel=1e-6, abs=1e-9)
    else:
        assert None in effects
        assert [e for e in effects if e is not None] == pytest.approx(
            [f for e, f in zip(effects, fitted) if e is not None], rel=1e-6, abs=1e-9)
