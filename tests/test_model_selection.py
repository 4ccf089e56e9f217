"""Model selection jobs: the grid search and the single-feature screen."""

from tests.conftest import data_root
from vellum.plans import applications, soil


def test_grid_search_has_one_best_point(spark):
    rows = applications.approval_grid_search(spark, f"{data_root()}/sf0.001").collect()
    grid = [(tol, n) for tol in (0.01, 0.001, 0.0001) for n in (100, 150, 200)]
    assert sorted((r.tol, r.max_iter) for r in rows) == sorted(grid)
    assert all(0 <= r.mean_accuracy <= 1 for r in rows)
    # Ties go to the point that comes first in the grid.
    best = min(rows, key=lambda r: (-r.mean_accuracy, grid.index((r.tol, r.max_iter))))
    assert [r for r in rows if r.is_best] == [best] and 0 <= best.test_accuracy <= 1
    assert all(r.test_accuracy is None for r in rows if not r.is_best)


def test_screen_ranks_every_measurement(spark):
    rows = soil.crop_feature_screen(spark, f"{data_root()}/sf0.001").collect()
    ranked = sorted(rows, key=lambda r: (-r.weighted_f1, r.feature))
    assert [(r.feature, r.rank) for r in ranked] == [(r.feature, k + 1) for k, r in enumerate(ranked)]
    assert {r.feature for r in rows} == {"n", "p", "k", "ph"} and all(0 <= r.weighted_f1 <= 1 for r in rows)
