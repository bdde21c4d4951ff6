"""The grid search: stored results belong to their input, and a stopped search goes on."""

import pytest

from polyrisk.plans import production
from tests.oracle import normalized


def rows(frame):
    return normalized([tuple(r) for r in frame.orderBy("candidate", "fold").collect()])


def test_results_follow_input_and_survive_a_stop(spark, sf001, monkeypatch, tmp_path):
    out, grid = str(tmp_path / "search"), {"C": [0.5, 2.0]}
    whole = rows(production.grid_search(spark, sf001, grid, k=3, out_dir=str(tmp_path / "whole")))

    real, fits = production.cv_fold_aucs, []

    def stops_at_second(spark, data, specs, *rest):
        if len(fits) == 1:
            fits.append(None)
            raise KeyboardInterrupt
        fits.append(len(specs))
        return real(spark, data, specs, *rest)

    monkeypatch.setattr(production, "cv_fold_aucs", stops_at_second)
    with pytest.raises(KeyboardInterrupt):
        production.grid_search(spark, sf001, grid, k=3, out_dir=out)
    assert rows(production.grid_search(spark, sf001, grid, k=3, out_dir=out)) == whole
    assert fits == [3, None, 3]  # the candidate that was finished is not fitted again
    other = rows(production.grid_search(spark, sf001, grid, threshold=0.6, k=3, out_dir=out))
    assert fits == [3, None, 3, 3, 3] and other != whole
