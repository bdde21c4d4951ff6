"""Column roles of a cohort file.

A cohort file has one row per participant: a numeric id, many numeric risk
scores, one categorical column and (in the labelled file) a 0/1 label. The
roles are parameters so the same jobs run on cohorts of any width.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def _prs_names(count: int) -> tuple[str, ...]:
    return tuple(f"prs_{i:04d}" for i in range(1, count + 1))


# The ancestry codes a valid row may carry, in sort order.
ANCESTRY_LEVELS = ("AFR", "AMR", "EAS", "EUR")


@dataclass(frozen=True)
class CohortLayout:
    """Names of the id, score, category and label columns of a cohort."""

    id_col: str = "id"
    category_col: str = "predicted_ancestry"
    label_col: str = "breast_cancer"
    score_cols: tuple[str, ...] = field(default_factory=lambda: _prs_names(256))
    category_levels: tuple[str, ...] = ANCESTRY_LEVELS

    @property
    def n_scores(self) -> int:
        return len(self.score_cols)


DEFAULT_LAYOUT = CohortLayout()


def table_path(data_dir: str, name: str) -> str:
    """Location of a named parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
