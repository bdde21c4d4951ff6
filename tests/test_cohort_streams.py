"""Cohort files that land one after the other: curated rows, quarantine and predictions."""

import math

from polyrisk.layout import CohortLayout
from polyrisk.plans import cohort, streams
from polyrisk.plans.models import score_fixed_c
from polyrisk.streaming.cohort import stream_ingest_cohort
from polyrisk.streaming.sinks import read_batches
from tests.oracle import normalized

LAYOUT = CohortLayout(score_cols=("prs_0001", "prs_0002"))
COLUMNS = "id long, predicted_ancestry string, breast_cancer int, prs_0001 double, prs_0002 double"

# Made-up participants.
FILES = [
    [(1, "EUR", 0, 0.0, 1.0), (2, " eur", 1, 0.5, 0.5), (3, "AFR", 1, 0.1, 0.2), (4, "A", 0, 0.1, 0.1)],
    [(1, "EUR", 0, -0.0, 1.0), (2, " eur", 1, 0.5, 0.5), (3, "AFR", 0, 0.1, 0.2), (5, "EAS", None, 1.0, 1.0)],
    [(3, "AFR", 1, 0.1, 0.2), (6, "AMR", 1, math.nan, 1.0), (7, "AMR", 1, 0.3, 0.0), (7, "AMR", 1, 0.3, -0.0)],
]


def test_quarantine_keeps_whole_rows_and_signed_zeros_are_equal(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(str(tmp_path / f"file-{i}"))
        landing.mkdir(exist_ok=True)
        for part in (tmp_path / f"file-{i}").glob("*.parquet"):
            part.rename(landing / f"part-{i}.parquet")
        table = stream_ingest_cohort(spark, str(landing), out, layout=LAYOUT)
    assert sorted(map(tuple, table.collect())) == [
        (1, "EUR", 0, [0.0, 1.0]), (2, "EUR", 1, [0.5, 0.5]), (7, "AMR", 1, [0.3, 0.0])]
    aside = read_batches(spark, f"{out}/quarantine",
                         "id long, predicted_ancestry string, breast_cancer int, scores array<double>, reason string")
    assert sorted(str(tuple(r)) for r in aside.drop("batch").collect()) == sorted(map(str, [
        (3, "AFR", 1, [0.1, 0.2], "conflicting_id"), (3, "AFR", 0, [0.1, 0.2], "conflicting_id"),
        (3, "AFR", 1, [0.1, 0.2], "conflicting_id"), (4, "A", 0, [0.1, 0.1], "bad_ancestry"),
        (5, "EAS", None, [1.0, 1.0], "bad_label"), (6, "AMR", 1, [None, 1.0], "bad_score")]))


def test_streams_give_the_batch_results(spark, odd):
    got, want = streams.stream_ingest_cohort(spark, odd), cohort.clean_train(spark, odd)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.select(*got.columns).collect())))


def test_arrivals_get_the_production_scores(spark, sf001):
    got, want = streams.stream_score_arrivals(spark, sf001), score_fixed_c(spark, sf001)
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in want.collect()])
