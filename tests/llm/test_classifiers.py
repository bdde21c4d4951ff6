"""Held-out accuracy of the trained operators on made-up labelled texts."""

import random

import pytest

from polyrisk.llm import byte_cnn, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones carry symbols after words, toxic ones an invented insult."""
    rng = random.Random(1)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(200)]
    docs, labels = [(-1, None), (-2, "")], [(-1, 1, 0), (-2, None, None), (None, 1, 1), (9999, 0, 1)]
    for i in range(600):
        text = rng.choices(words, k=rng.randint(10, 120))
        bad, toxic = rng.random() < 0.4, rng.random() < 0.3
        if bad:
            text = [w + rng.choice(["***", "$$$"]) for w in text]
        if toxic:
            text.insert(rng.randrange(len(text)), "zgrobnik")
        docs.append((i, " ".join(text)))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string").repartition(2),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("fit, score, label, keep", [
    (lambda d, x: byte_cnn.fit_quality(d, x, steps=80), byte_cnn.score_quality, "quality", byte_cnn.keep_good),
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic", toxicity.keep_civil)])
def test_held_out_accuracy(labelled, fit, score, label, keep):
    docs, labels = labelled
    model = fit(docs, labels)
    scored = score(docs, model)
    assert scored.count() == docs.count() and scored.where("score between 0 and 1").count() == docs.count()
    held = scored.join(labels, "doc_id").where(f"held_out and doc_id >= 0 and {label} is not null")
    assert held.count() > 80
    assert held.where(f"predicted = {label}").count() >= 0.95 * held.count()
    kept = keep(docs, model)
    good = 1 if label == "quality" else 0
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scored.where(f"predicted = {good}").collect()}


def test_without_labels(labelled):
    docs, labels = labelled
    none = labels.where("false")
    assert byte_cnn.score_quality(docs, byte_cnn.fit_quality(docs, none)).where("score = 0.5").count() == docs.count()
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).where("predicted = 0").count() == docs.count()
    assert toxicity.score_toxicity(docs.where("false"), toxicity.fit_toxicity(docs, none)).count() == 0
