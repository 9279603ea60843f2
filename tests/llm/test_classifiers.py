"""Classifiers of quality and toxicity on made-up labelled texts."""

import random

import numpy as np
import pytest

from playmart.llm import support_vectors, toxicity

WORDS = "the river ran past a quiet house while people talked about music and the weather in town".split()
#: Made-up insults for toxic texts.
INSULTS = ["moron", "loser", "idiot"]


def prose(r, count):
    return " ".join(r.choice(WORDS) for _ in range(count)).capitalize() + "."


def junk(r, count):
    return " ".join(r.choice(["###", "CLICK", "buy!!", "%%", "http", "77 77", "$$$"]) for _ in range(count))


@pytest.fixture(scope="module")
def judged(spark):
    """Good and bad texts in turn, one bad text copied until it fills a third of the rows, and odd rows."""
    r = random.Random(3)
    rows = [(i, prose(r, 30) if i % 2 else junk(r, 30), i % 2) for i in range(600)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(300)]
    rows += [(2000, None, 0), (2001, "", 0), (2002, "x" * 200_000, 0), (1, rows[1][1], 1), (2003, "no label", None), (2004, "another label", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3).checkpoint()


def test_quality_of_held_out_texts(judged):
    model = support_vectors.fit(judged.where("doc_id % 5 != 0"), support_vectors.style)
    rows = support_vectors.score(judged.drop("label"), model, support_vectors.style).collect()
    assert len(rows) == judged.count() and all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in rows if r.doc_id < 600 and r.doc_id % 5 == 0]
    assert sum(right) >= 0.98 * len(right)
    assert len({r.score for r in rows if r.doc_id == 1}) == 1


def test_copies_are_one_example_with_their_weight(judged, monkeypatch):
    seen = []
    fitted = support_vectors.coordinate_descent
    monkeypatch.setattr(support_vectors, "coordinate_descent", lambda rows, labels, copies, ratio: seen.append(copies) or fitted(rows, labels, copies, ratio))
    monkeypatch.setattr(support_vectors, "to_probability", lambda margins, labels, copies: seen.append(copies) or (1.0, 0.0))
    support_vectors.fit(judged, support_vectors.style)
    copies = np.concatenate(seen)
    labelled = judged.where("label IN (0, 1)")
    assert copies.sum() == labelled.count() and copies.max() == 301
    assert len(copies) == labelled.select("text", "label").distinct().count()


def test_a_copied_row_weighs_like_its_copies():
    rows = [np.array([k % 3, 3 + k % 2]) for k in range(6)]
    labels, ratio = np.array([1, -1, 1, -1, 1, -1]), np.array([1.0, -1.0, 0.5, 2.0, -2.0])
    once = support_vectors.coordinate_descent(rows, labels, np.array([3.0, 1, 1, 1, 1, 1]), ratio, epochs=400)
    thrice = support_vectors.coordinate_descent([rows[0]] * 2 + rows, np.append([1, 1], labels), np.ones(8), ratio, epochs=400)
    assert np.allclose(once, thrice, atol=1e-3)


def test_toxicity_of_long_empty_and_repeated_texts(spark):
    r = random.Random(8)
    rows = [(i, prose(r, 20) + (f" you {r.choice(INSULTS)}" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, label int")
    odd = [(900, None), (901, ""), (902, prose(r, 50_000)), (903, "m" * 100_000), (904, "you moron"), (904, "you moron"), (None, "you moron")]
    new = spark.createDataFrame(odd, "doc_id long, text string")
    scored = toxicity.toxicity(known.select("doc_id", "text").unionByName(new), known.select("doc_id", "label"))
    got = [(x.doc_id, x.score) for x in scored.collect() if x.doc_id is None or x.doc_id >= 900]
    assert len(got) == len(odd)
    assert all((score >= 0.5) == (doc in (None, 904)) for doc, score in got)
    none = toxicity.toxicity(new.limit(0), known.select("doc_id", "label").limit(0))
    assert none.count() == 0 and none.columns == ["doc_id", "score"]
