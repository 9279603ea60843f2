import numpy as np
import pandas as pd
import pytest

from playmart.operators import products


def best_of_all(left, right, known, k):
    """Every pair compared."""
    rows = set()
    for i, x in enumerate(left):
        order = sorted((-float(np.dot(x, y)), j) for j, y in enumerate(right) if (i, j) not in known)
        rows |= {(i, j, -score, rank) for rank, (score, j) in enumerate(order[:k], 1)}
    return rows


@pytest.mark.parametrize("longest", [1000, 16])
def test_largest_products_are_those_of_all_pairs(spark, monkeypatch, longest):
    """Small whole numbers give many ties; row 0 knows most others, row 1 all but three."""
    monkeypatch.setattr(products, "CELL", 20)
    draw = np.random.default_rng(5)
    left = draw.integers(-3, 4, (50, 3)) + [[4, 0, 0]]
    right = draw.integers(-2, 3, (300, 3)) * draw.integers(0, 6, (300, 1))
    known = {(0, j) for j in range(300) if j % 9} | {(1, j) for j in range(297)} | {(i, (i * 7 + s) % 300) for i in range(2, 50) for s in range(5)}
    table = lambda rows: spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(rows)], "id int, features array<float>")
    got = products.largest_products(table(left), table(right), spark.createDataFrame(sorted(known), "id int, item int"), 5, longest)
    assert {(r["id"], r["item"], r["score"], r["rank"]) for r in got.collect()} == best_of_all(left, right, known, 5)


def test_a_zero_vector_gets_rows_too(spark):
    rows = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(30)], "id int, features array<float>")
    got = products.largest_products(rows.where("id = 0"), rows, spark.createDataFrame([(0, 29)], "id int, item int"), 4, longest=8).collect()
    assert [r["score"] for r in got] == [0.0] * 4 and 29 not in {r["item"] for r in got}


def test_short_vectors_are_not_compared(monkeypatch):
    """Of 50 steps over ever shorter vectors, only the first few are taken."""
    monkeypatch.setattr(products, "STEP", 20)
    steps, needs = [], products._needs
    monkeypatch.setattr(products, "_needs", lambda *a: steps.append(1) or needs(*a))
    others = np.array([[1 / (1 + i), 0.1 / (1 + i)] for i in range(1000)])
    rows = pd.DataFrame({"id": [1, 2], "features": [[1.0, 0.0], [1.0, 1.0]], "known": [None, [0, 1]], "least": -np.inf})
    found = products._search(rows, np.arange(1000), others, 3)
    assert [list(x) for x in found["items"]] == [[0, 1, 2], [2, 3, 4]]
    assert len(steps) <= 4
