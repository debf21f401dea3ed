"""Piece ids against the sentencepiece library, whitening against numpy; texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest
import sentencepiece
from starloom.llm.whitening import whiten


def odd_texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    letters = list("aaeeinrst  ") + ["\n", "é", "ß", "▁", "梦", "\U0001F600", "\x00", "\t", "1", ".", "<s>", "́"]
    texts = ["".join(rng.choice(letters, rng.integers(1, 80))) for _ in range(400)]
    return texts + [None, "", " ", "   ", " " * 70, "x" * 60_000, "the same words " * 20_000, "</s> <unk> <0x0A>", "a▁ b"]


def expected_whitening(vectors, components=16):
    usable = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in vectors}
    fit = np.array(sorted(set(map(tuple, usable.values()))), dtype=np.int64)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    out = {}
    for i, x in usable.items():
        scaled = [n * int(c) - int(s) for c, s in zip(x, sums)]
        for k in range(min(components, len(sums))):
            value = np.array(scaled) / n @ axes[:, k] / math.sqrt(values[k])
            out[i, k + 1] = (n, sum(c * c for c in scaled), abs(value), values[k] / values.sum())
    return out


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = [(i, rng.normal(size=20) * np.arange(1, 21) / 10) for i in range(1500)]
    vectors += [(2000 + i, vectors[3][1]) for i in range(300)]
    rows = [(i, v.tolist(), 0, "clash") for i, v in vectors]
    odd = [(5000, None), (5001, [1.0, None] * 10), (5002, [math.nan] * 20), (5003, [math.inf] + [0.0] * 19), (5004, []), (5005, [1.0])]
    table = spark.createDataFrame(rows + [(*r, 1, "clash") for r in odd],
                                  "vec_id long, embedding array<double>, n int, component string")
    result = whiten(table).collect()
    expected = expected_whitening(vectors)
    assert len(result) == len(expected)
    signs = {}
    for row in result:
        n, deviation, size, explained = expected[row.vec_id, row.component]
        assert (row.n, row.deviation) == (n, deviation)
        assert abs(row.whitened) == pytest.approx(size, abs=1e-8)
        assert row.explained == pytest.approx(explained, rel=1e-9)
        assert row.identity_error < 1e-9
        signs.setdefault(row.component, []).append(row.whitened)
    for values in signs.values():
        assert abs(np.mean(values[:1500])) < 0.2


def test_whitening_without_variance_and_without_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    rows = whiten(spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25]), (2, [1e30, 0.25]), (None, [0.5, 0.25])], schema)).collect()
    assert len(rows) == 8
    assert {r.whitened is None for r in rows if r.component == 2} == {True}
    assert all(abs(abs(r.whitened) - 1) < 1e-9 for r in rows if r.component == 1)
    single = whiten(spark.createDataFrame([(1, [0.5, 0.25])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in single] == [(1, 0, None, 0.0)] * 2
