"""Vector codes against plain full rescans in Python integers, with odd vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest

from conftest import data_root
from fraudlens.llm.tables import read_table
from fraudlens.llm.vector_codes import compress_vectors, compressed_embeddings, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain_version(rows: list, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[list, np.ndarray]:
    """(id, codes, error, label) of every kept vector, and the codebooks."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    x = np.array([v for _, v, _ in kept], dtype=object).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def assign() -> tuple[np.ndarray, np.ndarray]:
        distance = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2).T, distance.min(axis=2).sum(axis=0)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in set(codes[:, p]):
                own = x[codes[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    codes, errors = assign()
    return [(i, c.tolist(), int(e), label) for (i, _, label), c, e in zip(kept, codes, errors)], books


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_match_plain_version(spark, folder):
    data = os.path.join(data_root(), folder)
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in read_table(spark, data, "embeddings").collect()]
    expected, books = plain_version(rows)
    by_label = Counter()
    for _, _, error, label in expected:
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    got = sorted((tuple(r) for r in compressed_embeddings(spark, data).collect()), key=str)
    assert got == sorted(((i, "".join(f"{c:02x}" for c in codes), error, by_label[label], digest)
                          for i, codes, error, label in expected), key=str)


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    vectors = [[0.5] * 4, [0.5] * 4, [-0.25, 1.0, 2.0, 1000.0], None, [None, 1.0, 1.0, 1.0], [nan] * 4, [1.0, 1.0, inf, 1.0],
               [0.1, 0.2, 0.3, 0.4], [30000.0, -30000.0, 0.0, 0.0]] * 3
    rows = [(None if i == 7 else i // 2, v, None if i % 4 == 0 else i % 3) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    coded, books = compress_vectors(df, parts=2, entries=5)
    expected, plain = plain_version(rows, parts=2, entries=5)
    assert sorted((r["vec_id"] or -1, r["codes"], sum(r["errors"]), r["label"] or -1) for r in coded.collect()) == \
        sorted((i or -1, c, e, label or -1) for i, c, e, label in expected)
    assert (books.entries == plain.astype(int)).all()


def test_short_vectors_end_in_zeros_and_empty_tables_give_nothing(spark):
    df = spark.createDataFrame([(1, [1.0], 0, "x"), (2, [1.0, 0.0, 0.0], 0, "x"), (3, [], 0, "x")], SCHEMA)
    coded, _ = compress_vectors(df, parts=2, entries=2)
    codes = {r["vec_id"]: r["codes"] for r in coded.collect()}
    assert codes[1] == codes[2] and len(codes) == 3
    coded, books = compress_vectors(df.limit(0), parts=2)
    assert coded.count() == 0 and books.digest_text() == ""


def test_only_moved_entries_are_compared_without_a_change_in_the_result():
    rng = np.random.default_rng(3)
    parts, before = rng.integers(-9, 9, (3000, 3)), rng.integers(-9, 9, (20, 3))
    codes, errors = np.zeros(3000, np.int64), np.zeros(3000, np.int64)
    reassign(parts, codes, errors, before, np.ones(20, bool))
    after = before.copy()
    after[[3, 11]] = rng.integers(-9, 9, (2, 3))
    reassign(parts, codes, errors, after, (after != before).any(axis=1))
    distance = ((parts[:, None] - after[None]) ** 2).sum(axis=2)
    assert (codes == distance.argmin(axis=1)).all() and (errors == distance.min(axis=1)).all()
