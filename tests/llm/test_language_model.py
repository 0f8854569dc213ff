"""Language-model scores against counters over the whole corpus, and the parts of the compact trie on their own.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from fraudlens.llm import language_model
from fraudlens.llm.language_model import SHORTER_WEIGHT, score_texts, scored_documents
from fraudlens.llm.ngram_trie import EliasFano
from fraudlens.llm.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Plain:
    """The same model with a counter for each order; the end of a text also stands before the next."""

    def __init__(self, texts: list[str | None], order: int):
        self.order, self.counts = order, [Counter() for _ in range(order)]
        for text in texts:
            for ngram in self.ngrams(text):
                for k in range(len(ngram)):
                    self.counts[k][ngram[len(ngram) - k - 1:]] += 1
        self.n, self.known = sum(self.counts[0].values()), len(self.counts[0])

    def words(self, text: str | None) -> tuple:
        return (*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None)

    def ngrams(self, text: str | None) -> list[tuple]:
        words = (None, *self.words(text))
        return [words[max(i - self.order + 1, 0):i + 1] for i in range(1, len(words))]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[0][ngram] + 1) / (self.n + self.known + 1)
        shorter, before = self.probability(ngram[1:]), self.counts[len(ngram) - 2][ngram[:-1]]
        return (self.counts[len(ngram) - 1][ngram] + SHORTER_WEIGHT * shorter) / (before + SHORTER_WEIGHT)

    def row(self, text: str | None) -> tuple[int, int, float, float]:
        words = [(w,) for w in self.words(text)]
        return (len(words), sum(self.counts[0][w] > 0 for w in words), sum(math.log10(self.probability(w)) for w in words),
                sum(math.log10(self.probability(g)) for g in self.ngrams(text)))


def check(got, model: Plain, text: str | None) -> None:
    n_tokens, n_known, base, score = model.row(text)
    assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (n_tokens, n_known, model.n)
    assert math.isclose(got["base_score"], base, rel_tol=1e-9)
    assert abs(got["score"] - score) < 5e-4 * n_tokens + 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_counters(spark, folder, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100_000)
    data = os.path.join(data_root(), folder)
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, data, "documents").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    model = Plain([t for i, t in texts.items() if i not in held], language_model.ORDER)
    rows = scored_documents(spark, data).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (r["doc_id"] in held)
        check(r, model, texts[r["doc_id"]])
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_odd_texts_in_small_blocks_and_shards(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 200)
    monkeypatch.setattr(language_model, "SHARD_NGRAMS", 50)
    texts = [None, "", " \n", "the cat sat", "The CAT sat on the mat", "a a a a a a", "é ü é", "the cat", "b " * 3000, "the cat sat"]
    rows = [(None if i == 3 else i % 9, t, i % 3 != 0, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, words string").repartition(3)
    model = Plain([t for t, r in zip(texts, rows) if r[2]], order)
    got = score_texts(df, F.col("learn"), order=order).collect()
    wanted = sorted(((r[0] if r[0] is not None else -1, *model.row(r[1])) for r in rows))
    found = sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in got)
    for a, b in zip(found, wanted, strict=True):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-6 and abs(a[4] - b[4]) < 5e-4 * b[1]


def test_no_rows_and_no_training_texts(spark):
    df = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert score_texts(df.limit(0), F.lit(True)).count() == 0
    row = score_texts(df, F.lit(None).cast("boolean")).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (3, 0, 0, 0.0)


@pytest.mark.parametrize("n,below", [(0, 1), (1, 5), (10, 100), (1000, 50), (5000, 1 << 40), (20_000, 10 ** 6)])
def test_elias_fano_sequence(n, below):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, below, n))
    packed = EliasFano(EliasFano.encode(values))
    assert (packed.values() == values).all()
    if n:
        at, wanted = rng.integers(0, n, 300), rng.integers(0, below + 5, 300)
        assert (packed.get(at) == values[at]).all()
        place, equal = packed.successor(wanted)
        assert (place == np.searchsorted(values, wanted)).all()
        assert (equal == np.isin(wanted, values)).all()
