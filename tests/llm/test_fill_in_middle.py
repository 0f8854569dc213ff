"""Fill-in-the-middle rearrangement against a plain version with string slices, on tables and on odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from conftest import data_root
from fraudlens.llm.fill_in_middle import UnitSkipList, fill_in_middle, original_text, rearranged_documents, unit_ends
from fraudlens.llm.tables import read_table

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(key: object, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    a, b, change, order = (int(sha(f"42:{key}")[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or change % 100 >= 50 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    first, last = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if order % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_plain_version(spark, folder):
    data = os.path.join(data_root(), folder)
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, data, "documents").collect()}
    for row in rearranged_documents(spark, data).collect():
        *counts, output = plain_version(row["doc_id"], texts[row["doc_id"]])
        assert tuple(row)[1:] == (*counts, sha(output), sha(texts[row["doc_id"]] or "")), row["doc_id"]


def test_odd_texts_and_columns(spark):
    texts = [None, "", " ", "\n\t", "one", " one", "one ", "a<", "<S", "x <P> y", "é ü ß 😀 z", "w " * 50_000, "line\n" * 9]
    rows = [(None if i % 5 == 4 else i, t, "x") for i, t in enumerate(texts * 4)]
    df = spark.createDataFrame(rows, "id long, text string, output string").repartition(3)
    made = df.select("*", fill_in_middle("text", "id", rate=100).alias("made"))
    got = made.select("id", "text", "output", "made.form", original_text(made["made.output"], made["made.form"]).alias("back")).collect()
    assert len(got) == len(rows)
    assert all(r["back"] == (r["text"] or "") and r["output"] == "x" for r in got)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert made.limit(0).collect() == []


@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 64, 65, 1000])
def test_skip_list_reaches_every_rank(n):
    rng = random.Random(n)
    text = "".join(" " * rng.randint(1, 3) + "é" * rng.randint(1, 9) for _ in range(n))
    ends = unit_ends(text)
    units = UnitSkipList(ends)
    assert [units.code_points(rank) for rank in range(n + 1)] == [0, *np.asarray(ends).tolist()]
