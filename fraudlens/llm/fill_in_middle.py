"""Rearranges texts for fill-in-the-middle training, so that a model learns to write what lies between two passages.

A text is cut at two random ranks of its units (words with the white space before them). An indexable skip list over the
units finds both cuts: the links of every lane carry how many units and how many code points they pass, so a descent that
adds up widths ends exactly at the wanted rank and knows its place in the text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import hex_digest, read_table, whole_text
from fraudlens.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Links of a lane under one link of the lane above.
STRIDE = 8

RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
_ARROW_RESULT = [pa.field("n", pa.int64()), pa.field("form", pa.string()), pa.field("prefix_chars", pa.int64()),
                 pa.field("middle_chars", pa.int64()), pa.field("output", pa.string())]


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of a text ends, in code points: after every word, and after white space that ends the text."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    space = np.concatenate(((points == 32) | ((points >= 9) & (points <= 13)), [True]))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(points)) if len(points) and space[-2] else ends


class UnitSkipList:
    """The units of a text in lanes of links; each link has its width in units and in code points."""

    def __init__(self, ends: np.ndarray):
        units, chars = np.ones(len(ends), dtype=np.int64), np.diff(ends, prepend=0)
        self.lanes = [(units, chars)]
        while len(units) > STRIDE:
            first = np.arange(0, len(units), STRIDE)
            units, chars = np.add.reduceat(units, first), np.add.reduceat(chars, first)
            self.lanes.append((units, chars))

    def code_points(self, rank: int) -> int:
        """Length in code points of the first ``rank`` units."""
        link = passed = length = 0
        for units, chars in reversed(self.lanes):
            link *= STRIDE
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                length += int(chars[link])
                link += 1
        return length


def _arranged(text: str, key: str, rate: int, suffix_first: int) -> tuple:
    """One text's :data:`RESULT`; the output of a plain text is None."""
    ends = unit_ends(text)
    n = len(ends)
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, change, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or change % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, None
    units = UnitSkipList(ends)
    a, b = (units.code_points(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        form, output = SUFFIX_FIRST, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = PREFIX_FIRST, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, form, a, b - a, output


def fill_in_middle(text: str | Column, key: str | Column, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> Column:
    """Each text rearranged for fill-in-the-middle training, as a column of :data:`RESULT`.

    Of all texts ``rate`` percent are cut, of these ``suffix_first`` percent into suffix, prefix, middle and the rest into
    prefix, suffix, middle. ``seed`` and ``key``, the row's id, decide: equal keys are treated alike, and NULL is a key
    too. A NULL text counts as empty. Empty texts and texts that contain a mark stay plain, so every output can be
    turned back (:func:`original_text`). As a column it leaves the table's other columns alone, whatever their names.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf(RESULT)
    def arrange(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = [_arranged(t.as_py(), k.as_py(), rate, suffix_first) for t, k in zip(texts, keys)]
        columns = zip(*rows) if rows else [()] * len(_ARROW_RESULT)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_RESULT)], fields=_ARROW_RESULT)

    whole = whole_text(text)
    row_key = F.concat(F.lit(f"{seed}:"), F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("")))
    made = arrange(whole, row_key)
    return made.withField("output", F.coalesce(made["output"], whole))


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form alone."""
    def put_back(first: str, second: str, order: str) -> Column:
        return F.regexp_replace(output, rf"(?s)\A{first}(.*?){second}(.*?){MIDDLE}(.*)\z", order)

    return F.when(form == PREFIX_FIRST, put_back(PREFIX, SUFFIX, "$1$3$2")) \
        .when(form == SUFFIX_FIRST, put_back(SUFFIX, PREFIX, "$2$3$1")).otherwise(output)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut, with digests of the rearranged and of the restored text."""
    made = read_table(spark, data_dir, "documents").select("doc_id", fill_in_middle("text", "doc_id").alias("made"))
    return made.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                       hex_digest(F.col("made.output")).alias("output_sha256"),
                       hex_digest(original_text(F.col("made.output"), F.col("made.form"))).alias("restored_sha256"))
