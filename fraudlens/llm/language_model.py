"""Scores texts by how well an n-gram model predicts them; the model is learnt from chosen texts of the same corpus.

The model of a large corpus fits neither one task nor one machine, and no task needs all of it. Texts are coded in blocks.
Each block sends its distinct n-grams, with how often its training texts hold them, to shards by hash; a shard adds them up
over all blocks and answers each block. From the answers a block builds the part of the model that its texts use, as a
compact trie in memory, and looks up every word after those before it. What travels grows with the distinct n-grams of the
blocks; a frequent n-gram travels once a block, however often it occurs.

Probabilities are smoothed towards shorter contexts: p(w | h) = (c(hw) + k p(w | h')) / (c(h) + k), where h' is h without its
first word, and single words have p(w) = (c(w) + 1) / (N + V + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.ngram_trie import EliasFano, NgramTrie
from fraudlens.llm.tables import read_table, stored
from fraudlens.llm.text_hash import hashed_words, mix
from fraudlens.session import ship_package

#: Words a context is told apart by, and one more: 2 looks at the word before.
ORDER = 2
#: Weight of the shorter context, in occurrences.
SHORTER_WEIGHT = 2.0
#: Text in a block (one longer text is a block of its own), and n-grams in a shard.
BLOCK_BYTES = 8 << 20
SHARD_NGRAMS = 2 << 20
#: Words looked up at once.
SLICE_WORDS = 1 << 15
#: Stands for the end of a text, and for the start of the next.
END = np.uint64(1)

_BLOCK = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                    ("sizes", pa.list_(pa.int64())), ("vocabulary", pa.binary()), ("words", pa.binary())])
_BLOCK_SCHEMA = "block bigint, ids array<bigint>, learn array<boolean>, sizes array<bigint>, vocabulary binary, words binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32 with equal bytes together, which compress well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(ordered)])


def _code_block(number: int, rows: list[tuple]) -> pa.RecordBatch:
    """One block: its vocabulary as hashes (the end first), and every text as places in it, with its end."""
    hashes, sizes = [], []
    for _, words, begins in hashed_words([text for _, _, text in rows]):
        for a, b in zip(begins[:-1], begins[1:]):
            hashes += [words[a:b], [END]]
            sizes.append(int(b - a) + 1)
    words = np.concatenate(hashes).astype(np.uint64)
    vocabulary = np.sort(words)
    vocabulary = vocabulary[_starts(vocabulary)]
    vocabulary = np.concatenate(([END], vocabulary[vocabulary != END]))
    order = np.argsort(vocabulary)
    places = order[np.searchsorted(vocabulary, words, sorter=order)]
    return pa.RecordBatch.from_pylist([{"block": number, "ids": [r[0] for r in rows], "learn": [r[1] for r in rows], "sizes": sizes,
                                        "vocabulary": vocabulary.tobytes(), "words": _packed(places)}], schema=_BLOCK)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext
    number, rows, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            size += len(row[2] or b"") + 1
            if size >= BLOCK_BYTES:
                yield _code_block(number, rows)
                number, rows, size = number + 1, [], 0
    if rows:
        yield _code_block(number, rows)


class _Block:
    """A coded block's words, and its distinct n-grams order by order."""

    def __init__(self, sizes: list, learn: list, vocabulary: bytes, words: bytes):
        self.sizes = np.array(sizes, np.int64)
        self.vocabulary = np.frombuffer(vocabulary, np.uint64)
        self.words = _unpacked(words)
        self.ends = np.cumsum(self.sizes)
        self.learn = np.repeat(np.array(learn, bool), self.sizes)
        #: Words of a text's own context at each place, counting the end of the text before.
        self.reach = np.arange(len(self.words)) - np.repeat(self.ends - self.sizes, self.sizes) + 1

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each order: context (a node of the order before), word, hash and occurrences in training texts."""
        n = len(self.vocabulary)
        nodes, hashes = self.words, self.vocabulary
        yield np.zeros(n, np.int64), np.arange(n), hashes, np.bincount(self.words[self.learn], minlength=n)
        for depth in range(1, order):
            there = np.flatnonzero(self.reach >= depth)
            keys = np.concatenate(([0], nodes[:-1]))[there] * n + self.words[there]
            ordered = np.sort(keys * 2 + self.learn[there])
            first = _starts(ordered >> 1)
            distinct = ordered[first] >> 1
            context, word = distinct // n, distinct % n
            hashes = mix((hashes[context] * np.uint64(3)) ^ self.vocabulary[word])
            yield context, word, hashes, np.add.reduceat(ordered & 1, first)
            if depth + 1 < order:
                nodes = np.zeros(len(self.words), np.int64)
                nodes[there] = np.searchsorted(distinct, keys)


def _asker(order: int, widths: list[int], shard_bits: list[int]):
    """Each block's n-grams for every shard: sorted keys of some leading bits of their hashes, and their counts."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row["sizes"], row["learn"], row["vocabulary"], row["words"])
                for depth, (_, _, hashes, counts) in enumerate(block.ngrams(order)):
                    place = np.argsort(hashes)
                    keys, counts = hashes[place] >> np.uint64(64 - widths[depth]), counts[place]
                    shift = widths[depth] - shard_bits[depth]
                    edges = np.searchsorted(keys, np.arange(1, 1 << shard_bits[depth], dtype=np.uint64) << np.uint64(shift))
                    edges = [0, *edges.tolist(), len(keys)]
                    rows = [{"depth": depth, "shard": s, "block": row["block"], "counts": _packed(counts[a:b]),
                             "keys": EliasFano.encode(keys[a:b] - (np.uint64(s) << np.uint64(shift)))}
                            for s, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                        ("depth", pa.int32()), ("shard", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))
    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """The corpus-wide counts of a shard's n-grams, for each block in the order in which it asked."""
    keys = [EliasFano(k.as_buffer()).values() for k in asked["keys"]]
    edges = np.cumsum([0] + [len(k) for k in keys])
    keys = np.concatenate(keys)
    place = np.argsort(keys, kind="stable")
    first = _starts(keys[place])
    sums = np.add.reduceat(np.concatenate([_unpacked(c.as_py()) for c in asked["counts"]])[place], first)
    totals = np.empty(len(keys), np.int64)
    totals[place] = np.repeat(sums, np.diff(np.append(first, len(keys))))
    known = [int((sums > 0).sum())] + [0] * (len(edges) - 2)
    return pa.table({"depth": asked["depth"], "shard": asked["shard"], "block": asked["block"], "known": pa.array(known, pa.int64()),
                     "totals": pa.array([_packed(totals[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())})


def _smoothed_trie(ngrams: list[tuple], counts: list[np.ndarray], n_tokens: int, n_known: int) -> NgramTrie:
    """The trie of a block's n-grams that occur in training texts."""
    single = np.log10((counts[0] + 1) / (n_tokens + n_known + 1))
    fade = [np.log10(SHORTER_WEIGHT / (c + SHORTER_WEIGHT)) for c in counts]
    trie = NgramTrie(single, fade[0])
    kept_before = np.arange(len(single))
    paths = np.arange(len(single))[:, None]
    for depth in range(1, len(ngrams)):
        context, word = ngrams[depth][:2]
        kept = np.flatnonzero(counts[depth] > 0)
        paths = np.concatenate((paths[context], word[:, None]), axis=1)
        shorter = trie.log10(paths[kept][:, 1:].ravel(), np.tile(np.arange(depth), len(kept)))[depth - 1::depth]
        before = counts[depth - 1][context[kept]]
        log10 = np.log10((counts[depth][kept] + SHORTER_WEIGHT * 10.0 ** shorter) / (before + SHORTER_WEIGHT))
        trie.add(kept_before[context[kept]], word[kept], log10, fade[depth][kept])
        kept_before = np.full(len(counts[depth]), -1)
        kept_before[kept] = np.arange(len(kept))
    return trie


def _scorer(order: int, n_tokens: int, n_known: int):
    """Scores a block's texts with the counts that its shards sent."""
    def score(coded: pa.Table, answers: pa.Table) -> pa.Table:
        row = coded.to_pylist()[0]
        block = _Block(row["sizes"], row["learn"], row["vocabulary"], row["words"])
        ngrams = list(block.ngrams(order))
        parts = sorted(zip(*(answers[c].to_pylist() for c in ("depth", "shard", "totals"))), key=lambda a: a[:2])
        counts = []
        for depth, (_, _, hashes, _) in enumerate(ngrams):
            totals = np.empty(len(hashes), np.int64)
            totals[np.argsort(hashes)] = np.concatenate([_unpacked(t) for d, _, t in parts if d == depth])
            counts.append(totals)
        trie = _smoothed_trie(ngrams, counts, n_tokens, n_known)
        base = np.log10((counts[0] + 1) / (n_tokens + n_known + 1))
        starts, found = block.ends - block.sizes, []
        first = 0
        while first < len(starts):
            last = max(int(np.searchsorted(block.ends, starts[first] + SLICE_WORDS, side="right")), first + 1)
            words = np.concatenate(([0], block.words[starts[first]:block.ends[last - 1]]))
            reach = np.concatenate(([0], block.reach[starts[first]:block.ends[last - 1]]))
            at = starts[first:last] - starts[first]
            found.append([np.add.reduceat(v[1:], at) for v in (counts[0][words] > 0, base[words], trie.log10(words, reach))])
            first = last
        known, base_score, total = (np.concatenate(v) for v in zip(*found))
        return pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "learnt": pa.array(row["learn"]), "n_tokens": block.sizes,
                         "n_known": known.astype(np.int64), "base_score": base_score, "score": total})
    return score


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """The log10 probability of every text by a model of the texts where ``learn`` is true.

    Texts are lower-cased (A to Z) and split at white space; the end of a text counts as a word. ``base_score`` uses single
    words alone. A NULL or empty text has only its end. Rows are scored one by one, repeated ones too; a NULL ``learn`` counts
    as false, other columns are ignored, and without training texts every word is unknown. Words are told apart by 64-bit
    hashes and longer n-grams by enough bits that fewer than one in ten million shares its key with another.

    Returns ``doc_id, learnt, n_tokens, n_known`` (words seen in training texts), ``train_tokens, base_score, score``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text_col).cast("binary").alias("text"))
    coded = stored(rows.mapInArrow(_blocks, _BLOCK_SCHEMA), "text-blocks")
    pairs = F.arrays_zip("sizes", "learn")
    sizes = coded.select(F.explode(pairs).alias("t")).agg(F.sum("t.sizes"), F.sum(F.when(F.col("t.learn"), F.col("t.sizes")))).first()
    n_all, n_tokens = sizes[0] or 0, sizes[1] or 0
    shard_bits = [max(n_all // SHARD_NGRAMS, 1).bit_length()] * order
    widths = [63] + [min(max(n_all, 1).bit_length() + 24, 63)] * (order - 1)
    asked = coded.mapInArrow(_asker(order, widths, shard_bits), "depth int, shard int, block bigint, keys binary, counts binary")
    answers = stored(asked.groupBy("depth", "shard").applyInArrow(
        _answer, "depth int, shard int, block bigint, known bigint, totals binary"), "ngram-counts")
    n_known = answers.where("depth = 0").agg(F.sum("known")).first()[0] or 0
    scored = coded.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scorer(order, n_tokens, n_known),
        "doc_id bigint, learnt boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "learnt", "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"),
                         "base_score", "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one in seven is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known",
                                               "train_tokens", "base_score", "score")
