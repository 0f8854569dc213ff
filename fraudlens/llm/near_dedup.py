"""Near-duplicate documents by one-permutation MinHash, star-shaped candidates and an exact join for what they leave.

Two documents are linked when their sets of word shingles have a similarity (shared over all shingles) of at least
0.75; a group is everything reachable over links. One hash of every shingle serves all signature positions: its top
bits choose a position and each position keeps its smallest hash. Empty positions borrow from filled ones in an order
that depends on the position alone (optimal densification). Documents with equal bands meet in a bucket, and there
only one document, the hub, is paired with the others, so pairs grow with the number of documents and not with its
square. Pairs whose signatures agree enough are confirmed on full shingle sets. Then buckets that still hold several
groups get more hubs, until a round links nothing new.

Stars find most links cheaply, but can miss some. An exact join then finds every link that is left between two groups.
The shingles of all sets are put in one order, rare ones first. Two sets that are similar enough must share one of
their first shingles in that order, so only sets that do, and that are in different groups, are compared.

Parities of the sets tell most of those pairs apart without their texts: bit k says whether an odd number of a set's
hashes fall into cell k. Every bit in which two sets differ needs a shingle that only one of them has, so sets that
differ in too many bits cannot be similar enough. This never rules out a link. Few cells travel with every shingle; the
pairs that are left are told apart by as many cells as large sets need.

Documents with equal sets are one node throughout, so any number of copies costs no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.tables import read_table, stored
from fraudlens.llm.text_hash import mix, shingle_sets
from fraudlens.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 75
POSITIONS = 128
BAND_ROWS = 4
#: Hubs that a bucket has in each round after the first.
LATER_HUBS = 4
#: Bits that a sketch keeps of each signature position.
SKETCH_BITS = 4
#: Positions in which the sketches of a pair must agree before its texts are compared. Pairs with a similarity of exactly
#: 0.75 agree in 98 of the 128 on average, with a standard deviation of 5.
LEAST_AGREEING = 74
#: Sets smaller than this fill too few positions for such an estimate; their short texts are compared at once.
SKETCHED_SIZE = 16
#: Cells of the parities of a set. Unrelated sets differ in about half of them, which rules out a link up to about 800
#: shingles each.
PARITY_CELLS = 512
#: About how many documents are read to learn which shingles are common, and how many of those are kept. They only decide
#: how many pairs are compared; any order of shingles finds the same links.
SAMPLED_DOCUMENTS = 10_000
COMMON_SHINGLES = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _borrow_order(tries: int = 64) -> np.ndarray:
    """For each signature position, the positions to borrow from, in order."""
    at = np.arange(POSITIONS, dtype=np.uint64)[:, None] * _STEP + np.arange(1, tries + 1, dtype=np.uint64)[None, :]
    return (mix(mix(at)) % np.uint64(POSITIONS)).astype(np.int64)


BORROW = _borrow_order()


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set given as ascending 64-bit hashes; the set must not be empty."""
    starts = (np.arange(POSITIONS, dtype=np.uint64) << np.uint64(64 - POSITIONS.bit_length() + 1))
    first = np.searchsorted(shingles, starts)
    filled = np.diff(np.append(first, len(shingles))) > 0
    values = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        usable = filled[BORROW[empty]]
        lender = BORROW[empty, usable.argmax(axis=1)]
        lost = ~usable.any(axis=1)  # too few filled positions to meet one by chance: take the nearest hash of all
        if lost.any():
            filled_at = np.flatnonzero(filled)
            lender[lost] = filled_at[BORROW[empty[lost], 0] % len(filled_at)]
        values[empty] = values[lender]
    return values


def bands(positions: np.ndarray) -> np.ndarray:
    """One hash for each band of :data:`BAND_ROWS` positions of a signature."""
    rows = positions.reshape(-1, BAND_ROWS)
    out = np.arange(1, len(rows) + 1, dtype=np.uint64) * _STEP
    for k in range(BAND_ROWS):
        out = mix((out ^ rows[:, k]) * _STEP)
    return out


def sketch(positions: np.ndarray) -> np.ndarray:
    """The lowest bits of all positions of a signature: first bit 0 of each position, 64 to a number, then bit 1, and so on."""
    bits = positions[None, :] >> np.arange(SKETCH_BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).ravel()).view(np.int64)


def _sketches_agree(a: str, b: str) -> Column:
    """Whether the sketches in two columns agree in enough positions."""
    words = POSITIONS // 64
    differing = [reduce(Column.bitwiseOR, [F.col(a)[k].bitwiseXOR(F.col(b)[k]) for k in range(w, words * SKETCH_BITS, words)])
                 for w in range(words)]
    return sum((F.bit_count(d) for d in differing), F.lit(0)) <= POSITIONS - LEAST_AGREEING


def parities(shingles: np.ndarray, cells: int = PARITY_CELLS) -> np.ndarray:
    """For each cell of hashes whether the set has an odd number there, 64 cells to a number."""
    odd = np.bincount((shingles % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_parities(shingles: np.ndarray) -> np.ndarray:
    """The parities of a set in at least twice as many cells as it has shingles, a power of two."""
    return parities(shingles, max(PARITY_CELLS, 1 << (2 * len(shingles) - 1).bit_length()))


def _parities_allow(size_a: str, size_b: str, odd_a: str, odd_b: str) -> Column:
    """False only if the parities of two sets are known and rule out that they are similar enough."""
    differing = sum((F.bit_count(F.col(odd_a)[k].bitwiseXOR(F.col(odd_b)[k])) for k in range(PARITY_CELLS // 64)), F.lit(0))
    return F.coalesce((100 + PERCENT) * differing <= (100 - PERCENT) * (F.col(size_a) + F.col(size_b)), F.lit(True))


def _wide_parities_allow(size_a: str, size_b: str, wide_a: str, wide_b: str) -> Column:
    """The same for wide parities. Sets of similar size have equally many cells, or one has twice as many, which are then halved."""
    def halved(long: Column, short: Column) -> Column:
        n = F.size(short)
        return F.when(F.size(long) <= n, long).otherwise(F.zip_with(F.slice(long, 1, n), F.slice(long, n + 1, n), Column.bitwiseXOR))

    a, b = F.col(wide_a), F.col(wide_b)
    unequal = F.zip_with(halved(a, b), halved(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(unequal, F.lit(0), lambda total, n: total + n)
    return F.coalesce((100 + PERCENT) * differing <= (100 - PERCENT) * (F.col(size_a) + F.col(size_b)), F.lit(True))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the size of its shingle set, a digest of the set, its band hashes, its sketch and its parities."""
    import hashlib

    for batch in batches:
        sizes, digests, banded, sketches, odd, wide = [], [], [], [], [], []
        for found in shingle_sets(batch.column("text").to_pylist(), SHINGLE_WORDS):
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            positions = signature(found) if len(found) else None
            banded.append(None if positions is None else bands(positions).view(np.int64))
            sketches.append(None if positions is None else sketch(positions))
            odd.append(parities(found))
            wide.append(wide_parities(found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             *(pa.array(column, pa.list_(pa.int64())) for column in (banded, sketches, odd, wide))],
            names=["doc_id", "n_shingles", "digest", "bands", "sketch", "odd", "wide"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        left = shingle_sets(batch.column("text_a").to_pylist(), SHINGLE_WORDS)
        right = shingle_sets(batch.column("text_b").to_pylist(), SHINGLE_WORDS)
        keep = []
        for a, b in zip(left, right):
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            both = int(np.count_nonzero(b[at] == a))
            keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The given pairs ``a, b`` that are similar enough, judged on whole texts.

    The texts of the pairs are picked out first. Spark broadcasts the written ids if they are few, so that no other text moves.
    """
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "paired")
    own = stored(texts.join(paired, F.col("doc_id") == F.col("node"), "left_semi"), "paired-texts")
    left, right = own.toDF("a", "text_a"), own.toDF("b", "text_b")
    return stored(pairs.join(left, "a").join(right, "b").mapInArrow(_confirm, "a long, b long"), "links")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the smallest node that it can reach.

    Each node points at its smallest neighbour and pointers are followed to their ends; links between different ends
    are what is left, and the same is done to them. At least half of the nodes go each time, and nothing is collected.
    """
    both = links.union(links.select("b", "a")).toDF("node", "near")
    roots = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("root")), "pointers")
    while True:
        once, twice = roots.toDF("_1", "_2"), roots.toDF("_2", "_3")
        moved = stored(roots.join(once, F.col("root") == F.col("_1")).join(twice, "_2")
                       .select("node", F.col("_3").alias("root"), (F.col("root") != F.col("_3")).alias("moved")), "pointers")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    left, right = roots.toDF("a", "ra"), roots.toDF("b", "rb")
    rest = stored(links.join(left, "a").join(right, "b").where("ra != rb")
                  .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    return roots if rest.isEmpty() else merge_roots(roots, smallest_reachable(rest))


def merge_roots(roots: DataFrame, newer: DataFrame) -> DataFrame:
    """``node, root`` after the roots themselves were joined into groups by ``newer``."""
    ends = newer.toDF("_old", "_new")
    return stored(roots.join(ends, F.col("root") == F.col("_old"), "left")
                  .select("node", F.coalesce("_new", "root").alias("root")), "roots")


def _meetings(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """``band, node, size, weight, bands, sketch`` of all buckets with company, ``bands`` being all of the node's in that table.

    A node weighs more the more company it has in all.
    """
    sizes = stored(placed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes")
    met = stored(placed.join(sizes, "band"), "buckets")
    weights = met.groupBy("node", "size").agg(F.sum("n").alias("weight"), F.collect_list("band").alias("bands")) \
        .join(sketches, ["node", "size"])
    return stored(met.drop("n").join(weights, ["node", "size"]), "meetings")


def _group(meetings: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, root`` of all nodes with company, found by rounds of stars.

    The first hub of a bucket is its node with the most company, which is usually the text that the others were copied
    from. Later hubs, a few at a time, follow hashes and are paired only with nodes of other groups, until a round links
    nothing. A node that meets one hub in several buckets is paired with it in the first of them only, and not at all if
    their sketches or the sizes of their sets rule out a link.
    """
    known = meetings.select("node").distinct()
    roots = stored(known.withColumn("root", F.col("node")), "roots")
    tried, turn = None, 0
    while True:
        state = meetings.join(roots, "node")
        orders = [F.xxhash64("node", F.lit(turn), F.lit(k)) for k in range(LATER_HUBS)] if turn else [F.col("weight")]
        chosen = F.array(*(F.max(F.struct(o.alias("order"), "node", "root", "size", "sketch")) for o in orders))
        hubs = stored(state.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), chosen.alias("hubs"))
                      .where("low != high").select("band", F.explode("hubs").alias("h"))
                      .groupBy(F.col("h.node").alias("hub"), F.col("h.root").alias("hub_root"), F.col("h.size").alias("hub_size"),
                               F.col("h.sketch").alias("hub_sketch"))
                      .agg(F.collect_set("band").alias("hub_bands")).select("*", F.explode("hub_bands").alias("band")), "hubs")
        first_meeting = F.col("band") == F.array_intersect("bands", "hub_bands")[0]
        sizes_agree = 100 * F.least("size", "hub_size") >= PERCENT * F.greatest("size", "hub_size")
        may_link = sizes_agree & ((F.least("size", "hub_size") < SKETCHED_SIZE) | _sketches_agree("sketch", "hub_sketch"))
        pairs = state.join(hubs, "band").where((F.col("root") != F.col("hub_root")) & may_link & first_meeting) \
            .select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        links = _links(pairs, texts)
        if links.isEmpty():
            return roots
        tried = pairs if tried is None else tried.union(pairs)
        left, right = roots.toDF("a", "ra"), roots.toDF("b", "rb")
        between = stored(links.join(left, "a").join(right, "b").select(F.col("ra").alias("a"), F.col("rb").alias("b")), "links") \
            if turn else links
        roots = merge_roots(roots, smallest_reachable(between))
        turn += 1


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of a sample of documents, ascending, and in how many of them each occurs."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in shingle_sets(batch.column("text").to_pylist(), SHINGLE_WORDS):
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    every = max(1, texts.count() // SAMPLED_DOCUMENTS)
    counted = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text").mapInArrow(shingles, "shingle long") \
        .groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 2").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    found = counted.toArrow()
    values, counts = (found.column(c).to_numpy() for c in ("shingle", "n"))
    values = values.astype(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], counts[order]


def first_shingles(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The first shingles of a set in the common order, and how many of them count against sets of its size or larger.

    A similar set shares at least 75% of this one's shingles, so one of the shared ones is among the first quarter. It
    shares at least six in seven if it is not smaller.
    """
    n = len(shingles)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        shingles = shingles[np.argsort(np.where(common[at] == shingles, counts[at], 0), kind="stable")]
    return shingles[:n + 1 + -PERCENT * n // 100], n + 1 + -2 * PERCENT * n // (100 + PERCENT)


def _links_between(roots: DataFrame, texts: DataFrame, odd: DataFrame) -> DataFrame:
    """All links ``a, b`` between nodes of different groups, given ``node, root`` and ``node, size, odd, wide`` of every node."""
    common, counts = _common_shingles(texts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, firsts, against_larger = [], [], []
            for found in shingle_sets(batch.column("text").to_pylist(), SHINGLE_WORDS):
                first, few = first_shingles(found, common, counts)
                sizes.append(len(found))
                firsts.append(first.view(np.int64) if len(found) else [])
                against_larger.append(few)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64())), pa.array(against_larger, pa.int64())],
                names=["node", "size", "firsts", "few"])

    placed = texts.mapInArrow(describe, "node long, size long, firsts array<long>, few long").join(roots, "node") \
        .select("node", "root", "size", "few", F.posexplode("firsts").alias("place", "shingle")) \
        .withColumn("few", F.col("place") < F.col("few"))
    # Each first shingle moves once, and only those that different groups share are kept. The shingles of one passage are
    # mostly shared by the same sets, which then meet once and not once for every shingle.
    sharing = Window.partitionBy("shingle")
    shared = placed.select("node", "root", "size", "few", "place", F.min("root").over(sharing).alias("low"), F.max("root").over(sharing).alias("high"),
                           F.max("few").over(sharing).alias("any_few"), F.bit_xor(F.xxhash64("node", "size")).over(sharing).alias("company")) \
        .where("low != high AND any_few")
    met = stored(shared.groupBy("company", "node", "root", "size").agg(F.min("place").alias("place"), F.max("few").alias("few"))
                 .join(odd.drop("wide"), ["node", "size"]).select("company", "node", "root", "size", "odd", "place", "few"), "met-sets")
    small = met.where("few").drop("few").toDF("company", "a", "ra", "na", "odd_a", "pa")
    large = met.drop("few").toDF("company", "b", "rb", "nb", "odd_b", "pb")
    sizes_agree = (F.col("na") <= F.col("nb")) & (100 * F.col("na") >= PERCENT * F.col("nb"))
    # At the first shingle that two sets share, what follows must still hold enough for a link.
    may_link = (100 + PERCENT) * F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) >= PERCENT * (F.col("na") + F.col("nb"))
    pairs = stored(small.join(large, "company")
                   .where((F.col("ra") != F.col("rb")) & sizes_agree & may_link & _parities_allow("na", "nb", "odd_a", "odd_b"))
                   .select("a", "na", "b", "nb").distinct(), "pairs")
    wide = odd.drop("odd")
    alike = pairs.join(wide.toDF("a", "na", "wide_a"), ["a", "na"]).join(wide.toDF("b", "nb", "wide_b"), ["b", "nb"]) \
        .where(_wide_parities_allow("na", "nb", "wide_a", "wide_b"))
    return _links(stored(alike.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "alike-pairs"), texts)


def _complete(roots: DataFrame, texts: DataFrame, odd: DataFrame) -> DataFrame:
    """``node, root`` after all links that are left between groups were followed."""
    left, right = roots.toDF("a", "ra"), roots.toDF("b", "rb")
    between = stored(_links_between(roots, texts, odd).join(left, "a").join(right, "b")
                     .select(F.col("ra").alias("a"), F.col("rb").alias("b")), "links")
    return roots if between.isEmpty() else merge_roots(roots, smallest_reachable(between))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs of anything but white space, A-Z count as a-z. A text of fewer than five words has one shingle, all
    its words; a NULL, empty or blank text has none and is linked with nothing. ``component_id`` is the smallest id
    in the group and ``kept`` marks that document. Repeated rows with one id share its group; rows without an id are
    kept, in no group. An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    rows = stored(texts.mapInArrow(_describe, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>, odd array<long>, "
                                              "wide array<long>"),
                  "sketches")
    equal = rows.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    sketches = equal.groupBy(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")).agg(F.max("sketch").alias("sketch"))
    # Different texts may share an id and a size; then neither's parities can speak for both.
    odd = equal.groupBy(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")) \
        .agg(*(F.when(F.min(c) == F.max(c), F.max(c)).alias(c) for c in ("odd", "wide")))
    nodes = stored(equal.groupBy("digest").agg(F.min("doc_id").alias("node")), "equal-sets")
    placed = stored(equal.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                    .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"),
                            F.explode(F.array_distinct("bands")).alias("band")), "bands")
    starred = _group(_meetings(placed, sketches), texts)
    roots = _complete(stored(nodes.select("node").distinct().join(starred, "node", "left")
                             .select("node", F.coalesce("root", "node").alias("root")), "roots"), texts, odd)
    named = equal.select("doc_id", "digest").join(nodes, "digest").join(roots, "node") \
        .select(F.col("doc_id").alias("_id"), F.col("root").alias("component_id")).distinct()
    return rows.select("doc_id", "n_shingles").join(stored(named, "groups"), F.col("doc_id") == F.col("_id"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
