"""Near duplicates by an exact Jaccard join over word shingles.

A document's set holds the hashes of its distinct shingles. The hash range is cut
into cells, and a cell's parity word is the XOR of the hashes that fall into it. One
shingle more or less changes one cell, so the number of cells in which two sketches
differ is at most the symmetric difference of the sets. Sets with a Jaccard
similarity of at least t and sizes n and m differ in at most (1-t)/(1+t)*(n+m)
shingles, so of any choice of one cell more than that, made in an order which all
documents share, two similar documents have an equal cell in common (pigeonhole).
Cells that many documents share come last in that order; text that is copied into
many documents therefore doesn't make them candidates.

Cells are matched within bands of set size. Candidates are first each set with a few
pivots that all sets in a cell share. So a large group of near copies grows together by a number of
comparisons in proportion to its size. Then come sets in a cell that are still in different components, but
for pairs that the triangle inequality of the Jaccard distance rules out. A second sketch
of single parity bits, whose Hamming distance is at most the symmetric difference too,
rejects most candidates; only the rest have their sets compared. Equal sets are one node
throughout, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm.frames import components, map_batches, pick, stored
from augur.llm.hashing import distinct, mix, shingle_sets
from augur.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Sets below this size have a cell for each shingle; each band above is four times as wide.
SMALL_SET = 64
BAND_GROWTH = 4
#: Length of the short bit sketches that joins compare, in 64-bit words.
SHORT_SKETCH = 16
#: Most shared cells to move to the end of the order; bounds the broadcast to 16 MB.
MAX_COMMON_CELLS = 1 << 20
#: Sets of a cell that all its others are compared with.
PIVOTS = 12


def set_node(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles; equal sets share it."""
    total = np.sum(mix(shingles, 2), keepdims=True, dtype=np.uint64)
    return int(mix(total ^ np.uint64(len(shingles)), 3).view(np.int64)[0])


def band(size: int) -> int:
    """Size band of a set: 0 below SMALL_SET, then one for each factor BAND_GROWTH."""
    k, top = 0, SMALL_SET
    while size >= top:
        k, top = k + 1, top * BAND_GROWTH
    return k


def allowed_difference(size: int, percent: int) -> int:
    """Largest symmetric difference between a set of this size and a similar one."""
    return (100 - percent) * (size + size * 100 // percent) // (100 + percent)


def cells(shingles: np.ndarray, k: int, percent: int) -> np.ndarray:
    """Keys of the non-empty parity cells of a sketch in size band ``k``."""
    salt = 100 + k
    if k == 0:
        return mix(shingles, salt)
    top = SMALL_SET * BAND_GROWTH ** k
    count = np.uint64(3 * (allowed_difference(top, percent) + 1))
    cell = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    return mix(np.bitwise_xor.reduceat(mix(shingles, 4), starts) ^ mix(cell[starts], 5), salt)


def parity_bits(shingles: np.ndarray, size: int = 0) -> bytes:
    """A bit for each group of hashes: is their number odd? By default twice as many groups as hashes or more."""
    size = size or max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    groups = (mix(shingles, 6) & np.uint64(size - 1)).astype(np.int64)
    return np.packbits(np.bincount(groups, minlength=size) & 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Hamming distance of two bit sketches, the longer one folded to the length of the other."""
    x, y = (np.frombuffer(s, np.uint8) for s in ((a, b) if len(a) <= len(b) else (b, a)))
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _sketches(shingles: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Cells in the set's own band, and in the one below if a similar set can lie there."""
    n = len(shingles)
    if allowed_difference(n, percent):
        own, below = band(n), band(-(-n * percent // 100))
        for k in {own, below}:
            yield cells(shingles, k, percent)


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                      percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns a row per input row: ``key``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest key that is reachable over links. Every link counts, also those of rows without a key; pairs are
    only left uncompared where other links already join them. Null or empty texts and texts without words are
    linked with nothing. Repeated rows stay, in one component. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = pick(docs, doc=key, text=text)
    short_words = [f"w{i}" for i in range(SHORT_SKETCH)]

    def to_nodes(batches):
        for batch in batches:
            sets = list(shingle_sets(batch["text"], words))
            short = np.frombuffer(b"".join(parity_bits(s, 64 * SHORT_SKETCH) for s in sets), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array([set_node(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([parity_bits(s) for s in sets], pa.binary()),
                 *(pa.array(short[i::SHORT_SKETCH]) for i in range(SHORT_SKETCH))],
                ["doc", "node", "n", "bits", *short_words])

    def to_common(batches):
        for batch in batches:
            seen, keys = set(), [np.zeros(0, np.uint64)]
            for s in shingle_sets(batch["text"], words):
                node = set_node(s)
                if node not in seen:
                    seen.add(node)
                    keys += _sketches(s, percent)
            keys = np.sort(np.concatenate(keys))
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
            counts = np.diff(np.append(starts, len(keys))).astype(np.int64)
            often = counts >= 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[starts][often].view(np.int64)), pa.array(counts[often])], ["cell", "n"])

    member = stored(map_batches(docs, to_nodes, "doc " + docs.schema["doc"].dataType.simpleString()
                                + ", node long, n long, bits binary" + "".join(f", {w} long" for w in short_words)),
                    "members")
    nodes = stored(member.where("node is not null").groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("n").alias("n"), *(F.first(c).alias(c) for c in ("bits", *short_words))), "nodes")
    # How common a cell is only orders it; any order that all documents share gives the same result.
    often = (map_batches(docs, to_common, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "cell").limit(MAX_COMMON_CELLS).toArrow().sort_by("cell"))
    common = spark.sparkContext.broadcast((often["cell"].to_numpy(),
                                           np.log2(often["n"].to_numpy()).astype(np.uint64)))

    def to_cells(batches):
        names, levels = common.value
        seen = set()
        for batch in batches:
            nodes, keys, sizes = [], [np.zeros(0, np.uint64)], []
            for s in shingle_sets(batch["text"], words):
                node = set_node(s)
                if node in seen:
                    continue
                if len(seen) < 1_000_000:  # only saves rows; repeated ones are dropped later
                    seen.add(node)
                need = allowed_difference(len(s), percent) + 1
                for own in _sketches(s, percent):
                    if len(own) > need:
                        rank = own >> np.uint64(6)
                        if len(names):
                            at = np.minimum(np.searchsorted(names, own.view(np.int64)), len(names) - 1)
                            rank = rank | (np.where(names[at] == own.view(np.int64), levels[at], 0)
                                           .astype(np.uint64) << np.uint64(58))
                        own = own[np.argpartition(rank, need - 1)[:need]]
                    keys.append(own)
                    nodes.append(node)
                    sizes.append(len(own))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)),
                                              pa.array(np.repeat(np.array(nodes, np.int64), sizes))], ["cell", "node"])

    # Names are hashes, so the least of them under different masks are sets chosen at random.
    masks = mix(np.arange(PIVOTS - 2, dtype=np.uint64), 8).view(np.int64).tolist()
    pivots = ", ".join(f"min(node ^ ({m}L)) over (partition by cell) ^ ({m}L)" for m in masks)
    shared = stored(
        map_batches(docs, to_cells, "cell long, node long")
        .selectExpr("cell", "node", "min(node) over (partition by cell) as head", "max(node) over (partition by cell) as last")
        .where("head <> last")
        .selectExpr("*", "count(*) over (partition by cell) as size", f"array({pivots}) as others")
        .selectExpr("cell", "node", "head", "last", "if(size > 3, array_distinct(others), null) as others"), "cells")
    pivots = F.concat(F.array("head", "last"), F.coalesce("others", F.array().cast("array<long>")))
    pairs = (shared.select("node", F.explode(pivots).alias("pivot")).where("node <> pivot")
             .select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct())
    compared = _compare(docs, nodes, pairs, words, percent)
    links = compared.where("similar").select("a", "b")
    roots = components(links, spark)
    rest = _unsettled(shared, nodes, compared, roots, percent).join(compared, ["a", "b"], "left_anti")
    more = stored(_compare(docs, nodes, rest, words, percent).where("similar").select("a", "b"), "links")
    if not more.isEmpty():
        links = links.union(more).distinct()
        roots = components(links, spark)

    placed = (member.groupBy("node").agg(F.min("doc").alias("first")).where("node is not null")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = placed.groupBy("root").agg(F.min("first").alias("component"))
    placed = placed.join(named, "root").select("node", "component")
    return member.join(placed, "node", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def _compare(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare pairs of nodes (a, b): columns a, b, low, high and similar.

    ``low`` and ``high`` bound the Jaccard distance; they are equal where the sets were compared.
    """
    def to_bounds(batches):
        for batch in batches:
            n, m = batch["n_a"].to_numpy(), batch["n_b"].to_numpy()
            fits = 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
            apart = np.array([least_difference(x, y) if fit else abs(i - j) for x, y, fit, i, j in zip(
                batch["bits_a"].to_pylist(), batch["bits_b"].to_pylist(), fits, n.tolist(), m.tolist())], np.int64)
            # With sizes n and m and a difference of d or more, the distance is 2d / (n + m + d) at least.
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(2 * apart / (n + m + apart))],
                                             ["a", "b", "low"])

    a, b = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))
            for x in "ab")
    bounded = stored(map_batches(pairs.join(a, "a").join(b, "b"), to_bounds, "a long, b long, low double"), "pairs")
    apart = F.col("low") > 1 - percent / 100 + 1e-9
    close = bounded.where(~apart).select("a", "b")
    needed = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    def to_sets(batches):
        for batch in batches:
            sets = list(shingle_sets(batch["text"], words))
            values = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
            offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            own = pa.array([n == set_node(s) for n, s in zip(batch["node"].to_pylist(), sets)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["node"], pa.ListArray.from_arrays(offsets, values)],
                                             ["node", "shingles"]).filter(own)

    def to_named_sets(batches):
        for batch in batches:
            for s in shingle_sets(batch["text"], words):
                if len(s):
                    yield pa.RecordBatch.from_arrays([pa.array([set_node(s)]), pa.array([s.view(np.int64)])], ["node", "shingles"])

    named = nodes.join(needed, "node").select("node", "doc")
    sets = map_batches(docs.join(named, "doc").select("node", "text"), to_sets, "node long, shingles array<long>")
    if not nodes.where("doc is null").isEmpty():  # texts without a key are found by their sets
        lone = map_batches(docs.where("doc is null").select("text"), to_named_sets, "node long, shingles array<long>")
        sets = sets.union(lone.join(named.where("doc is null"), "node", "left_semi").dropDuplicates(["node"]))
    sets = stored(sets, "sets")
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab")

    def to_distances(batches):
        for batch in batches:
            x, y = batch["s_a"], batch["s_b"]
            both = [len(np.intersect1d(p.values.to_numpy(), q.values.to_numpy(), assume_unique=True))
                    for p, q in zip(x, y)]
            union = [len(p) + len(q) - n for p, q, n in zip(x, y, both)]
            distance = pa.array([1 - n / u for n, u in zip(both, union)], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], distance, distance,
                 pa.array([100 * n >= percent * u for n, u in zip(both, union)], pa.bool_())],
                ["a", "b", "low", "high", "similar"])

    both = close.join(left, "a").join(right, "b").select("a", "b", "s_a", "s_b")
    exact = map_batches(both, to_distances, "a long, b long, low double, high double, similar boolean").distinct()
    rest = bounded.where(apart).select("a", "b", "low", F.lit(1.0).alias("high"), F.lit(False).alias("similar"))
    return stored(exact.union(rest), "compared")


def _unsettled(shared: DataFrame, nodes: DataFrame, compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a cell, lie in different components and may yet be similar."""
    near = compared.select(F.col("a").alias("node"), F.col("b").alias("head"), "low", "high")
    rows = (shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            .join(near, ["node", "head"], "left").fillna(0.0, ["low", "high"]))
    split = (rows.groupBy("cell").agg(F.min("root").alias("low_root"), F.max("root").alias("high_root"),
                                      F.max(F.when(F.col("node") == F.col("head"), F.col("root"))).alias("main"))
             .where("low_root <> high_root").select("cell", "main"))
    words = [f"w{i}" for i in range(SHORT_SKETCH)]
    rows = stored(rows.join(split, "cell").where("node <> head").join(nodes.select("node", "n", *words), "node")
                  .select("cell", "node", "root", "low", "high", "main", "n", *words), "unsettled")
    a, b = rows.alias("a"), rows.alias("b")
    apart = F.expr("greatest(a.low - b.high, b.low - a.high)") <= 1 - percent / 100 + 1e-9
    differ = sum(F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in words)
    allowed = (100 - percent) * F.expr("a.n + b.n") / (100 + percent)
    return (a.where("root <> main").join(b, (F.col("a.cell") == F.col("b.cell")) & F.expr("a.root <> b.root") & apart
                                         & (differ <= allowed))
            .select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct())


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document: five-word shingles, similarity 0.8."""
    return similar_documents(read_table(spark, folder, "documents"))
