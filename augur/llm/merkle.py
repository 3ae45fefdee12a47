"""A manifest of Merkle trees over a dataset's rows, with a proof for every row.

Rows of a group are ranked by their key, and the digits of the ranks are the branches of the
group's tree. Runs of ranks form blocks of bounded size. Inside a block, one digit column after
another is grouped away, each time nesting the structs of the children in their parent's; all of
these groupings share one shuffle by block. A last transform turns the nested structs of a block
into the paths of its rows. The tops of the blocks are the rows of a tree again, so trees of
any size are built from bounded blocks; a block gets the path above it, one row per block.

Digests are SHA-256 of concatenated strings, as lowercase hex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.llm.arrays import broadcast_if_small
from augur.llm.frames import stored
from augur.sources.tables import read_table

#: Digits of a rank that are grouped away inside a block; with two children a node, 1024 rows.
BLOCK_DIGITS = 10
#: A node's place in its parent: digests joined, of the nodes before it and after it.
STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    """SHA-256 of concatenated strings in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value written so that no two rows read alike: byte count, colon, value; null is a dash."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 in ascending order of (key, leaf) in each group ``g``, and the group's ``size``.

    Ranges of rows are sorted apart, so no group has to fit in a task; a table of one row per
    range and group in it says how many rows come before.
    """
    order = [F.col(c).asc_nulls_first() for c in ("g", "key", "leaf")]
    at = F.monotonically_increasing_id()
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("part", F.shiftright(at, 33)).withColumn("at", at.bitwiseAND((1 << 33) - 1)), "ranks")
    runs = rows.groupBy("g", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    upto = Window.partitionBy("g").orderBy("part")
    runs = runs.select(F.col("g").alias("run_g"), F.col("part").alias("run_part"),
                       (F.sum("n").over(upto) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(Window.partitionBy("g")).alias("size"))
    same = F.col("g").eqNullSafe(F.col("run_g")) & (F.col("part") == F.col("run_part"))
    return rows.join(broadcast_if_small(runs), same).select(
        "g", "leaf", "row", (F.col("at") + F.col("shift")).alias("rank"), "size")


def _paths(top: Column, levels: int, fanout: int) -> Column:
    """The rows nested below a block's top node, each with its path up to that node.

    Replaces the nodes of one level by their children until rows are left.
    """
    def step(children: Column, i: Column) -> Column:
        before, after = [F.array_join(F.transform(part, lambda c: c["hash"]), "") for part in (
            F.slice(children, 1, i), F.slice(children, i + 2, fanout))]
        return F.array(F.struct(before.alias("before"), after.alias("after")))

    none = F.array().cast(f"array<{STEP}>")
    nodes = F.array(F.struct(top.alias("node"), none.alias("path")))
    for level in reversed(range(levels)):
        merged = F.col("size") > fanout ** level
        nodes = F.flatten(F.transform(nodes, lambda x: F.transform(x["node"]["children"], lambda c, i: F.struct(
            c.alias("node"),
            F.concat(F.when(merged, step(x["node"]["children"], i)).otherwise(none), x["path"]).alias("path")))))
    return F.transform(nodes, lambda x: F.struct(x["node"]["row"].alias("row"), x["path"].alias("path")))


def trees(rows: DataFrame, fanout: int) -> DataFrame:
    """The tree of each group: a line (g, row, top, path) for every ranked row."""
    largest, levels = rows.agg(F.max("size")).first()[0] or 1, 0
    while fanout ** levels < largest and levels < BLOCK_DIGITS:
        levels += 1
    width = fanout ** levels
    digits = [f"d{k}" for k in range(levels)]
    keys = ["g", "size", "block"]
    nodes = rows.select(
        "g", "size", F.floor(F.col("rank") / width).alias("block"),
        *[(F.floor(F.col("rank") / fanout ** k) % fanout).cast("int").alias(d) for k, d in enumerate(digits)],
        F.struct(F.col("leaf").alias("hash"), "row").alias("node")).repartition(*keys)
    for k, digit in enumerate(digits):
        children = F.transform(F.array_sort(F.collect_list(F.struct(digit, "node"))), lambda c: c["node"])
        joined = F.sha2(F.array_join(F.transform("children", lambda c: c["hash"]), ""), 256)
        # A group of so few rows has one node left, which stays as it is.
        merged = F.when(F.col("size") > fanout ** k, joined).otherwise(F.col("children")[0]["hash"])
        nodes = nodes.groupBy(*keys, *digits[k + 1:]).agg(children.alias("children")).select(
            *keys, *digits[k + 1:], F.struct(merged.alias("hash"), "children").alias("node"))
    blocks = stored(nodes.select(*keys, F.col("node.hash").alias("top"),
                                 _paths(F.col("node"), levels, fanout).alias("rows")), "blocks")
    within = blocks.where(F.col("size") <= width).select("g", "top", F.explode("rows").alias("r")).select(
        "g", "r.row", "top", "r.path")
    large = blocks.where(F.col("size") > width)
    if large.isEmpty():
        return within
    above = trees(large.select("g", F.col("top").alias("leaf"), F.struct("block").alias("row"),
                               F.col("block").alias("rank"), F.ceil(F.col("size") / width).alias("size")), fanout)
    above = above.select(F.col("g").alias("above_g"), F.col("row.block").alias("above_block"),
                         F.col("top").alias("above_top"), F.col("path").alias("above_path"))
    same = F.col("g").eqNullSafe(F.col("above_g")) & (F.col("block") == F.col("above_block"))
    joined = large.join(broadcast_if_small(above), same).select("g", "above_top", "above_path", F.explode("rows").alias("r"))
    return within.union(joined.select("g", "r.row", "above_top", F.concat("r.path", "above_path")))


def manifest(rows: DataFrame, key: str, leaf: str, group: str, keep: tuple[str, ...] = (), fanout: int = 2) -> DataFrame:
    """A proof for every row of a table that holds a digest of each row.

    Each group's rows make a tree in ascending order of ``key``, and the groups' tops, in order
    of ``group``, make the tree above them. Up to ``fanout`` consecutive nodes become the digest of
    their joined digests while more than one node is left. Nulls come first; rows that are equal in
    ``key`` are ordered by their digest, and repeated rows are rows of their own. An empty table
    gives an empty manifest. Returns ``key``, ``group``, ``leaf`` and the columns to ``keep``, then
    ``subroot`` (the group's top), ``root`` and ``path`` from the row to the root, as ``fold`` reads it.
    """
    names = [key, group, leaf, *keep]
    own = [F.col(c).alias(f"c{i}") for i, c in enumerate(names)]
    leaves = stored(rows.select(F.col(group).alias("g"), F.col(key).alias("key"), F.col(leaf).alias("leaf"),
                                F.struct(*own).alias("row")), "leaves")
    below = trees(ranked(leaves), fanout)
    tops = below.groupBy("g").agg(F.first("top").alias("leaf")).select(
        F.lit(0).alias("g"), F.col("g").alias("key"), "leaf", F.struct("g").alias("row"))
    above = trees(ranked(tops), fanout).select(F.col("row.g").alias("group"), F.col("top").alias("root"),
                                               F.col("path").alias("rest"))
    return below.join(broadcast_if_small(above), F.col("g").eqNullSafe(F.col("group"))).select(
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(names)], F.col("top").alias("subroot"), "root",
        F.concat("path", "rest").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(path: Column) -> Column:
    """The digest of all digests on a path, from the row to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof, checked against documents of which some had their length changed."""
    docs = read_table(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return digest(*[field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))])

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    docs = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                       F.when(changed, leaf(F.col("n_chars") + 1)).alias("tampered"))
    folded = fold(F.coalesce("tampered", "leaf"), F.col("path"))
    return manifest(docs, "doc_id", "leaf", "lang", keep=("tampered",)).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
