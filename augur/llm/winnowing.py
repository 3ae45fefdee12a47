"""Find passages of benchmark items in documents by winnowing.

Every run of five words is hashed, and of every six neighbouring hashes the smallest is
kept (Schleimer, Wilkerson and Aiken 2003). Two texts that share ten words in a row
share all six hashes of that span, so they keep the same one: joining the kept hashes finds every
document that can hold a passage, from about a third of the rows. In those documents
the hits are then extended: each window of ten words that occurs in an item marks its
words, and neighbouring windows grow together to whole passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm.arrays import ascii_lower, broadcast_if_small, let, runs, words
from augur.llm.frames import pick, stored
from augur.sources.tables import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Neighbouring grams of which one is kept; together they span a window.
NEIGHBOURS = WINDOW_WORDS - GRAM_WORDS + 1
#: Words are runs of digits, a-z and anything beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_codes(text: Column) -> Column:
    """64-bit hashes of a text's words, in order."""
    return F.transform(words(ascii_lower(text), SEPARATORS), lambda w: F.xxhash64(w))


def fingerprints(codes: Column) -> Column:
    """Kept hashes of a text: the smallest of every few neighbouring word runs."""
    grams = runs(codes, GRAM_WORDS, lambda run: F.xxhash64(run))
    return let(grams, lambda g: F.array_distinct(runs(g, NEIGHBOURS, F.array_min)))


def windows(codes: Column, size: int) -> Column:
    """Hash, length and word position of every window of ``size`` words."""
    hashes = runs(codes, size, lambda run: F.xxhash64(run))
    return F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), F.lit(size).alias("size"), i.alias("at")))


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Passages of ten words or more that documents share with benchmark items.

    An item of fewer words counts if all of it occurs. Returns a row per key: ``key``,
    ``n_words``, ``n_hit`` (words inside a shared passage), ``passages`` (array of first word,
    from 0, and number of words of each) and ``items`` (keys of the items found). Texts that are null, empty
    or without words share nothing. Rows that repeat a key are taken as versions of one
    document: their passages are joined, and ``n_words`` is that of the longest. Repeated
    items count once. Other columns are ignored.
    """
    docs = pick(docs, doc=key, text=text)
    items = (pick(items, item=item_key, text=item_text).select("item", word_codes(F.col("text")).alias("codes"))
             .where(F.size("codes") > 0))
    items = stored(items, "items")
    short = sorted(n for n, in items.where(F.size("codes") < WINDOW_WORDS).select(F.size("codes")).distinct().collect())
    sizes = [*short, WINDOW_WORDS]
    whole = F.least(F.size("codes"), F.lit(WINDOW_WORDS))
    known = items.select("item", whole.alias("whole"), F.explode(F.concat(*[windows(F.col("codes"), n) for n in sizes]))
                         .alias("w")).where("w.size = whole").select("item", "w.hash", "w.size").distinct()
    known = broadcast_if_small(stored(known, "item-windows"))

    # Items too short for winnowing are looked for by their whole hash.
    def kept(codes: Column) -> Column:
        return F.array_distinct(F.concat(fingerprints(codes), *[runs(codes, n, lambda r: F.xxhash64(r)) for n in short]))

    marks = stored(items.select(F.explode(kept(F.col("codes"))).alias("mark")).distinct()
                   .withColumn("found", F.lit(True)), "item-marks")
    parts = let(word_codes(F.col("text")), lambda c: F.struct(F.size(c).alias("n_words"), kept(c).alias("marks")))
    scanned = (docs.select("doc", parts.alias("p")).select("doc", "p.n_words", F.explode_outer("p.marks").alias("mark"))
               .join(broadcast_if_small(marks), "mark", "left").groupBy("doc")
               .agg(F.max("n_words").alias("n_words"), F.coalesce(F.max("found"), F.lit(False)).alias("found")))
    scanned = stored(scanned, "scanned")

    all_windows = let(word_codes(F.col("text")), lambda c: F.concat(*[windows(c, n) for n in sizes]))
    marked = broadcast_if_small(scanned.where("found").select("doc"))
    found = (docs.join(marked, "doc").select("doc", F.explode(all_windows).alias("w"))
             .select("doc", "w.*").join(known, ["hash", "size"]))
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("at", "size"))), F.array().cast("array<struct<start:int,size:int>>"),
        lambda done, w: let(F.try_element_at(done, F.lit(-1)), lambda last: F.when(
            (F.size(done) > 0) & (w["at"] <= last["start"] + last["size"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                last["start"].alias("start"),
                F.greatest(last["size"], w["at"] + w["size"] - last["start"]).alias("size")))))
            .otherwise(F.concat(done, F.array(F.struct(w["at"].alias("start"), w["size"].alias("size")))))))
    hits = found.groupBy("doc").agg(joined.alias("passages"), F.collect_set("item").alias("items"))
    none = F.array()
    return (scanned.join(hits, "doc", "left")
            .select(F.col("doc").alias(key), F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce(F.aggregate("passages", F.lit(0), lambda n, p: n + p["size"]), F.lit(0)).cast("long")
                    .alias("n_hit"),
                    F.coalesce("passages", none.cast(hits.schema["passages"].dataType)).alias("passages"),
                    F.coalesce("items", none.cast(hits.schema["items"].dataType)).alias("items")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "passages")
