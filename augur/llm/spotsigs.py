"""Document fingerprints from spot signatures.

A signature is a common word with the chain of content words after it (Theobald, Siddharth
and Paepcke 2008). Running text is full of common words, while menus and lists around it
are not, so the set of a text's signatures follows its content. Some content words, chosen by
their hash, and the first word anchor chains too: texts in other languages and texts without
common words get signatures as well.

Two texts are compared by the Jaccard similarity of their sets. The lengths of the sets alone
bound it, and pairs whose lengths are too far apart are not compared at all.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.llm.arrays import ascii_lower, let, words
from augur.llm.frames import pick
from augur.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine ist mit nicht sich und von zu "
    "au dans de du elle est et la le les par pour que qui sur un une "
    "al con del el en es las los no para por se su y").split()
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CHAIN_WORDS = 2
#: How far a chain looks for its content words.
CHAIN_SPAN = 6
#: One content word in so many is an anchor.
ANCHOR_SHARE = 4
#: Likeness below this is given as 0 if the lengths of the sets already rule out more.
LEAST_LIKENESS = 0.05


def signatures(text: Column) -> Column:
    """Sorted distinct signature hashes of a text; one for the text itself if it has no words."""
    def common(word: Column) -> Column:
        return word.isin(COMMON_WORDS)

    def chains(all_words: Column) -> Column:
        def chain(word: Column, i: Column) -> Column:
            after = F.filter(F.slice(all_words, i + 2, CHAIN_SPAN), lambda w: ~common(w))
            anchor = (i == 0) | common(word) | (F.xxhash64(word) % ANCHOR_SHARE == 0)
            return F.when(anchor, F.xxhash64(word, F.slice(after, 1, CHAIN_WORDS)))

        return F.array_sort(F.array_distinct(F.array_compact(F.transform(all_words, chain))))

    text = F.coalesce(text, F.lit(""))
    found = let(words(ascii_lower(text), SEPARATORS), chains)
    return let(found, lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.xxhash64(text))))


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two signature sets, or 0 if their lengths keep it below ``least``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    same = let(F.size(F.array_intersect(a, b)), lambda n: n / (F.size(a) + F.size(b) - n))
    return F.when(shorter < least * longer, 0.0).otherwise(same)


def digest(a: Column) -> Column:
    """A signature set as a short string: its length and a hash of its members."""
    return F.concat_ws("-", F.size(a).cast("string"), F.md5(F.array_join(a.cast("array<string>"), " ").cast("binary")))


def in_key_order(df: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """Rows dealt out by ranges of a whole-number key, and a window in which each row's successor follows.

    The first row of a range is also in the range before it, and the first of all in the last
    range, marked by ``guest``. One shuffle, and no range grows with the table if the
    number of shuffle partitions does. A null key comes first.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63))
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(parts)]
    first, bounds = df.agg(F.min(order), F.percentile_approx(order, shares, 20 * parts)).first()
    bounds = sorted({first, *bounds}) if bounds else [0]
    step = isqrt(len(bounds)) + 1

    def at_most(values: Column) -> Column:
        return F.size(F.filter(values, lambda v: v <= order))

    coarse = at_most(F.lit(bounds[::step]).cast("array<long>"))
    part = let(coarse, lambda c: (c - 1) * step + at_most(
        F.slice(F.lit(bounds).cast("array<long>"), (c - 1) * step + 1, step)))
    before = F.when(F.col("_part") == 1, len(bounds)).otherwise(F.col("_part") - 1)
    is_first = F.array_contains(F.slice(F.lit(bounds).cast("array<long>"), F.col("_part"), 1), order)
    own = F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(before.alias("part"), F.lit(True).alias("guest"))
    placed = (df.withColumn("_part", part)
              .withColumn("_place", F.explode(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
              .select(*df.columns, F.col("_place.part").alias("part"), F.col("_place.guest").alias("guest")))
    return placed, Window.partitionBy("part").orderBy("guest", key)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version and with the next document.

    The edited version has the last quarter replaced by the beginning of the next document,
    which shows how far a fingerprint follows an edit.
    """
    docs = pick(read_table(spark, folder, "documents"), doc_id="doc_id", text="text")
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    placed, following = in_key_order(docs, "doc_id")
    n, quarter = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next", F.lit(1), quarter))
    both = (placed.withColumn("next", F.lead("text").over(following))
            .select("doc_id", "part", "guest", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
            .select("doc_id", "part", "guest", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    signatures(F.col("text")).alias("own"), signatures(F.col("edited")).alias("other")))
    return (both.withColumn("next", F.lead("own").over(following)).where(~F.col("guest"))
            .select("doc_id", "n_chars", "edited_sha256", digest(F.col("own")).alias("fingerprint"),
                    digest(F.col("other")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("other")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next"),
                    F.size("own").alias("n_signatures")))
