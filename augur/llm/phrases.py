"""Find phrases whose words occur together more often than apart.

Texts are taken in shards. A shard's words become numbers, and an FM-index over them (the word
before every suffix, with suffixes sorted as far as phrases reach) holds each phrase as an
interval of rows. Taking the words before an interval's suffixes extends it to the left; within
the interval of a phrase lie those of its extensions to the right. So a few passes over the index
list all phrases with their counts. Spark sums the counts of all shards.

A phrase can't be more frequent than its words, pairs and triples. Frequent words are counted first, then
frequent pairs of them, then triples of those, and shards leave out what holds others. Pairs and triples are
counted under short names, which some share, and tested in bit fields of fixed size; a wrong hit there
costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.llm.frames import map_batches, pick, stored
from augur.llm.hashing import blocks, buffers, byte_table, mix
from augur.sources.tables import read_table

#: Bytes of text that a task indexes at a time. Its index takes some fifty times as much memory.
SHARD_BYTES = 2 << 20
#: Bits of the fields that tell frequent words, pairs and triples; 8 MB each.
FIELD_BITS = 1 << 26
#: Parts in which a language's phrases are ranked before the best of all parts are.
PARTS = 16
UNKNOWN_LANGUAGE = "und"

_BREAKS = b".,;:!?\n\v\f\r"
_IN_WORDS = byte_table(lambda b: b not in b" \t" + _BREAKS)
_IS_BREAK = byte_table(lambda b: b in _BREAKS)


class Shard:
    """The words of some texts: hash (which depends on the language), language, and piece borders."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        langs = langs.fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        codes = langs.indices.to_numpy(zero_copy_only=False)
        salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.langs], np.uint64)
        hashes, rows, first, data, starts, ends = [], [], [], [], [], []
        size, broken, row = 0, True, -1
        for block in blocks(texts, _IN_WORDS):
            breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[block.data])])
            if not len(block.starts):
                broken |= breaks[-1] > 0
                continue
            before = np.concatenate([[0], breaks[block.ends[:-1]]])
            new = (breaks[block.starts] > before) | (np.diff(block.rows, prepend=row) != 0)
            new[0] |= broken
            broken, row = breaks[-1] > breaks[block.ends[-1]], block.rows[-1]
            hashes.append(mix(block.hashes() ^ salts[codes[block.rows]]))
            rows.append(block.rows)
            first.append(new)
            data.append(block.data)
            starts.append(block.starts + size)
            ends.append(block.ends + size)
            size += len(block.data)
        if hashes:
            self.hashes, self.first, self.lang = map(np.concatenate, (hashes, first, [codes[r] for r in rows]))
            self.data, self.starts, self.ends = map(np.concatenate, (data, starts, ends))
        else:
            self.hashes, self.first, self.lang = np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, int)
            self.data, self.starts, self.ends = np.zeros(0, np.uint8), np.zeros(0, int), np.zeros(0, int)

    def strings(self, at: np.ndarray) -> pa.Array:
        """Words at some places, with A-Z in lower case."""
        sizes = self.ends[at] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        letters = self.data[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).cast(pa.string())

    def named(self, at: np.ndarray) -> pa.Array:
        """Languages at some places."""
        return pa.array(self.langs, pa.string()).take(pa.array(self.lang[at]))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Rows in runs of about ``SHARD_BYTES``, however large the batches are; a text is never cut."""
    texts, langs, size = [], [], 0
    for batch in batches:
        _, offsets = buffers(batch["text"])
        cuts = np.searchsorted(offsets, np.arange(SHARD_BYTES, offsets[-1], SHARD_BYTES))
        cuts = np.unique([0, *cuts, len(batch)]).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            texts.append(batch["text"].slice(a, b - a).cast(pa.large_string()))
            langs.append(batch["lang"].slice(a, b - a))
            size += int(offsets[b] - offsets[a])
            if size >= SHARD_BYTES:
                shard = Shard(pa.concat_arrays(texts), pa.concat_arrays(langs))
                texts, langs, size = [], [], 0
                yield shard
                del shard
    if texts:
        yield Shard(pa.concat_arrays(texts), pa.concat_arrays(langs))


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit name for each pair of words."""
    return mix(mix(left, 3) + right, 5)


def _short(names: np.ndarray) -> pa.Array:
    """The lower half of names. It takes half the space in a shuffle and holds all bits that fields use."""
    return pa.array(names.astype(np.uint32).view(np.int32))


def _in_field(names: np.ndarray, field: np.ndarray) -> np.ndarray:
    bit = names & np.uint64(FIELD_BITS - 1)
    return (field[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def index_phrases(words: np.ndarray, first: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All phrases of up to ``longest`` words: their length, one place each, and counts.

    ``words`` are any numbers; ``first`` marks words that don't follow the one before.
    """
    if not len(words):
        return
    _, codes = np.unique(words, return_inverse=True)
    place = np.arange(len(words)) + np.cumsum(first)
    text = np.zeros(place[-1] + 2, np.int64)  # zeros stand between pieces
    text[place] = codes + 1
    back = np.zeros(len(text), np.int64)
    back[place] = np.arange(len(words))

    ranks, known = text, 1
    while known < longest:  # ranks by twice as many words each time
        after = np.concatenate([ranks[known:], np.zeros(known, np.int64)])
        _, ranks = np.unique(ranks * (after.max() + 1) + after, return_inverse=True)
        known *= 2
    suffixes = np.argsort(ranks, kind="stable")
    before = text[suffixes - 1]
    step = np.argsort(before, kind="stable")  # from a suffix to the row of the one before it
    start = before[step]
    interval, inside = np.zeros(len(text), np.int64), np.ones(len(text), bool)
    for length in range(1, longest + 1):
        interval, inside = interval[step], inside[step] & (start > 0)
        new = np.concatenate([[True], (start[1:] != start[:-1]) | (interval[1:] != interval[:-1])])
        low = np.flatnonzero(new)
        counts = np.diff(np.append(low, len(text)))
        real = inside[low]
        yield length, back[suffixes[low[real]]], counts[real]
        interval = np.cumsum(new)


def _field(names: DataFrame) -> np.ndarray:
    """A bit field of fixed size with a bit set for every name."""
    bit = F.col("name").bitwiseAND(FIELD_BITS - 1)
    rows = names.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(name & 63 as int))").alias("bits")) \
        .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    field = np.zeros(FIELD_BITS // 64, np.uint64)
    field[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return field


def count_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Words and phrases that occur at least ``least`` times in a language.

    ``docs`` has the columns text and lang. Returns words (lang, name, word, n), where a row without
    a name holds the number of all words of a language, and phrases (lang, words, n), where ``words``
    are names.
    """
    def to_words(batches):
        for shard in _shards(batches):
            names, at, counts = np.unique(shard.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([shard.named(at), pa.array(names.view(np.int64)), shard.strings(at),
                                              pa.array(counts)], ["lang", "name", "word", "n"])
            totals = np.bincount(shard.lang, minlength=len(shard.langs))
            none = pa.nulls(len(totals))
            yield pa.RecordBatch.from_arrays([pa.array(shard.langs, pa.string()), none.cast(pa.int64()),
                                              none.cast(pa.string()), pa.array(totals)], ["lang", "name", "word", "n"])

    words = stored(map_batches(docs, to_words, "lang string, name long, word string, n long")
                   .groupBy("lang", "name", "word").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= least) | F.col("name").isNull()), "words")
    share = docs.sparkSession.sparkContext.broadcast
    frequent = share(_field(words.where("name is not null")))

    def kept(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Places of frequent words, and which of them don't follow the one before."""
        keep = _in_field(shard.hashes, frequent.value)
        at = np.flatnonzero(keep)
        return at, shard.first[at] | (np.diff(at, prepend=-2) != 1)

    def to_pairs(batches):
        for shard in _shards(batches):
            at, first = kept(shard)
            for length, place, counts in index_phrases(shard.hashes[at], first, 2):
                if length == 2:
                    place = at[place]
                    names = pair_names(shard.hashes[place], shard.hashes[place + 1])
                    yield pa.RecordBatch.from_arrays([_short(names), pa.array(counts)], ["name", "n"])

    def often(function) -> DataFrame:
        return map_batches(docs, function, "name int, n long").groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    together = share(_field(often(to_pairs)))

    def joined(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Places of words in frequent pairs, and which of them don't form one with the word before."""
        at, first = kept(shard)
        names = shard.hashes[at]
        first[1:] |= ~_in_field(pair_names(names[:-1], names[1:]), together.value)
        lone = first & np.append(first[1:], True)
        return at[~lone], first[~lone]

    def triple_names(shard: Shard, place: np.ndarray) -> np.ndarray:
        return pair_names(pair_names(shard.hashes[place], shard.hashes[place + 1]), shard.hashes[place + 2])

    def to_triples(batches):
        for shard in _shards(batches):
            at, first = joined(shard)
            for length, place, counts in index_phrases(shard.hashes[at], first, 3):
                if length == 3:
                    yield pa.RecordBatch.from_arrays([_short(triple_names(shard, at[place])), pa.array(counts)], ["name", "n"])

    triples = share(_field(often(to_triples))) if longest > 2 else None

    def to_phrases(batches):
        for shard in _shards(batches):
            at, first = joined(shard)
            for length, place, counts in index_phrases(shard.hashes[at], first, longest):
                if length > 1:
                    place = at[place]
                    for i in range(length - 2):
                        frequent_triple = _in_field(triple_names(shard, place + i), triples.value)
                        place, counts = place[frequent_triple], counts[frequent_triple]
                    members = shard.hashes[place[:, None] + np.arange(length)].view(np.int64).ravel()
                    members = pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1, dtype=np.int32) * length),
                                                       pa.array(members))
                    yield pa.RecordBatch.from_arrays([shard.named(place), members, pa.array(counts)], ["lang", "words", "n"])

    phrases = map_batches(docs, to_phrases, "lang string, words array<long>, n long") \
        .groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words, stored(phrases, "phrases")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                 best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language.

    Texts are split at punctuation and line ends, A-Z counts as lower case. A phrase of at least
    ``least`` occurrences is cut in two where its score, 2,000,000 times its occurrences over those of
    both parts together, is lowest. Phrases that mostly (80 %) occur inside a longer one are left
    out. Returns lang, rank, phrase, ``a`` (occurrences), ``l`` and ``r`` (those of the parts), ``n`` (all
    words of the language) and score. Null languages count as "und"; null and empty texts have no
    words; repeated rows count as often as they occur; equal scores are ordered by ``a`` and phrase.
    """
    words, phrases = count_phrases(pick(docs, text=text, lang=lang), longest, least)
    counts = words.where("name is not null").select("lang", F.array("name").alias("part"), "n").union(phrases)
    k = F.col("k")
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    for side, part in (("l", F.slice("words", 1, k)), ("r", F.slice("words", k + 1, F.size("words") - k))):
        cuts = cuts.withColumn("part", part).join(counts.withColumnRenamed("n", side), ["lang", "part"]).drop("part")
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r)")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # What lies in a longer phrase lies in one that is longer by a word and as frequent at least.
    n = F.size("words") - 1
    inside = phrases.where(n > 1).select("lang", "n", F.explode(F.array(F.slice("words", 1, n), F.slice("words", 2, n))).alias("words"))
    inside = inside.groupBy("lang", "words").agg(F.max("n").alias("longer"))
    mostly = F.expr("cast(longer as decimal(19,0)) * 100 >= cast(a as decimal(19,0)) * 80")
    scored = scored.join(inside, ["lang", "words"], "left").where(~F.coalesce(mostly, F.lit(False)))

    spelt = scored.select("*", F.posexplode("words").alias("at", "name")).join(
        words.select("lang", "name", "word"), ["lang", "name"])
    spelt = spelt.groupBy("lang", "words", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("s"))
    spelt = spelt.select("lang", F.array_join(F.transform("s", lambda x: x["word"]), " ").alias("phrase"), "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    spelt = spelt.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
    spelt = spelt.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    totals = words.where("name is null").select("lang", "n")
    return spelt.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 closest phrases of every language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
