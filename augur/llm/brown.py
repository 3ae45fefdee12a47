"""Log-probabilities of texts under a class-based bigram language model.

Every word belongs to one class, and a text's probability is the product, over its
words, of the class transition and the word's emission from its class:
``P(w | v) = P(C(w) | C(v)) * P(w | C(w))``. Exchange clustering (Brown et al. 1992;
Martin, Liermann and Ney 1998) chooses the classes: words move between classes as long
as that raises the likelihood of the training bigrams.

The most frequent words are clustered one by one, all others first in a fixed number of groups by
ending, which keeps the clustering table small. Then every other word moves to the class that its own
neighbours in the training text make likeliest. Its ending only counts as much as a few more
neighbours would, and decides alone for words that the training text lacks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm.frames import map_batches, pick, stored
from augur.llm.hashing import blocks, mix, slices
from augur.sources.tables import read_table

#: Words clustered one by one, and groups by ending that stand for all other words meanwhile.
FREQUENT_WORDS = 768
ENDINGS = 255
CLASSES = 32
#: A word's ending counts as much in the choice of its class as so many occurrences.
ENDING_WEIGHT = 4
#: Words that make up at least this share of the training text are looked up in the scan
#: itself: a million words at most, however much text there is. Others are joined.
LOOKUP_SHARE = 1e-6
SMOOTHING = 0.5
#: The end of a text is a token with a hash and a unit of its own.
END = 0x5EED
END_UNIT = FREQUENT_WORDS + ENDINGS
UNITS = END_UNIT + 1
#: Marks a class that holds only if the word isn't found in the training text.
OPEN = 1 << 15


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending group and row of each token; every row ends with the end token."""
    hashes, endings, rows = [], [], []
    for block in blocks(texts):
        last = block.data[block.ends - 1].astype(np.int64)
        before = np.where(block.ends - block.starts > 1, block.data[block.ends - 2], 0)
        hashes.append(block.hashes())
        endings.append((last * 31 + before) % ENDINGS)
        rows.append(block.rows)
    n = len(texts)
    rows = np.concatenate([*rows, np.arange(n)]).astype(np.int64)
    order = np.argsort(rows, kind="stable")
    return (np.concatenate([*hashes, np.full(n, END, np.uint64)])[order],
            np.concatenate([*endings, np.full(n, -1)]).astype(np.int64)[order], rows[order])


def _find(sorted_values: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each x among sorted values, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_values, x), max(len(sorted_values) - 1, 0))
    return at, (sorted_values[at] == x) if len(sorted_values) else np.zeros(len(x), bool)


def _units(hashes: np.ndarray, endings: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Clustering unit of each token: a frequent word, its ending group, or the end."""
    at, found = _find(names, hashes)
    return np.where(endings < 0, END_UNIT, np.where(found, at, FREQUENT_WORDS + endings))


def exchange_clusters(bigrams: np.ndarray, classes: int, passes: int = 12) -> np.ndarray:
    """Class of each unit, from a square table of bigram counts between units.

    Starts with units dealt out by frequency and moves one unit at a time to the class
    that gives the highest likelihood, until a pass moves none. The last unit (the end of
    a text) keeps class 0 for itself. Ties go to the lower class, so results repeat.
    """
    n = len(bigrams)
    before, after = bigrams.sum(1), bigrams.sum(0)
    order = np.argsort(-(before + after)[:-1], kind="stable")
    order = order[(before + after)[order] > 0]
    label = np.zeros(n, np.int64)
    label[:-1] = 1
    label[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[label]
    between = member.T @ bigrams @ member
    to_class, from_class = bigrams @ member, bigrams.T @ member
    first, second = before @ member, after @ member

    def f(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(passes):
        moved = 0
        for u in order:
            old, own = label[u], bigrams[u, u]
            out, into = to_class[u].copy(), from_class[u].copy()
            out[old] -= own
            into[old] -= own
            between[old] -= out
            between[:, old] -= into
            between[old, old] -= own
            first[old] -= before[u]
            second[old] -= after[u]
            logs, both = f(between), between.diagonal()
            gain = ((f(between + out) - logs).sum(1) + (f(between + into[:, None]) - logs).sum(0)
                    + f(both + out + into + own) - f(both + out) - f(both + into) + f(both)
                    - f(first + before[u]) + f(first) - f(second + after[u]) + f(second))
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            between[new] += out
            between[:, new] += into
            between[new, new] += own
            first[new] += before[u]
            second[new] += after[u]
            if new != old:
                moved += 1
                label[u] = new
                to_class[:, old] -= bigrams[:, u]
                to_class[:, new] += bigrams[:, u]
                from_class[:, old] -= bigrams[u]
                from_class[:, new] += bigrams[u]
        if not moved:
            break
    return label


def classes_by_neighbours(texts: DataFrame, names: np.ndarray, label: np.ndarray, bigrams: np.ndarray) -> DataFrame:
    """Count and class of every word of the texts but the frequent ``names``: (word, n, class).

    ``label`` holds the class of each clustering unit, and ``bigrams`` the counts between units. A word's class is
    the one that raises the likelihood of its neighbours' classes most.
    """
    classes = int(label.max()) + 1
    member = np.eye(classes)[label]
    before, after = (member.T @ bigrams).T, bigrams @ member
    between = member.T @ after + SMOOTHING
    pairs, sizes = np.log(between), np.log(between.sum(0)) + np.log(between.sum(1))
    groups = [ENDING_WEIGHT * x / np.maximum(x.sum(1, keepdims=True), 1) for x in (before, after)]
    model = texts.sparkSession.sparkContext.broadcast((names, label, pairs, sizes, groups))

    def to_neighbours(batches):
        names, label, *_ = model.value
        for part in (part for batch in batches for part in slices(batch)):
            hashes, endings, _ = _tokens(part["text"])
            units = _units(hashes, endings, names)
            own = label[units]
            around = np.append(0, own[:-1]) * classes + np.append(own[1:], 0)
            at = np.flatnonzero((units >= FREQUENT_WORDS) & (units < END_UNIT))
            at = at[np.lexsort((around[at], hashes[at]))]
            new = np.append(True, (hashes[at[1:]] != hashes[at[:-1]]) | (around[at[1:]] != around[at[:-1]]))[:len(at)]
            first = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at[first]].view(np.int64)), pa.array(endings[at[first]].astype(np.int16)),
                 pa.array(around[at[first]].astype(np.int32)), pa.array(np.diff(np.append(first, len(at))))],
                ["word", "ending", "around", "n"])

    def to_classes(batches):
        _, _, pairs, sizes, groups = model.value
        for batch in batches:
            near, words = batch["near"].flatten(), len(batch)
            word = np.repeat(np.arange(words), batch["near"].value_lengths().to_numpy(zero_copy_only=False))
            around, n = near.field("around").to_numpy(), near.field("n").to_numpy()
            left, right = (np.bincount(word * classes + side, n, words * classes).reshape(words, classes)
                           for side in (around // classes, around % classes))
            total = left.sum(1)
            unit = FREQUENT_WORDS + batch["ending"].to_numpy()
            gain = ((left + groups[0][unit]) @ pairs + (right + groups[1][unit]) @ pairs.T
                    - (total + ENDING_WEIGHT)[:, None] * sizes)
            gain[:, 0] = -np.inf
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(total.astype(np.int64)),
                                              pa.array(gain.argmax(1).astype(np.int16))], ["word", "n", "class"])

    near = map_batches(texts, to_neighbours, "word long, ending short, around int, n long").repartition("word")
    near = near.groupBy("word", "ending", "around").agg(F.sum("n").alias("n")).groupBy("word", "ending").agg(
        F.collect_list(F.struct("around", "n")).alias("near"))
    return map_batches(near, to_classes, "word long, n long, class short")


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens of a column of packed texts, and the row of each."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 2
    data = np.frombuffer(column.buffers()[2], np.uint16, offsets[-1]) if len(column) else np.zeros(0, np.uint16)
    return data[offsets[0]:].astype(np.int64), np.repeat(np.arange(len(column)), np.diff(offsets))


def classed_texts(docs: DataFrame, words: DataFrame, tokens: int, label: np.ndarray) -> DataFrame:
    """The rows (doc, text, learn) with the class of each token (``codes``, two bytes each), the number of tokens and of
    ``known`` ones, and the sum of the logarithms of their smoothed counts (``logs``). ``tokens`` is the number of those in ``words``."""
    lookup = words.where(F.col("n") >= tokens * LOOKUP_SHARE).toPandas()
    lookup = lookup.assign(word=lookup["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast(
        (lookup["word"].to_numpy(), lookup["class"].to_numpy(np.uint16),
         np.log10(lookup["n"].to_numpy(np.float64) + SMOOTHING)))
    kind = docs.schema["doc"].dataType.simpleString()

    def to_parts(batches):
        names, classes, logs = shared.value
        for part in (part for batch in batches for part in slices(batch)):
            hashes, endings, rows = _tokens(part["text"])
            n = len(part)
            at, found = _find(names, hashes)
            codes = (label[np.where(endings < 0, END_UNIT, FREQUENT_WORDS + endings)] | OPEN).astype(np.uint16)
            codes[found] = classes[at[found]]
            ends = np.searchsorted(rows, np.arange(n + 1))
            rare = np.searchsorted(rows[~found], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["doc"], part["learn"],
                 pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(codes)]),
                 pa.array(np.diff(ends)), pa.array(np.bincount(rows[found], minlength=n)),
                 pa.array(np.bincount(rows[found], logs[at[found]], n).astype(np.float64)),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~found].view(np.int64)))],
                ["row", "doc", "learn", "codes", "tokens", "known", "logs", "rare"])

    kinds = f"doc {kind}, learn boolean, codes binary, tokens long, known long, logs double"
    parts = stored(map_batches(docs.withColumn("row", F.monotonically_increasing_id()), to_parts,
                               f"row long, {kinds}, rare array<long>"), "parts")
    found = (parts.select("row", F.explode(F.array_distinct("rare")).alias("word")).join(words, "word")
             .groupBy("row").agg(F.collect_list(F.struct("word", "n", "class")).alias("found")))

    def to_whole(batches):
        for batch in batches:
            codes, rows = _codes(batch["codes"])
            lists, rare = batch["found"], batch["rare"]
            n = len(batch)
            of = np.repeat(np.arange(n), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            known = lists.flatten()
            names = mix(of, 5) ^ known.field("word").to_numpy().view(np.uint64)
            order = np.argsort(names)
            open_tokens = np.flatnonzero(codes & OPEN)
            at, hit = _find(names[order], mix(rows[open_tokens], 5) ^ rare.flatten().to_numpy().view(np.uint64))
            at, hit = order[at[hit]] if len(order) else at[hit], open_tokens[hit]
            codes[hit] = known.field("class").to_numpy()[at]
            logs = np.bincount(rows[hit], np.log10(known.field("n").to_numpy()[at] + SMOOTHING), n)
            missing = np.bincount(rows[codes >= OPEN], minlength=n)
            codes = (codes & (OPEN - 1)).astype(np.uint16)
            ends = np.searchsorted(rows, np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["learn"],
                 pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(codes)]),
                 batch["tokens"], pa.array(batch["known"].to_numpy() + np.bincount(rows[hit], minlength=n)),
                 pa.array(batch["logs"].to_numpy() + logs + missing * np.log10(SMOOTHING))],
                ["doc", "learn", "codes", "tokens", "known", "logs"])

    return map_batches(parts.join(found, "row", "left"), to_whole, kinds)


def score_texts(docs: DataFrame, training: str, text: str = "text", key: str = "doc_id",
                classes: int = CLASSES) -> DataFrame:
    """Score texts under a class model trained on those for which ``training`` holds.

    ``training`` is an SQL condition on the columns of ``docs``; null counts as false. Words
    are runs of anything but ASCII white space, with A-Z in lower case; each text has one
    end token more. Returns a row per key: ``training`` (was it learned from), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word frequencies alone) and ``score`` (under the class model). A null
    text counts as empty. Rows that repeat a key are added up as parts of one document.
    Other columns are ignored. Without training text all words are equally unknown.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.withColumn("_learn", F.coalesce(F.expr(training), F.lit(False)))
    docs = pick(docs, doc=key, text=text, learn="_learn")

    def to_counts(batches):
        for batch in batches:
            hashes, endings, _ = _tokens(batch["text"])
            words, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[at].astype(np.int16)),
                                              pa.array(n)], ["word", "ending", "n"])

    learned = docs.where("learn").select("text")
    counts = stored(map_batches(learned, to_counts, "word long, ending short, n long").groupBy("word")
                    .agg(F.sum("n").alias("n"), F.min("ending").alias("ending")), "word-counts")
    tokens, distinct_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where("ending >= 0").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    top = top.assign(name=top["word"].to_numpy(np.int64).view(np.uint64)).sort_values("name")
    names = top["name"].to_numpy(np.uint64)

    def to_bigrams(batches):
        table = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            hashes, endings, _ = _tokens(batch["text"])
            units = _units(hashes, endings, names)
            table += np.bincount(np.concatenate([[END_UNIT], units[:-1]]) * UNITS + units, minlength=len(table))
        pairs = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(table[pairs])], ["pair", "n"])

    def table_of(counted: DataFrame, size: int) -> np.ndarray:
        seen = counted.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
        table = np.zeros(size * size)
        table[seen["pair"].to_numpy(np.int64)] = seen["n"].to_numpy(np.float64)
        return table.reshape(size, size)

    bigrams = table_of(map_batches(learned, to_bigrams, "pair long, n long"), UNITS)
    label = exchange_clusters(bigrams, classes)

    frequent = top[["word", "n"]].assign(**{"class": label[:len(names)]}).to_numpy(np.int64).tolist()
    frequent = spark.createDataFrame(frequent, "word long, n long, class long")
    ends = counts.where("ending < 0").select("word", "n", F.lit(0))
    words = stored(classes_by_neighbours(learned, names, label, bigrams).union(
        frequent.union(ends).withColumn("class", F.col("class").cast("short"))), "word-classes")
    classed = stored(classed_texts(docs, words, tokens, label), "classed")

    def to_transitions(batches):
        table = np.zeros(classes * classes, np.int64)
        for batch in batches:
            own, _ = _codes(batch["codes"])
            table += np.bincount(np.append(0, own[:-1])[:len(own)] * classes + own, minlength=len(table))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), pa.array(table)], ["pair", "n"])

    transitions = table_of(map_batches(classed.where("learn").select("codes"), to_transitions, "pair long, n long"), classes)
    # Each class keeps a share for words never seen, if their endings can lead to it.
    emitted = np.zeros(classes)
    emitted[label[FREQUENT_WORDS:END_UNIT]] = SMOOTHING
    for own, n, different in words.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        emitted[own] += n + SMOOTHING * different
    steps = (np.log10(transitions + SMOOTHING) - np.log10(transitions.sum(1, keepdims=True) + SMOOTHING * classes)
             - np.log10(np.maximum(emitted, SMOOTHING)))

    def to_steps(batches):
        for batch in batches:
            own, rows = _codes(batch["codes"])
            step = steps[np.append(0, own[:-1])[:len(own)], own]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in ("doc", "learn", "tokens", "known", "logs")),
                 pa.array(np.bincount(rows, step, len(batch)))], ["doc", "learn", "tokens", "known", "logs", "steps"])

    base = float(np.log10(tokens + SMOOTHING * (distinct_words + 1)))
    return (map_batches(classed, to_steps, f"doc {kind}, learn boolean, tokens long, known long, logs double, steps double")
            .groupBy("doc").agg(F.max("learn").alias("training"), F.sum("tokens").alias("t"), F.sum("known").alias("n_known"),
                                F.sum("logs").alias("logs"), F.sum("steps").alias("steps"))
            .select(F.col("doc").alias(key), "training", F.col("t").alias("n_tokens"), "n_known",
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("logs") - F.col("t") * base).alias("base_score"),
                    (F.col("logs") + F.col("steps")).alias("score")))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, "crc32(cast(doc_id as string)) % 5 <> 1")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
