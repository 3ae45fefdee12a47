"""Toxicity of documents from labels on whole documents, with the offending sentences.

Multiple-instance learning: a document is a bag of sentences, and it is toxic if at least
one of them is. Each sentence gets a probability from its words; noisy-or combines them
to ``1 - prod(1 - p)``, and that is fitted to the documents' labels. Afterwards the
sentences with a high probability of their own are the ones that made a document toxic.

Words count through hashed features: the whole word and its first letters, so inflected
and compound forms of a word that was learned are recognised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm.frames import map_batches, pick, stored
from augur.llm.hashing import ALPHANUMERIC, blocks, buffers
from augur.sources.tables import read_table

#: The classifier is fitted on this many labelled documents of each label at most.
MAX_DOCUMENTS_PER_LABEL = 8_000
FEATURE_BITS = 18
PREFIX_BYTES = (4, 6)
#: Features kept for the fit: those most unevenly spread over the two labels.
KEPT_FEATURES = 2_000
STEPS = 400
PENALTY = 1e-5
FLAGGED = 0.5
THRESHOLD = 0.7
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each word (a row each), and its row, sentence and byte position.

    Sentences are numbered through the column, in order; they end at ``.!?`` or a line end.
    """
    data, offsets = buffers(texts)
    breaks = np.unique(np.concatenate([np.flatnonzero(_ENDS[data]) + 1, offsets]))
    shift = np.uint64(64 - FEATURE_BITS)
    features, rows, positions, at = [np.zeros((0, 3), np.uint32)], [], [], 0
    for block in blocks(texts, ALPHANUMERIC):
        hashed = [block.hashes(), *(block.hashes(n, salt) for salt, n in enumerate(PREFIX_BYTES, 1))]
        features.append(np.stack([(h >> shift).astype(np.uint32) for h in hashed], 1))
        rows.append(block.rows)
        positions.append(block.starts + at)
        at += len(block.data)
    rows, positions = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, positions))
    return np.concatenate(features), rows, np.searchsorted(breaks, positions, side="right"), positions


def fit_noisy_or(bags: list[np.ndarray], sentences: list[np.ndarray], labels: np.ndarray, n_features: int,
                 weights: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Feature weights and intercept that fit noisy-or over sentences to document labels.

    ``bags`` holds each document's feature numbers and ``sentences`` the number of the
    sentence that each belongs to, from 0 on; a last sentence number gives their count.
    Minimises the weighted log loss by Adam over all documents at once.
    """
    counts = np.array([s[-1] for s in sentences], np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    feature = np.concatenate([np.zeros(0, np.int64), *bags]).astype(np.int64)
    sentence = np.concatenate([np.zeros(0, np.int64), *(s[:-1] + a for s, a in zip(sentences, first))]).astype(np.int64)
    document = np.repeat(np.arange(len(counts)), counts)
    x, bias = np.zeros(n_features + 1), -4.0
    x[-1] = bias
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, x[feature], first[-1]) + x[-1]
        rate = np.bincount(document, np.logaddexp(0, z), len(counts))
        rest = np.exp(-np.minimum(rate, 50))
        slope = weights * np.where(labels == 1, -rest / np.maximum(1 - rest, 1e-9), 1.0)
        by_sentence = slope[document] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, by_sentence[sentence], n_features), by_sentence.sum())
        gradient = gradient / weights.sum() + PENALTY * np.append(x[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        x -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x[:-1], float(x[-1])


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
          max_per_label: int = MAX_DOCUMENTS_PER_LABEL) -> tuple[np.ndarray, float]:
    """Weights over all hashed features and an intercept, fitted on labelled documents.

    Takes up to ``max_per_label`` documents of each label, by a hash of their key, weighted
    back to the labels' shares. Rows without a label or without a document are left out. With
    one label only, nothing can be learned: all weights are 0.
    """
    labels = labels.select(F.col(key).alias("doc"), F.col(label).cast("int").alias("y")) \
        .where("doc is not null and y in (0, 1)").dropDuplicates(["doc"])
    share = {y: n for y, n in labels.groupBy("y").count().collect()}
    chosen = [labels.where(F.col("y") == y).orderBy(F.xxhash64("doc"), "doc").limit(max_per_label) for y in (0, 1)]
    sample = stored(pick(docs, doc=key, text=text).join(F.broadcast(chosen[0].union(chosen[1])), "doc")
                    .select("text", "y"), "labelled")

    def to_spread(batches):
        seen = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            features, rows, _, _ = _features(batch["text"])
            y = batch["y"].to_numpy()
            pairs = np.unique((rows[:, None] << FEATURE_BITS) | features)
            np.add.at(seen, (y[pairs >> FEATURE_BITS], pairs & ((1 << FEATURE_BITS) - 1)), 1)
        used = np.flatnonzero(seen.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])],
                                         ["feature", "clean", "toxic"])

    documents = {y: n for y, n in sample.groupBy("y").count().collect()}
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(documents) < 2:
        return weights, -4.0
    clean, toxic = (F.col(c) / documents[y] for y, c in enumerate(("clean", "toxic")))
    uneven = F.pow(toxic - clean, 2) / (toxic + clean)
    kept = (map_batches(sample, to_spread, "feature long, clean long, toxic long").groupBy("feature")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .orderBy(F.desc(uneven), "feature").limit(KEPT_FEATURES).toPandas()["feature"].to_numpy(np.int64))
    number = np.full(1 << FEATURE_BITS, -1, np.int64)
    number[kept] = np.arange(len(kept))

    def to_bags(batches):
        for batch in batches:
            features, rows, sentences, _ = _features(batch["text"])
            own = number[features]
            out = []
            bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
            for a, b in zip(bounds[:-1], bounds[1:]):
                s = sentences[a:b] - (sentences[a] if b > a else 0)
                pairs = np.unique((s[:, None] * len(kept) + own[a:b])[own[a:b] >= 0])
                out.append((pairs % len(kept), np.append(pairs // len(kept), s[-1] + 1 if b > a else 1)))
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "y": batch["y"].to_numpy(), "features": [x for x, _ in out], "sentences": [x for _, x in out]}),
                preserve_index=False)

    rows = map_batches(sample, to_bags, "y int, features array<long>, sentences array<long>").toPandas()
    y = rows["y"].to_numpy()
    each = np.array([share[i] / documents[i] for i in (0, 1)])[y]
    fitted, bias = fit_noisy_or(list(rows["features"]), list(rows["sentences"]), y, len(kept), each)
    weights[kept] = fitted
    return weights, bias


def find_toxic(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score each document and locate its offending sentences.

    Returns per input row ``key``, ``score`` (0 to 1) and ``sentences``, an array of (start,
    text, probability) for each sentence with a probability of 0.5 or more; ``start`` counts
    UTF-8 bytes. Null, empty and wordless texts count as one sentence without words.
    Repeated rows stay. Other columns are ignored.
    """
    docs = pick(docs, doc=key, text=text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def to_scores(batches):
        weights, bias = shared.value
        for batch in batches:
            n = len(batch)
            data, _ = buffers(batch["text"])
            features, rows, sentences, positions = _features(batch["text"])
            # A feature counts once in a sentence, as it did in training.
            new = np.flatnonzero(np.concatenate([[True], sentences[1:] != sentences[:-1]])) if len(rows) else rows
            own = weights[features]
            place = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(rows))))
            used = np.flatnonzero(own)
            pairs = (place[used // 3] << FEATURE_BITS) | features.ravel()[used]
            pairs = np.unique(pairs)
            z = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], len(new)) + bias
            row = rows[new]
            rate = np.bincount(row, np.logaddexp(0, z), n)
            rate[np.bincount(row, minlength=n) == 0] = np.logaddexp(0, bias)
            flagged = np.flatnonzero(z >= 0)
            found = [[] for _ in range(n)]
            bounds = np.append(positions[new], len(data))
            _, offsets = buffers(batch["text"])
            for i in flagged.tolist():
                a, b = int(bounds[i]), int(min(bounds[i + 1], offsets[row[i] + 1]))
                found[row[i]].append({"start": a - int(offsets[row[i]]), "text": data[a:b].tobytes().decode().strip(),
                                      "probability": float(1 / (1 + np.exp(-z[i])))})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("text", pa.string()), ("probability", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(-np.expm1(-rate)), pa.array(found, kind)],
                                             ["doc", "score", "sentences"])

    return map_batches(docs, to_scores, f"doc {docs.schema['doc'].dataType.simpleString()}, score double, "
                       "sentences array<struct<start: long, text: string, probability: double>>") \
        .withColumnRenamed("doc", key)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    worst = F.expr("array_max(transform(sentences, s -> struct(s.probability, -s.start as start, s.text)))")
    return (find_toxic(docs, model).withColumn("worst", worst)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                    F.size("sentences").alias("offending_sentences"), F.col("worst.text").alias("worst_sentence")))
