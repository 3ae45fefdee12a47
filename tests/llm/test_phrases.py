"""Phrases against plain counts of all n-grams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from augur.llm import hashing, phrases
from tests.llm.rows import COLUMNS, documents

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain(rows: list[tuple], longest: int, least: int, best: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p in f if len(p) > 1 and f[p] >= least]
        longer = Counter()
        for p in found:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], f[p])
        scored = []
        for p in found:
            cuts = [(2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if 100 * longer[p] < 80 * f[p] or p not in longer:
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_collocations_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(hashing, "BLOCK_BYTES", 300)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 20_000)
    rows = documents() + [(400, "a a a a. A a a! b a b a b\ta b \v a b", None, 0)] * 5
    docs = spark.createDataFrame(rows, COLUMNS).withColumnRenamed("n", "words").repartition(3)
    want = plain([(text, lang) for _, text, lang, _ in rows], 4, 6, 300)
    found = sorted(map(tuple, phrases.collocations(docs, least=6, best=300).collect()))
    assert found == want and {"en", "und"} <= {row[0] for row in want}


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).collect() == []


def test_index_counts_overlapping_phrases():
    words, first = np.array([7, 7, 7, 7, 9, 7, 7]), np.array([True, False, False, False, False, True, False])
    found = {(n, *words[p:p + n].tolist()): c for n, places, counts in phrases.index_phrases(words, first, 3)
             for p, c in zip(places, counts)}
    assert found == {(1, 7): 6, (1, 9): 1, (2, 7, 7): 4, (2, 7, 9): 1, (3, 7, 7, 7): 2, (3, 7, 7, 9): 1}


def test_a_large_batch_is_indexed_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 1000)
    texts = ["a b c d e " * (i % 7) for i in range(400)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["en"] * 401)], ["text", "lang"])
    shards = list(phrases._shards(iter([batch, batch.slice(399), batch.slice(0, 0)])))
    assert max(len(s.data) for s in shards) <= 2 * 1000 + max(map(len, texts[:-1]))
    assert sum(len(s.hashes) for s in shards) == sum(len((t or "").split()) for t in [*texts, *texts[399:]])
