"""Corpus operators against plain Python versions of what they compute."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from augur.llm import brown, hashing, jaccard, packing, toxicity, winnowing
from tests.llm.rows import COLUMNS, documents, prose

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = [t for _, t, *_ in documents()]
    whole, bounds = hashing.word_hashes(pa.array(texts))
    monkeypatch.setattr(hashing, "BLOCK_BYTES", 64)
    cut, cut_bounds = hashing.word_hashes(pa.array(texts))
    assert np.array_equal(whole, cut) and np.array_equal(bounds, cut_bounds)
    names = {}
    for i, text in enumerate(texts):
        own = whole[bounds[i]:bounds[i + 1]].tolist()
        assert len(own) == len(words(text))
        assert all(names.setdefault(w, h) == h for w, h in zip(words(text), own))
    assert len(set(names.values())) == len(names)


def brute_components(rows):
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if (w := words(t)) else set()
            for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            if j < i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == brute_components(documents())


def test_near_duplicate_chains_and_sizes_at_the_threshold(spark):
    # Each text differs from the one before in a few words, so only neighbours are similar.
    base, rows = prose(1, 150).split(" "), []
    for i in range(12):
        rows.append((50 - i, " ".join(base), "en", 0))
        base = base[3:] + [f"new{i}", f"more{i}", f"end{i}"]
    rows += [(70 + n, " ".join(f"w{j}" for j in range(n + 4)), "en", 0) for n in range(1, 12)]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard.similar_documents(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == brute_components(rows)


def test_texts_without_a_key_link_others(spark):
    # Only the text in the middle is similar to both others.
    base = prose(4, 150).split(" ")
    texts = [" ".join(base[12 * i:] + [f"new{j}" for j in range(12 * i)]) for i in range(3)]
    rows = [(7, texts[0], "en", 0), (None, texts[1], "en", 0), (None, texts[1], "en", 0), (9, texts[2], "en", 0)]
    assert {i: c for i, (_, c) in brute_components([(7, *rows[0][1:]), (9, *rows[3][1:])]).items()} == {7: 7, 9: 9}
    got = jaccard.similar_documents(spark.createDataFrame(rows, COLUMNS)).select("doc_id", "component_id").collect()
    assert sorted(got, key=str) == sorted([(7, 7), (None, 7), (None, 7), (9, 7)], key=str)


def test_parity_sketches_bound_the_difference():
    rng = np.random.default_rng(5)
    for n in (3, 60, 700):
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[n // 9:], rng.integers(0, 1 << 63, n // 7 + 1).astype(np.uint64)]))
        assert jaccard.least_difference(jaccard.parity_bits(a), jaccard.parity_bits(b)) <= len(np.setxor1d(a, b))


def test_class_model_counts_and_base(docs):
    rows = documents()
    learned = {i for i, *_ in rows if i % 3}
    counts = Counter(w for i, t, *_ in rows if i in learned for w in [*words(t), None])
    total, different = sum(counts.values()), len(counts)
    got = brown.score_texts(docs, "doc_id % 3 <> 0").collect()
    assert len(got) == len(rows)
    texts = {i: [*words(t), None] for i, t, *_ in rows}
    for r in got:
        own = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.training == (r.doc_id in learned)


def test_rare_words_take_the_class_of_their_neighbours(spark):
    # Made up: 900 words that are more frequent, and names and verbs that differ only in what stands around them.
    texts = [f"w{i}" for i in range(900)] * 30
    texts += [t for i in range(20) for t in [f"the n{i}zz is", f"they v{i}zz him"] * 20]
    texts += [t for i in range(5) for t in [f"the name{i} is", f"they verb{i} him"] * 200]
    asked = ["the n3zz is", "the v3zz is", "they v3zz him", "they n3zz him"]
    df = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    got = {r.doc_id - len(texts): r for r in brown.score_texts(df, f"doc_id < {len(texts)}").collect()}
    assert got[0].base_score == pytest.approx(got[1].base_score)
    assert got[0].score > got[1].score + 0.5 and got[2].score > got[3].score + 0.5


def test_joined_words_score_as_looked_up_ones(docs, monkeypatch):
    whole = {r.doc_id: r for r in brown.score_texts(docs, "doc_id % 3 <> 0").collect()}
    monkeypatch.setattr(brown, "LOOKUP_SHARE", 0.05)
    for r in brown.score_texts(docs, "doc_id % 3 <> 0").collect():
        assert r.n_known == whole[r.doc_id].n_known
        assert (r.base_score, r.score) == pytest.approx((whole[r.doc_id].base_score, whole[r.doc_id].score))


def test_exchange_finds_alternating_classes():
    # Made up: units 0-4 are always followed by units 5-9 and the other way round.
    table = np.zeros((11, 11))
    table[:5, 5:10] = table[5:10, :5] = 10
    table[10, 0] = table[5, 10] = 3
    label = brown.exchange_clusters(table, 3)
    assert len(set(label[:5])) == len(set(label[5:10])) == 1 and len(set(label)) == 3


def plain_kneser_ney(texts):
    """Probability of a word after two others, and all words, from plain dictionaries."""
    levels = [Counter(), None, None]
    for text in texts:
        x = ["<", "<", *text, ">"]
        levels[0].update(zip(x, x[1:], x[2:]))
    for k in (1, 2):
        levels[k] = Counter(w[1:] for w in levels[k - 1])
    size, tables = len(levels[2]) + 1, []
    for level in levels:
        one, two, three, four = (max(sum(n == i for n in level.values()), 1) for i in (1, 2, 3, 4))
        y = one / (one + 2 * two)
        cuts = [min(max(i - (i + 1) * y * b / a, 0.05), i - 0.05) for i, a, b in ((1, one, two), (2, two, three), (3, three, four))]
        total, left = Counter(), Counter()
        for w, n in level.items():
            total[w[:-1]] += n
            left[w[:-1]] += cuts[min(n, 3) - 1]
        tables.append((level, cuts, total, left))

    def p(*words):
        if not words:
            return 1 / size
        level, cuts, total, left = tables[3 - len(words)]
        n, context = level[words], words[:-1]
        if not total[context]:
            return p(*words[1:])
        return ((n - cuts[min(n, 3) - 1] if n else 0) + left[context] * p(*words[1:])) / total[context]

    return p, [w for w, in levels[2]]


def test_toxic_sentences_are_located(spark):
    # "grumbold" stands for an insult; it is made up for this test.
    rows = [(i, prose(i, 60) + (" You grumbolds all. " if i % 4 == 0 else " You friends all. ") + prose(i + 900, 40),
             "en", 0) for i in range(240)] + [(900, None, "en", 0), (901, "", "en", 0), (902, "...", "en", 0)]
    df = spark.createDataFrame(rows, COLUMNS)
    labels = df.where("doc_id < 160").selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic")
    got = {r.doc_id: r for r in toxicity.find_toxic(df, toxicity.train(df, labels)).collect()}
    assert all((got[i].score >= 0.7) == (i % 4 == 0) for i in range(160, 240))
    assert all("grumbolds" in s.text for i in range(160, 240) for s in got[i].sentences)
    assert len(got) == len(rows) and all(0 <= got[i].score < 0.5 for i in (900, 901, 902))


def test_packing_is_gapless_and_exact(docs):
    from tokenizers import Tokenizer
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces = sorted(packing.pack(docs, length=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    ids = {}
    for r in sorted(pieces, key=lambda r: r.start):
        own = ids.setdefault(r.doc_id, [])
        assert r.start == len(own) and r.length == len(r.ids) // 4
        own += np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert r.doc_tokens >= len(own)
    for i, text, *_ in documents():
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    at = 0
    for r in pieces:
        assert r.sequence_id * 64 + r.offset == at
        at += r.length


def test_word_ids_match_the_tokenizer():
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as f:
        known = packing.WordIds(f.read(), "<u2")
    for word in ["Hello,", "it's", "ÉCOLE", "école", "naïve!!", "ΣΑΣ", "x1y2", "<|endoftext|>", "«a»", "İ", "日本",
                 "***", "don't.", "a|b", " x", "ª", "ŉ"]:
        assert np.frombuffer(known[word.encode()], "<u2").tolist() == known.tokenizer.encode(
            word, add_special_tokens=False).ids, word


def test_passages_match_all_windows(spark):
    items = [(1, prose(7, 40)), (2, prose(8, 12)), (3, "only four words here"), (4, None), (5, "..."), (1, prose(7, 40))]
    rows = documents() + [(400, prose(50, 30) + " " + " ".join(prose(7, 40).split(" ")[5:25]) + " " + prose(51, 9), "", 0),
                          (401, "Only FOUR, words: here", "", 0), (402, "x " + prose(8, 12) + " y", "", 0)]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    known = {}
    for i, text in items:
        own = words(text, pattern)
        for j in range(max(1, len(own) - 9) if own else 0):
            known.setdefault(tuple(own[j:j + 10]), set()).add(i)
    got = winnowing.find_passages(spark.createDataFrame(rows, COLUMNS),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    texts = {i: words(t, pattern) for i, t, *_ in rows}
    assert len(got) == len(rows) and any(r.n_hit for r in got)
    for r in got:
        own, hit, found = texts[r.doc_id], set(), set()
        for size in {len(k) for k in known}:
            for j in range(len(own) - size + 1):
                if tuple(own[j:j + size]) in known:
                    hit |= set(range(j, j + size))
                    found |= known[tuple(own[j:j + size])]
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(own), len(hit), found)
