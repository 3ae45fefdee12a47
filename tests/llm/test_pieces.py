"""Ids and decoded texts against the library that defines them."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from augur.llm import pieces
from tests.llm.rows import COLUMNS, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_encodes_and_decodes_as_the_library_does(spark, library):
    rows = [*documents(), *documents()[:3], (None, "no key", "en", 0), (401, "ab" * 40_000, "en", 0)]
    table = spark.createDataFrame(rows, COLUMNS).withColumnRenamed("n", "ids").repartition(3)
    found = sorted((str(r.doc_id), r.ids, r.decoded) for r in pieces.encode(table).collect())
    ids = [library.encode(text or "") for _, text, *_ in rows]
    assert found == sorted((str(row[0]), i, library.decode(i)) for row, i in zip(rows, ids))
    assert pieces.encode(table.limit(0)).collect() == []


def test_random_characters(library):
    own = pieces.Pieces(library.serialized_model_proto())
    rng = random.Random(5)
    letters = "aabbeéßthingre▁   \n\t.,--==''\"日本語😀\x00A10"  # made up to hit unknown characters and ties
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(40)))
        ids = library.encode(text)
        assert own.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert own.decode(ids) == library.decode(ids)
