"""Pack documents into training sequences by concatenating and cutting.

All token ids, each document's closed by a separator, are thought of as one long line
that is cut every ``length`` tokens, so only the last sequence can have padding. The line
is never built. The first pass tokenizes the documents and adds up the tokens of each
partition; running sums over those totals say where each partition begins on the line.
The second pass cuts every document at the sequence borders inside it.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm.frames import map_batches, pick, stored
from augur.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words, and parts of words, whose ids a task remembers; bounds its memory to some 300 MB.
REMEMBERED_WORDS = 1_000_000


class WordIds(dict):
    """Token ids, as bytes, of words between white space, found once for each word.

    For tokenizers that drop white space, so that words don't depend on their neighbours.
    Plain words of Latin letters with punctuation after them go to the tokenizer's model
    directly if the tokenizer lower-cases and separates letters from punctuation; all
    others take the whole way through it.
    """

    def __init__(self, definition: str, dtype: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer, self.dtype, self.pieces = Tokenizer.from_str(definition), dtype, {}
        parts = json.loads(definition)
        steps = [s["type"] for s in (parts.get("normalizer") or {}).get("normalizers", [])]
        self.plain = steps == ["NFC", "Replace", "Lowercase"] and "[\\p{L}]+" in json.dumps(
            parts.get("pre_tokenizer"), ensure_ascii=False).replace("\\\\", "\\")
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.dtype == '<u2' else 'I'}", *ids)

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= REMEMBERED_WORDS:
                self.pieces.clear()
            known = piece if piece.isascii() else self.letters.pre_tokenize_str(piece)[0][0]
            ids = self.pieces[piece] = self._bytes([t.id for t in self.tokenizer.model.tokenize(known)])
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode()
        letters = text.rstrip("!#$%&*,.:;?|")
        low = letters.lower()
        plain = self.plain and (low.isalpha() or not low)
        if plain and not letters.isascii():
            plain = letters.isalpha() and max(letters) < "ɐ" and unicodedata.is_normalized("NFC", letters)
        if plain:
            ids = self._piece(low) if low else b""
            if len(letters) < len(text):
                ids += self._piece(text[len(letters):])
        else:
            ids = self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids


def pack(docs: DataFrame, tokenizer: str | None = None, text: str = "text", key: str = "doc_id",
         length: int = SEQUENCE_TOKENS, separator: int = SEPARATOR) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer definition, by default one in the folder that
    TOKENIZER_DIR names. Returns a row per piece: ``key``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the
    separator), ``sequence_id`` and ``offset`` in that sequence. Null and empty texts are a
    separator alone. Repeated rows are packed as often as they occur. Other columns are
    ignored. The order of documents is that of the input's partitions.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    largest = max([*json.loads(definition)["model"]["vocab"].values(), separator,
                   *(t["id"] for t in json.loads(definition).get("added_tokens", []))])
    dtype = "<u2" if largest < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    docs = pick(docs, doc=key, text=text)
    kind = docs.schema["doc"].dataType.simpleString()

    def to_ids(batches):
        words, part, before = WordIds(shared.value, dtype), TaskContext.get().partitionId(), 0
        end = np.array([separator], dtype).tobytes()
        for batch in batches:
            ids = [b"".join(map(words.__getitem__, t.encode().split())) + end if t else end
                   for t in batch["text"].to_pylist()]
            tokens = np.array([len(x) // len(end) for x in ids], np.int64)
            starts = before + np.cumsum(tokens) - tokens
            before += int(tokens.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(ids, pa.binary()), pa.array(tokens),
                 pa.array(np.full(len(ids), part, np.int64)), pa.array(starts)],
                ["doc", "ids", "tokens", "part", "before"])

    made = stored(map_batches(docs, to_ids, f"doc {kind}, ids binary, tokens long, part long, before long"), "ids")
    totals = made.groupBy("part").agg(F.sum("tokens")).collect()  # a row per partition
    begins, at = {}, 0
    for part, n in sorted(totals):
        begins[part], at = at, at + n

    def to_pieces(batches):
        for batch in batches:
            first = np.array([begins[p] for p in batch["part"].to_pylist()], np.int64) + batch["before"].to_numpy()
            tokens = batch["tokens"].to_numpy()
            pieces = (first + tokens - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = (first // length)[row] + number
            start = np.maximum(sequence * length - first[row], 0)
            n = np.minimum((sequence + 1) * length - first[row], tokens[row]) - start
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(4 * n)]).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(row)), pa.array(start), pa.array(n), ids, pa.array(tokens[row]),
                 pa.array(sequence), pa.array(first[row] + start - sequence * length)],
                ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return map_batches(made, to_pieces, f"doc {kind}, start long, length long, ids binary, doc_tokens long, "
                                        "sequence_id long, offset long").withColumnRenamed("doc", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of their ids."""
    return pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
