"""Encode texts with a merge-type (BPE) SentencePiece model by backtracking, and decode them.

Merging starts from characters and joins the best pair again and again. The same pieces are
found from left to right: take the longest piece that matches, as an Aho-Corasick automaton
over the vocabulary tells, and keep it if it is compatible with the piece before. Two pieces are
compatible if merging their joint text gives them back. If no piece fits, the end of the text so
far is marked as a dead end in a bit field and the last piece is shortened. A text is its own
encoding exactly if all neighbours are compatible, and each prefix has one encoding, so no dead
end is ever entered twice and the work grows with the length of the text.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm.frames import map_batches, pick
from augur.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LETTERS = "A-Za-zÀ-ɏ"
#: Words whose ids a task remembers; bounds its memory to some 200 MB.
REMEMBERED_WORDS = 1_000_000


class Pieces(dict):
    """The vocabulary of a model, and the ids, as little-endian 32-bit bytes, of words met so far.

    For models that merge, fall back to bytes for unknown characters, and only mark white
    space before encoding; others are refused.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = " Aﬁ  b\t"
        if sp.normalize(probe) != SPACE + probe.replace(" ", SPACE) or not sp.is_byte(sp.piece_to_id("<0x00>")):
            raise ValueError("the model must keep characters as they are and fall back to bytes")
        self.ids, self.scores, self.bytes = {}, {}, []
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for i in range(len(sp)):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes.append(bytes([int(piece[1:-1], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.bytes.append(piece.replace(SPACE, " ").encode())
                if not sp.is_unused(i):
                    self.ids[piece], self.scores[piece] = i, sp.get_score(i)
                    if len(piece) > 1:
                        self.automaton.add_word(piece[::-1], piece)
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), piece[0])
                        for piece in self.ids if len(piece) > 1}
        self.words = self._cuts()
        self.shared = Counter(self.scores.values())
        self.origin = lru_cache(None)(self._origin)  # an entry per piece and single character
        self.compatible = lru_cache(1 << 18)(self._compatible)

    def _cuts(self) -> re.Pattern:
        """Parts of a text that no piece reaches across, so that each has its own encoding.

        They end before white space, after letters, and around control characters, as far as
        the vocabulary allows.
        """
        def inside(pattern: str) -> bool:
            return any(re.search(pattern, piece) for piece in self.ids)

        if inside(f"[^{SPACE}]{SPACE}"):
            return re.compile("(?s).+")
        alone = "".join(c for c in "\n\r\t" if not inside(c))
        other = f"[^{SPACE}{alone}]"
        if inside(f"[{LETTERS}][^{LETTERS}]"):
            return re.compile(f"{SPACE}+{other}*|{other}+|.", re.DOTALL)
        return re.compile(f"{SPACE}*[^{LETTERS}{SPACE}{alone}]*[{LETTERS}]+|{SPACE}+{other}*|{other}+|.", re.DOTALL)

    def merge(self, text: str, least: int = 1) -> list[str]:
        """The pieces of a short text by merging: the best pair first, of equal ones the leftmost.

        Stops early when only ``least`` pieces are left.
        """
        parts = list(text)
        while len(parts) > least:
            pairs = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(range(len(pairs)), key=pairs.__getitem__)
            if pairs[best] == -np.inf:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _origin(self, piece: str) -> tuple[float, str, str]:
        """When a piece is merged (its score; characters are there from the start) and from what.

        Not a number if the order of merges doesn't follow from scores alone, or if merging its
        text gives something else.
        """
        if len(piece) == 1:
            return np.inf, piece, piece
        score, halves = self.scores[piece], self.merge(piece, 2)
        plain = (len(halves) == 2 and self.shared[score] == 1
                 and all(self.origin(half)[0] > score for half in halves))
        return score if plain else np.nan, halves[0], halves[-1]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives them back; the left one may be empty.

        Merges are undone from the last to the first. In each state, the pieces that touch must
        not join before the merge that was undone last.
        """
        when_left, when_right = self.origin(left or right)[0], self.origin(right)[0]
        if when_left != when_left or when_right != when_right:
            return self.merge(left + right) == ([left, right] if left else [right])
        if not left:
            return True
        if left + right in self.scores:
            return False
        while True:
            if when_left < when_right:
                limit = when_left
                left = self.origin(left)[2]
                when_left = self.origin(left)[0]
                if self.scores.get(left + right, -np.inf) > limit:
                    return False
            elif when_right < np.inf:
                limit = when_right
                right = self.origin(right)[1]
                when_right = self.origin(right)[0]
                if self.scores.get(left + right, -np.inf) >= limit:
                    return False
            else:
                return True

    def split(self, text: str) -> list[str]:
        """The pieces of a text by backtracking; characters outside the vocabulary stand alone."""
        backwards, seen = text[::-1], -1
        longest = ["", *backwards]  # by the number of characters from there to the end
        for end, piece in self.automaton.iter(backwards):  # of matches at one place, the longest is first
            if end != seen:
                longest[end + 1], seen = piece, end
        compatible, shorter, dead = self.compatible, self.shorter, bytearray(len(text) // 8 + 1)
        found, last, left, end = [], "", len(text), 0
        piece = longest[left]
        while left:
            while piece:
                if compatible(last, piece):
                    end = left - len(piece)
                    if not dead[end >> 3] >> (end & 7) & 1:
                        break
                piece = shorter.get(piece)
            if piece:
                found.append(piece)
                last, left, piece = piece, end, longest[end]
            else:
                dead[left >> 3] |= 1 << (left & 7)
                piece = found.pop()
                last, left = found[-1] if found else "", left + len(piece)
        return found

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        self[word] = out = pack(f"<{len(ids)}i", *ids)
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian 32-bit bytes; null and empty texts have none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding put before it."""
        joined = b"".join(map(self.bytes.__getitem__, ids))
        try:
            return (joined[1:] if joined[:1] == b" " else joined).decode()
        except UnicodeDecodeError:  # ids that no text has: the library says what broken bytes become
            return self.library.decode(ids)


@lru_cache(2)
def _pieces(name: str) -> Pieces:
    with open(SparkFiles.get(name), "rb") as f:
        return Pieces(f.read())


def encode(docs: DataFrame, model: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Ids of every text, and the text that they decode to.

    ``model`` is the path of a model file, by default one in the folder that TOKENIZER_DIR names.
    Returns ``key``, ``ids`` (array of int, no begin or end ids) and ``decoded``. Null and empty
    texts have no ids and decode to an empty text. Rows are taken one by one, so repeated rows and
    null keys stay; other columns are ignored.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)
    docs = pick(docs, doc=key, text=text)

    def to_ids(batches):
        pieces = _pieces(name)
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                found = [pieces.encode(t) for t in part["text"].to_pylist()]
                ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
                ids = np.frombuffer(b"".join(found), "<i4")
                decoded = [pieces.decode(ids[i:j].tolist()) for i, j in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(decoded, pa.string())],
                    ["doc", "ids", "decoded"])

    kind = docs.schema["doc"].dataType.simpleString()
    return map_batches(docs, to_ids, f"doc {kind}, ids array<int>, decoded string").withColumnRenamed("doc", key)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they decode to."""
    return encode(read_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
