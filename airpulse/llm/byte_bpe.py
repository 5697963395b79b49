"""Byte-level byte-pair encoding by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding. Storing that
token per prefix gives the encoding by walking back from the end, lets more bytes be
appended without starting again, and confines an edit to the pieces around it.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpulse.llm.frames import add_text_columns, documents

# The split pattern that belongs to the public byte-level rank files, and a coarser one
# whose matches always end where one of its matches ends.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
                 .replace(r"[^\s", "[^" + SPACE[1:-1]).replace(r"\S", "[^" + SPACE[1:]).replace(r"\s", SPACE))
WORD_PATTERN = f" ?[^{SPACE[1:]}+|{SPACE}+(?![^{SPACE[1:]})|{SPACE}+"
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
START = -1  # stands for the token before the first
# Entries a worker remembers at most; beyond that its caches start afresh.
WORDS_REMEMBERED = 500_000
PAIRS_REMEMBERED = 500_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to ids from a rank file; by default the 50k file in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass(frozen=True)
class EncodedText:
    """A text, where each of its pieces ends, and the token ids of each piece."""

    text: str
    ends: list[int]
    pieces: list[tuple[int, ...]]

    @property
    def ids(self) -> list[int]:
        return list(chain.from_iterable(self.pieces))


class PrefixEncoder:
    """Encodes texts piece by piece, a piece being one match of the split pattern."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN)
        self._words = re.compile(WORD_PATTERN)
        self._known: dict[str, tuple[int, ...]] = {}
        self._pairs: dict[int, bool] = {}
        self._table: tuple[bytes, list[int]] = (b"", [])
        # Tokens by their bytes from the last to the first: byte -> (token or None, longer ones).
        self._endings: dict[int, list] = {}
        for token, rank in ranks.items():
            entry = [None, self._endings]
            for byte in reversed(token):
                entry = entry[1].setdefault(byte, [None, {}])
            entry[0] = rank

    def _merged(self, data: bytes) -> list[bytes]:
        """Merge the pair of lowest rank, leftmost first, until no pair is a token."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            found = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            if (lowest := min(found)) == len(self.ranks):
                break
            i = found.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, before: int, token: int) -> bool:
        """Whether the bytes of the two tokens encode to just these; START comes before all."""
        if len(self._pairs) >= PAIRS_REMEMBERED:
            self._pairs.clear()
        pair = [self.tokens[t] for t in (before, token) if t != START]
        valid = self._pairs[before << 32 | token] = self._merged(b"".join(pair)) == pair
        return valid

    def last_tokens(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of the encoding of each prefix of ``data``.

        ``last`` may hold the table of an earlier ``data`` with the same start, cut to
        what both share; only the bytes after it are then worked out.
        """
        last, pairs = list(last or ()), self._pairs
        for end in range(len(last), len(data)):
            node, start = self._endings, end
            while start >= 0 and (entry := node.get(data[start])) is not None:
                token, node = entry
                if token is not None:
                    before = last[start - 1] if start else START
                    valid = pairs.get(before << 32 | token)
                    if valid or valid is None and self._follows(before, token):
                        last.append(token)
                        break
                start -= 1
            if len(last) == end:
                raise ValueError(f"the vocabulary has no token for the byte {data[end]}")
        return last

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        before, last = self._table
        shared = 0
        for a, b in zip(before, data):
            if a != b:
                break
            shared += 1
        last = self.last_tokens(data, last[:shared])
        self._table = data, last
        end, ids = len(data), []
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return tuple(reversed(ids))

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text. New words go in sorted order, to share their prefixes."""
        known, words = self._known, [self._words.findall(t) for t in texts]
        if len(known) >= WORDS_REMEMBERED:
            known.clear()
        for word in sorted(set(chain.from_iterable(words)).difference(known)):
            pieces = self._split.findall(word)
            for piece in pieces:
                if piece not in known:
                    known[piece] = self.encode_piece(piece)
            if len(pieces) > 1:
                known[word] = tuple(chain.from_iterable(map(known.__getitem__, pieces)))
        return [list(chain.from_iterable(map(known.__getitem__, w))) for w in words]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_text(self, text: str) -> EncodedText:
        """Like ``encode``, with the piece boundaries that later edits need."""
        return self.edit(EncodedText("", [], []), 0, 0, text)

    def edit(self, old: EncodedText, start: int, end: int, new: str) -> EncodedText:
        """The encoding after ``old.text[start:end]`` became ``new``.

        A match looks at most two characters beyond its end and never behind its start.
        So pieces that end two characters before the edit stay, and from the first old
        boundary behind the edit on, all old pieces stay too.
        """
        text, moved = old.text[:start] + new + old.text[end:], len(new) - (end - start)
        kept = bisect_right(old.ends, start - 2)
        ends, pieces = old.ends[:kept], old.pieces[:kept]
        at = ends[-1] if ends else 0
        while found := self._split.search(text, at):
            at = found.end()
            ends.append(at)
            pieces.append(self.encode_piece(found[0]))
            if at >= start + len(new):
                same = bisect_left(old.ends, at - moved)
                if same < len(old.ends) and old.ends[same] == at - moved:
                    ends += [e + moved for e in old.ends[same + 1:]]
                    pieces += old.pieces[same + 1:]
                    break
        return EncodedText(text, ends, pieces)

    def append(self, old: EncodedText, more: str) -> EncodedText:
        return self.edit(old, len(old.text), len(old.text), more)


_encoders: dict[str, PrefixEncoder] = {}


def _encoder(path: str, ranks: dict[bytes, int]) -> PrefixEncoder:
    """One encoder per worker process, so that its memory outlives a task."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = PrefixEncoder(ranks)
    return _encoders[path]


def encode_documents(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids`` (array of int): each whole text in byte-level tokens.

    Null and empty texts give an empty array. No special tokens are added, and their
    strings in a text are ordinary text. Only the vocabulary is broadcast.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def build():
        encoder = _encoder(str(ranks_path), ranks.value)

        def compute(texts):
            ids = [np.array(i, np.int32) for i in encoder.encode_all([t or "" for t in texts.to_pylist()])]
            offsets = pa.array([0, *accumulate(map(len, ids))], pa.int32())
            return [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))]
        return compute

    return add_text_columns(docs, text, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], build)


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` plus ``decoded`` (binary): the bytes that ``token_ids`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def build():
        tokens = {rank: token for token, rank in ranks.value.items()}

        def compute(rows):
            ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
            ids = rows.flatten().to_numpy()
            return [pa.array([b"".join(map(tokens.__getitem__, ids[a:b].tolist()))
                              for a, b in zip([0, *ends], ends)], pa.binary())]
        return compute

    return add_text_columns(encoded, "token_ids", [T.StructField("decoded", T.BinaryType())], build)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip per document: token count and SHA-256 of its ids and of its decoded bytes."""
    coded = decode_documents(encode_documents(documents(spark, tables_dir, "doc_id", "text")).drop("text"))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
