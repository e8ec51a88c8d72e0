"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer reads characters and writes piece ids. Its normaliser turns spaces into the visible mark that
pieces carry and puts one before the text. From each state, which is the piece written last, arcs write the
pieces that may follow, and characters without a piece are spelled in bytes. An arc weighs nothing if byte-pair
merging keeps the two pieces apart and is missing (an infinite weight) if it would join across them, so the
shortest path through the composition with a text is the model's own segmentation.

Many characters, such as a letter and a space after it, stand side by side in no piece. The composition falls
apart between them, and its parts are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.words import slices

MARK = "▁"
#: Parts of texts whose ids one Python worker remembers.
REMEMBERED = 700_000
BPE = 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


class Transducer:
    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules, trained = model.normalizer_spec, model.trainer_spec
        if trained.model_type != BPE or rules.precompiled_charsmap or not trained.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback that leave characters as they are")
        self.lead, self.squeeze = " " * rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.bytes_of = [b""] * len(model.pieces)
        self.byte_ids, self.ids, self.rank = [0] * 256, {}, {}
        for k, piece in enumerate(model.pieces):
            if piece.type == BYTE:
                value = int(piece.piece[3:5], 16)
                self.byte_ids[value], self.bytes_of[k] = k, bytes([value])
            elif piece.type in (NORMAL, USER_DEFINED):
                self.ids[piece.piece], self.rank[piece.piece] = k, -piece.score
                self.bytes_of[k] = piece.piece.replace(MARK, " ").encode()
        self.halves = {x: h for x in self.ids if (h := self._halves(x))}
        self.prefixes = {x[:k] for x in self.halves for k in range(1, len(x) + 1)}
        # characters by number, and which of them stand side by side in a piece; number 0 is for all others
        letters = sorted({ord(c) for x in self.halves for c in x})
        self.number = np.zeros(letters[-1] + 2, np.int32)
        self.number[letters] = np.arange(1, len(letters) + 1)
        self.beside = np.zeros((len(letters) + 1,) * 2, bool)
        for x in self.halves:
            own = self.number[list(map(ord, x))]
            self.beside[own[:-1], own[1:]] = True
        self.follows = lru_cache(300_000)(self._follows)
        self.known: dict[str, bytes] = {}

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that the last merge joins to a piece; a character is its own half, unreachable pieces have none."""
        parts = list(piece)
        while len(parts) > 2:
            joined = [(self.rank.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, k = min(joined)
            if rank == np.inf:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return (parts[0], parts[-1])

    def _follows(self, left: str, right: str) -> bool:
        """Whether merging keeps two pieces apart.

        Takes back the merges inside both, the latest first. What then touches the border would have been
        joined if its own merge came before the one taken back; at equal rank the merge further left is first.
        """
        latest = (np.inf, 0)
        while True:
            if (self.rank.get(left + right, np.inf), 1) < latest:
                return False
            a = (self.rank[left], 0) if len(left) > 1 else (-1, 0)
            b = (self.rank[right], 2) if len(right) > 1 else (-1, 0)
            if a == b:
                return True
            latest = max(a, b)
            if a > b:
                left = self.halves[left][1]
            else:
                right = self.halves[right][0]

    def _shortest_path(self, text: str) -> list[int]:
        """Ids along the only path of finite weight; each place is reached by one piece at most."""
        before: list[tuple[int, str] | None] = [None] * (len(text) + 1)
        before[0] = (0, "")
        for begin in range(len(text)):
            if before[begin] is None:
                continue
            last = before[begin][1]
            for end in range(begin + 1, len(text) + 1):
                piece = text[begin:end]
                if piece not in self.prefixes:
                    break
                if before[end] is None and piece in self.halves and (not last or self.follows(last, piece)):
                    before[end] = (begin, piece)
            if text[begin] not in self.ids:
                before[begin + 1] = (begin, "")
        ids, end = [], len(text)
        while end:
            begin, piece = before[end]
            ids += [self.ids[piece]] if piece else [self.byte_ids[x] for x in reversed(text[begin].encode())]
            end = begin
        return ids[::-1]

    def _parts(self, text: str) -> list[str]:
        """Cut a text between characters that no piece has side by side, as no merge crosses such a border."""
        own = self.number[np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), len(self.number) - 1)]
        borders = (np.flatnonzero(~self.beside[own[:-1], own[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *borders], [*borders, len(text)])]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        out = []
        for text in texts:
            text = text.replace(MARK, " ")
            if self.squeeze:
                text = re.sub(" +", " ", text.strip(" "))
            parts = self._parts((self.lead + text).replace(" ", MARK)) if text else []
            for part in set(parts).difference(self.known):
                self.known[part] = np.array(self._shortest_path(part), "<i4").tobytes()
            out.append(b"".join(map(self.known.__getitem__, parts)))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.lead and text.startswith(" ") else text


@lru_cache(maxsize=1)
def transducer(model_file: str) -> Transducer:
    return Transducer(model_file)


def encoded(text: str | Column, model_file: str) -> Column:
    """The piece ids of a text column; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own, found = transducer(model_file), []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            found += own.encode(x or "" for x in part.column("text").to_pylist())
        offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<i4"))

    return encode(text)


def decoded(ids: str | Column, model_file: str) -> Column:
    """The text that a column of piece ids spells."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        own = transducer(model_file)
        return pa.array([own.decode(x.values.to_numpy().tolist() if x.is_valid else ()) for x in lists], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of every whole text, and the text that these ids give back: ``doc_id``, ``ids``, ``text``.

    Equal to what the model's own library gives. The visible space mark in a text comes back as a space; all
    other characters survive. Null and empty texts have no ids and come back empty. Other columns are
    ignored. ``model_file`` must lie at the same path on every worker.
    """
    ids = docs.select("doc_id", encoded("text", model_file).alias("ids"))
    return ids.select("doc_id", "ids", decoded("ids", model_file).alias("text"))
