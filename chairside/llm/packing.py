"""Training sequences packed from neighbouring documents along a Hilbert curve.

Each word of a document is hashed to a point in a few dimensions, and the document is placed at the mean of
its words: a hashed word-count vector under a random projection. Documents are sorted by the place of that
point on a Hilbert curve, which keeps near points near, and laid end to end into sequences. Texts travel
through the sort and are turned into ids only afterwards, once, where they are packed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chairside.llm.shared import saved
from chairside.llm.words import slices, words_of

DIMENSIONS, DEPTH = 4, 15
#: Pieces of text that keep their ids when they are encoded in one row with line feeds between them.
ALONE = re.compile(r" ?\S(?:[^\n]*\S)?")
#: How many new pieces are encoded in one go; far longer rows take more time.
TOGETHER = 100
#: Pieces of text whose ids one Python worker remembers, and how often a piece must be met for that.
REMEMBERED, OFTEN = 300_000, 3
#: Places where a worker counts how often it has met a piece; some pieces share one.
PLACES = 1 << 22


def _borders() -> np.ndarray:
    """For each two neighbouring bytes, whether a new token always begins between them.

    Byte-level tokens hold letters, digits, signs or white space; only one space may stand before the others,
    and an apostrophe may take letters along. Bytes outside ASCII and rare control characters tell too little.
    """
    letter, digit, sign, white = np.zeros((4, 256), bool)
    sign[33:127] = True
    digit[48:58] = True
    letter[65:91] = letter[97:123] = True
    sign &= ~letter & ~digit
    white[[9, 10, 13, 32]] = True
    other = sign.copy()
    other[ord("'")] = False
    return (
        np.outer(letter, digit | sign | white)
        | np.outer(digit, letter | sign | white)
        | np.outer(sign, white)
        | np.outer(other, letter | digit)
    ).ravel()


def _shown() -> np.ndarray:
    """For each two neighbouring bytes, whether a visible character surely begins with them."""
    shown = np.zeros((256, 256), bool)
    shown[33:127] = shown[0xC2:] = True
    for white in (0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380):
        shown[white >> 8, white & 255] = False
    return shown.ravel()


BORDERS, SHOWN = _borders(), _shown()
VISIBLE = np.array([32 < x < 127 for x in range(256)])


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place along the Hilbert curve of each row of whole coordinates below ``2 ** bits``.

    Follows J. Skilling, "Programming the Hilbert curve" (2004).
    """
    x = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        low = bit - 1
        for k in range(len(x)):
            high = (x[k] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if k:
                x[k] = x[k] ^ swap
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn = np.where(x[-1] & bit, turn ^ (bit - 1), turn)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | (((axis ^ turn) >> b) & 1)
    return key


@F.arrow_udf(LongType())
def curve_place(texts: pa.Array) -> pa.Array:
    """Where each text lies along the curve; texts without words lie at the centre of all dimensions."""
    found = []
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        words = words_of(part.column("text"), lower=True)
        document, hashes = words.document_of_word(), words.hashes()
        count = np.maximum(1, np.diff(words.first))
        mean = np.full((len(words), DIMENSIONS), 0.5)
        for k in range(DIMENSIONS):
            axis = ((hashes >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.float64) / 65536 - 0.5
            mean[:, k] += np.bincount(document, axis, minlength=len(words)) / count
        found.append(hilbert_keys((mean * (2**DEPTH - 1)).astype(np.int64), DEPTH))
    return pa.array(np.concatenate(found) if found else [], pa.int64())


class TokenIds:
    """Ids of texts as unsigned little-endian 32-bit numbers, found once for each different piece of some texts.

    Texts are cut into pieces whose ids don't depend on what stands around them. Most of the different pieces in
    a corpus are rare. They would fill the memory for nothing, so only their meetings are counted, and the ids of
    pieces that are met often are looked up.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}  # pieces that begin with a space, by what follows it
        self.others: dict[str, bytes] = {}
        self.met = np.zeros(PLACES, np.uint8)
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.added = [re.compile(re.escape(x.content.encode())) for x in self.tokenizer.get_added_tokens_decoder().values()]

    def _pieces(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in one row, and where those of each text begin and end there."""
        column = pa.array(texts, pa.large_string())
        _, offsets, buffer = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
        data = np.frombuffer(buffer or b"", np.uint8)[: offsets[-1]]
        cut = np.zeros(len(data) + 1, bool)
        pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        # A space before a visible character always begins a new token, but not if that belongs to the next text.
        spaces = np.flatnonzero(data[:-2] == 32)
        cut[spaces[SHOWN[pairs[spaces + 1]]]] = True
        cut[offsets[1:] - 1] = False
        cut[1:-1] |= BORDERS[pairs]
        # A line feed between visible characters is a token of its own.
        feeds = np.flatnonzero(data[1:-1] == 10) + 1
        cut[feeds[VISIBLE[data[feeds - 1]] & VISIBLE[data[feeds + 1]]] + 1] = True
        for added in self.added:
            for found in added.finditer(data):
                cut[found.start() + 1 : found.end()] = False
        cut[offsets] = True
        places = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), buffer])
        return pieces, np.searchsorted(places, offsets)

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces; most are encoded many at a time, which is faster."""
        ids = dict.fromkeys(pieces, b"")
        row = [x for x in pieces if ALONE.fullmatch(x)]
        for k in range(0, len(row), TOGETHER):
            part = row[k : k + TOGETHER]
            together = self._tokens(["\n".join(part) + "\n"])[0]
            ends = np.flatnonzero(together == self.line_feed) * 4
            data, ends = together.tobytes(), ends.tolist()
            ids.update(zip(part, (data[i:j] for i, j in zip([0, *(x + 4 for x in ends)], ends)), strict=True))
        rest = [x for x in pieces if not ids[x]]
        ids.update(zip(rest, (x.tobytes() for x in self._tokens(rest)), strict=True))
        return list(ids.values())

    def _tokens(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, pieces: list[str], ids: list[bytes]) -> None:
        """Count a meeting of each of these new pieces, and keep the ids of those that were met often."""
        if len(self.known) + len(self.others) > REMEMBERED:
            self.known, self.others = {}, {}
            # Frequent pieces come back when next met; rare ones start again, or they would add up to often in the end.
            self.met = np.where(self.met < OFTEN, 0, OFTEN - 1).astype(np.uint8)
        places = np.fromiter(map(hash, pieces), np.int64, len(pieces)) & (PLACES - 1)
        met = np.minimum(self.met[places] + 1, OFTEN)
        self.met[places] = met
        for k in np.flatnonzero(met == OFTEN).tolist():
            if pieces[k][0] == " ":
                self.known[pieces[k][1:]] = ids[k]
            else:
                self.others[pieces[k]] = ids[k]

    def of(self, texts: list[str]) -> list[bytes]:
        pieces, first = self._pieces(texts)
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_pylist()
        known, others = self.known, self.others
        ids = [known.get(x[1:]) if x[0] == " " else others.get(x) for x in different]
        missing = [k for k, x in enumerate(ids) if x is None]
        new = [different[k] for k in missing]
        found = self._encoded(new)
        for k, x in zip(missing, found, strict=True):
            ids[k] = x
        self._remember(new, found)
        laid = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, offsets, data = laid.buffers()
        ends = np.frombuffer(offsets, np.int64)[first].tolist()
        data = memoryview(data or b"")
        return [bytes(data[i:j]) for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def token_ids(tokenizer_file: str) -> TokenIds:
    return TokenIds(tokenizer_file)


def _packer(tokenizer_file: str, length: int, end_id: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = token_ids(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []  # pieces of full sequences
        last: list[tuple] = []  # pieces of the sequence being filled
        filled = 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for part in (x for whole in batches for x in slices(whole)):
            texts = [x or "" for x in part.column("text").to_pylist()]
            for doc_id, found in zip(part.column("doc_id").to_pylist(), ids.of(texts), strict=True):
                found += end
                total, start = len(found) // 4, 0
                while start < total:
                    n = min(length - filled, total - start)
                    last.append((doc_id, start, n, found[4 * start : 4 * (start + n)], total, sequence, filled))
                    start, filled = start + n, filled + n
                    if filled == length:
                        rows += last
                        last, filled, sequence = [], 0, sequence + 1
            yield batch()
            rows = []
        # The rest becomes sequences whose lengths are powers of two, the largest first, and needs no padding.
        room, used = 1 << max(0, filled.bit_length() - 1), 0
        for doc_id, start, n, found, total, _, _ in last:
            done = 0
            while done < n:
                take = min(room - used, n - done)
                rows.append((doc_id, start + done, take, found[4 * done : 4 * (done + take)], total, sequence, used))
                done, used, filled = done + take, used + take, filled - take
                if used == room:
                    room, used, sequence = 1 << max(0, filled.bit_length() - 1), 0, sequence + 1
        yield batch()

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Lay the tokens of all documents, each closed by ``end_id``, into sequences of ``length`` tokens.

    Neighbours in a sequence are alike. All sequences are full but for the last few of each task, whose
    lengths are powers of two. Reads ``doc_id`` and ``text``, ignores other columns, and returns a row per
    piece of a document: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the
    sequence). A null or empty text is a document of ``end_id`` alone; repeated rows are packed each.
    ``tokenizer_file`` must lie at the same path on every worker.
    """
    # Sorting by range reads its input twice: once for the borders and once to deal the rows.
    placed = saved(docs.select("doc_id", "text", curve_place("text").alias("place")), "placed")
    return (
        placed.repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id", "text")
        .select("doc_id", "text")
        .mapInArrow(
            _packer(tokenizer_file, length, end_id),
            "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )
