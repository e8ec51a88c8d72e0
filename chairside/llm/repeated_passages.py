"""Removal of passages that already stand earlier in the corpus, by prefix-partitioned suffix trees.

A passage is a run of ``WINDOW`` words. Every run holds one anchor: the place among its words where the hash
of a few neighbouring words is smallest, so equal runs have equal anchors at the same distance from their
start. Anchors that occur once are dropped at once. The others name the group that their runs go to: a short
prefix, made longer by a part number where so many texts share it that one task couldn't hold them.

A task builds the upper levels of the suffix tree of its groups by naming prefixes of 1, 2, 4, ... words:
suffixes with one name share that prefix. The nodes at the depth of ``WINDOW`` words with several suffixes
are the repeats. The suffix that starts earliest stays and all others are marked. Where a node is spread over
several parts, each part sends only its earliest suffix on, and these meet in a last small step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.words import Words, rolled, slices, words_of

WINDOW = 20
#: Words that make an anchor.
ANCHOR = 4
#: Occurrences of an anchor that one part takes.
PART = 5000
#: Bytes of text in one suffix tree.
TREE_BYTES = 6 << 20


def anchored_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Windows that follow each other and share an anchor: hash of the anchor, first window, count, document."""
    grams = rolled(words.hashes(), ANCHOR)
    places = window - ANCHOR + 1
    lowest, at, span = grams, np.arange(len(grams)), 1
    while span < places:
        step = min(span, places - span)
        if len(lowest) <= step:
            break
        keep = lowest[:-step] <= lowest[step:]
        lowest, at = np.where(keep, lowest[:-step], lowest[step:]), np.where(keep, at[:-step], at[step:])
        span += step
    document = words.document_of_word()
    starts = np.arange(max(0, len(document) - window + 1))
    starts = starts[document[starts] == document[starts + window - 1]]
    if not len(starts):
        return (np.empty(0, np.int64),) * 4
    at = at[starts]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (document[starts[1:]] != document[starts[:-1]])]))
    counts = np.diff(np.concatenate([first, [len(starts)]]))
    return grams[at[first]].view(np.int64), starts[first], counts, document[starts[first]]


def _anchors(window: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            anchors, _, _, document = anchored_runs(words_of(batch.column("text")), window)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)), pa.array(anchors)], ["doc_id", "anchor"]
            )

    return find


def _runs(window: int) -> Callable:
    """Cut out the text of each run whose anchor occurs again, with its place in the document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            batch = batch.filter(batch.column("repeated").is_valid())
            words = words_of(batch.column("text"))
            anchors, starts, counts, document = anchored_runs(words, window)
            lists = batch.column("repeated")
            known = lists.flatten()
            owner = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
            names, parts = (known.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            order = np.lexsort((names, owner))
            # A place in one sorted list of all documents' repeated anchors: by document, then by anchor.
            pair = np.dtype([("d", np.int64), ("a", np.int64)])
            have, want = np.empty(len(order), pair), np.empty(len(anchors), pair)
            have["d"], have["a"], want["d"], want["a"] = owner[order], names[order], document, anchors
            everything, place = np.unique(np.concatenate([have, want]), return_inverse=True)
            part_of = np.zeros(len(everything), np.int64)
            part_of[place[: len(have)]] = parts[order]
            parts = part_of[place[len(have) :]]
            found = np.flatnonzero(parts)
            text, begins = words.data.tobytes(), words.starts[starts[found]]
            ends = words.ends[starts[found] + counts[found] + window - 2]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors[found]),
                    pa.array(parts[found]),
                    batch.column("doc_id").take(pa.array(document[found])),
                    pa.array(starts[found] - words.first[document[found]]),
                    pa.array(counts[found]),
                    pa.array([text[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)], pa.binary()),
                ],
                ["anchor", "parts", "doc_id", "start", "n", "passage"],
            )

    return cut


def prefix_names(tokens: np.ndarray, depth: int) -> np.ndarray:
    """A number for the ``depth`` tokens from each place on; equal numbers mean equal tokens."""
    names, span = pd.factorize(tokens)[0], 1
    while span < depth:
        step = min(span, depth - span)
        after = np.concatenate([names[step:], np.zeros(min(step, len(names)), names.dtype)])
        names = pd.factorize(names * (len(names) + 1) + after)[0]
        span += step
    return names


def _repeats(rows: pa.Table, window: int) -> pa.RecordBatch:
    """The windows of some groups that start earlier too, and the earliest ones of groups that go on elsewhere."""
    anchors = rows.column("anchor").to_numpy()
    shared = (rows.column("parts").to_numpy() > 1) | (anchors == anchors[0]) | (anchors == anchors[-1])
    order = np.lexsort((rows.column("start").to_numpy(), rows.column("doc_id").to_numpy()))
    rows, shared = rows.take(pa.array(order)), shared[order]
    doc_id, start, n = (rows.column(c).to_numpy() for c in ("doc_id", "start", "n"))
    words = words_of(rows.column("passage").combine_chunks())
    hashes = words.hashes()
    names = prefix_names(hashes, window)
    row = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    place = words.first[row] + within
    _, earliest, node = np.unique(names[place], return_index=True, return_inverse=True)
    doc, at = doc_id[row], start[row] + within
    first = earliest[node]
    again = (doc != doc[first]) | (at != at[first])
    marked = np.flatnonzero(again)
    begins = marked[np.concatenate([[True], (np.diff(marked) > 1) | (row[marked[1:]] != row[marked[:-1]])])[: len(marked)]]
    lengths = np.diff(np.concatenate([np.searchsorted(marked, begins), [len(marked)]]))
    open_ = earliest[shared[row[earliest]]]
    keys = np.stack([rolled(words.hashes(seed), window)[place[open_]] for seed in (1, 2)], axis=1) if len(open_) else []
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([doc[begins], doc[open_]])),
            pa.array(np.concatenate([at[begins], at[open_]])),
            pa.array(np.concatenate([lengths, np.ones(len(open_), np.int64)])),
            pa.array([None] * len(begins) + [k.tobytes() for k in keys], pa.binary()),
        ],
        ["doc_id", "start", "n", "node"],
    )


def _trees(window: int) -> Callable:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in (part for whole in batches for part in slices(whole, "passage")):
            held.append(batch)
            size += batch.column("passage").nbytes
            if size >= TREE_BYTES:
                yield _repeats(pa.Table.from_batches(held), window)
                held, size = [], 0
        if sum(map(len, held)):
            yield _repeats(pa.Table.from_batches(held), window)

    return build


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document with repeats: ``spans``, the first word and the number of windows that start earlier too."""
    docs = docs.select("doc_id", "text")
    anchors = docs.mapInArrow(_anchors(window), "doc_id long, anchor long").filter("doc_id is not null")
    often = (
        anchors.groupBy("anchor").count().filter("count > 1")
        .select("anchor", F.ceil(F.col("count") / PART).alias("parts"))
    )
    repeated = (
        anchors.join(often, "anchor").groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "parts")).alias("repeated"))
    )
    runs = docs.join(repeated, "doc_id", "left").mapInArrow(
        _runs(window), "anchor long, parts long, doc_id long, start long, n long, passage binary"
    )
    found = (
        runs.repartition("anchor", F.expr("pmod(xxhash64(doc_id), parts)"))
        .sortWithinPartitions("anchor")
        .mapInArrow(_trees(window), "doc_id long, start long, n long, node binary")
    )
    place = F.struct("doc_id", "start")
    by_node = Window.partitionBy("node", F.when(F.col("node").isNull(), place))
    return (
        found.withColumn("earliest", F.min(place).over(by_node))
        .filter(F.col("node").isNull() | (F.col("earliest") != place))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    )


def _cutter(window: int):
    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for part in slices(pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])):
            words = words_of(part.column("text"))
            data = words.data.tobytes()
            for k, found in enumerate(part.column("spans").to_pylist()):
                a, b = words.first[k], words.first[k + 1]
                n_words.append(b - a)
                if not found:
                    kept.append(part.column("text")[k].as_py())
                    n_removed.append(0)
                    continue
                edges = np.zeros(b - a + 1, np.int64)
                np.add.at(edges, [x["start"] for x in found], 1)
                np.add.at(edges, [x["start"] + x["n"] + window - 1 for x in found], -1)
                gone = np.cumsum(edges[:-1]) > 0
                n_removed.append(int(gone.sum()))
                borders = np.concatenate([words.starts[a:b], words.offsets[k + 1 : k + 2]])
                turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]))).reshape(-1, 2)
                lead = data[words.offsets[k] : borders[0]]
                kept.append((lead + b"".join(data[borders[i] : borders[j]] for i, j in turns)).decode())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["text", "n_words", "n_removed"],
        )

    return cut


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take out every word of a run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document of smaller ``doc_id``, or before in the same one; runs are judged on the
    input. Returns ``doc_id``, ``text`` (what is left, its white space as it was), ``n_words`` and
    ``n_removed`` for every row; other columns are ignored. A null text stays null and has no words, texts
    shorter than a window stay whole, and rows that repeat a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text")
    joined = docs.join(repeated_spans(docs, window), "doc_id", "left")
    return joined.select("doc_id", _cutter(window)("text", "spans").alias("cut")).select("doc_id", "cut.*")


def cleaned(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The same rows and columns with repeats taken out of ``text``; see ``without_repeats``."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    joined = rows.join(repeated_spans(docs, window), "doc_id", "left")
    return joined.withColumn("row", F.col("row").withField("text", _cutter(window)("text", "spans")["text"])).select("row.*")
