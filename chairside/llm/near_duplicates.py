"""Near-duplicate documents by b-bit MinHash.

Every document becomes its set of word shingles. Documents with equal sets form one class, and only one
document of a class goes on. Minima of the set under many hash functions make band keys, which gather
likely partners; the low bits of the same minima, packed into a few longs, estimate the similarity of two
partners by counting bits, corrected for bits that agree by chance. Pairs that may pass are confirmed on the
full sets, and confirmed links join documents into components.

No pairs are listed, neither inside a group that is already joined nor between groups. First each class meets
the best candidate among the smallest members of its buckets. Then those buckets that still hold more than one
component go to tasks, two blocks of a bucket to each. A task finds by estimate which members may have a
partner in another component, and a second one compares just these on their full sets. It returns only links
that join components, so that the rows follow the number of members and not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.shared import components, saved
from chairside.llm.words import SMALL_SLICE, mixed, rolled, slices, words_of

SHINGLE = 5
BANDS, ROWS = 32, 4
#: Minima per document; the first ones make the band keys, and all of them the estimate.
MINIMA = 1024
#: Low bits kept of each minimum.
BITS = 2
#: How far below the limit an estimate may lie: five times its standard deviation.
SLACK = 0.082
#: Members that one task compares with a copy of the same hub, or with as many others of a bucket.
MEMBERS = 2000
#: Shingles of a bucket that go to one task, give or take a document.
SHINGLES = 4_000_000

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its word shingles; fewer words make one shingle, none an empty set."""
    words = words_of(texts, lower=True)
    hashes = words.hashes()
    runs = rolled(hashes, width)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - begin >= width:
            sets.append(np.unique(runs[begin : end - width + 1]))
        elif end > begin:
            sets.append(rolled(hashes[begin:end], end - begin) + np.uint64(end - begin))
        else:
            sets.append(hashes[:0])
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each non-empty set under each hash function, one row per set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), MINIMA), np.uint32)
    for k in range(MINIMA):
        out[:, k] = np.minimum.reduceat(values * FACTORS[k] + SHIFTS[k], begins)
    return out


def band_keys(lowest: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lowest), 1))
    for k in range(ROWS):
        keys = mixed(keys ^ lowest[:, k : BANDS * ROWS : ROWS].astype(np.uint64) << np.uint64(k)) + np.uint64(k)
    return keys.view(np.int64)


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The low bits as longs: first all lowest bits, then all second ones, and so on.

    Each minimum is scrambled together with the number of its function. Otherwise two shingles that share their low bits
    would share them under every function, and the sets of short texts would seem less alike than they are.
    """
    lowest = (lowest ^ (np.arange(MINIMA, dtype=np.uint32) * np.uint32(0x9E3779B1))) * np.uint32(0x85EBCA6B)
    lowest = (lowest ^ (lowest >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    lowest ^= lowest >> np.uint32(16)
    planes = [np.packbits((lowest >> np.uint32(k)).astype(np.uint8) & 1, axis=1) for k in range(BITS)]
    return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, size=SMALL_SLICE)):
        sets = shingle_sets(batch.column("text"))
        full = [x for x in sets if len(x)]
        lowest = minima(full) if full else np.empty((0, MINIMA), np.uint32)
        at = pa.array(np.where([len(x) > 0 for x in sets], np.cumsum([len(x) > 0 for x in sets]) - 1, -1))
        at = pa.compute.if_else(pa.compute.less(at, 0), None, at)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                _lists(band_keys(lowest)).take(at),
                _lists(packed_bits(lowest)).take(at),
            ],
            ["doc_id", "n_shingles", "set_key", "bands", "bits"],
        )


def likeness(left: str, right: str) -> Column:
    """The similarity that two packed signatures show, free of agreement by chance."""
    longs = MINIMA // 64
    differ = sum(
        F.bit_count(
            F.expr(" | ".join(f"({left}[{p * longs + k}] ^ {right}[{p * longs + k}])" for p in range(BITS)))
        )
        for k in range(longs)
    )
    chance = 0.5**BITS
    return (1 - differ / F.lit(float(MINIMA)) - chance) / (1 - chance)


def _confirm(percent: int):
    """Compare each member with the hub before it; the rows come sorted by hub, each hub's own text first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, np.empty(0, np.uint64)
        for batch in (part for whole in batches for part in slices(whole)):
            found = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("hub", "doc_id", "is_hub")), shingle_sets(batch.column("text")), strict=True)
            for of, doc_id, is_hub, own in rows:
                if is_hub:
                    hub, hub_set = of, own
                elif of == hub:
                    shared = np.count_nonzero(np.isin(own, hub_set, assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(hub_set) - shared):
                        found.append((doc_id, of))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    return compare


def confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those pairs (``a`` and its hub ``b``) whose full shingle sets are similar enough.

    A hub with many members is copied to several tasks, each with some of them.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    dealt = pairs.join(parts, "b").select("a", F.col("b").alias("hub"), F.expr("pmod(xxhash64(a), parts)").alias("part"))
    wanted = saved(
        dealt.select(F.col("a").alias("doc_id"), "hub", "part", F.lit(False).alias("is_hub")).unionByName(
            dealt.select(F.col("hub").alias("doc_id"), "hub", "part", F.lit(True).alias("is_hub")).distinct()
        ),
        "pairs",
    )
    return (
        docs.join(wanted, "doc_id")
        .select("hub", "part", "is_hub", "doc_id", "text")
        .repartition("hub", "part")
        .sortWithinPartitions("hub", "part", F.desc("is_hub"), "doc_id")
        .mapInArrow(_confirm(percent), "a long, b long")
    )


#: One block of a bucket beside another one, sorted by these columns.
UNIT = ["band", "i", "j"]


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows with the borders of their units; no unit is cut."""
    rest: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        keys = np.stack([table.column(c).to_numpy() for c in UNIT])
        return np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [table.num_rows]])

    for batch in batches:
        last = [batch.column(c)[-1].as_py() for c in UNIT] if batch.num_rows else None
        if not batch.num_rows or rest and [rest[0].column(c)[0].as_py() for c in UNIT] == last:
            rest += [batch] if batch.num_rows else []
            continue
        table = pa.Table.from_batches([*rest, batch])
        borders = cut(table)
        if len(borders) > 2:
            yield table.slice(0, borders[-2]), borders[:-1]
        rest = table.slice(borders[-2]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, cut(table)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _promising(percent: int):
    """Find the members of each unit that may have a partner in another component.

    A pair counts in its first common band only. Bits, bands and sizes decide, so no text is needed yet.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_units(batches):
            bits, bands = (_matrix(table.column(c)).view(np.uint64) for c in ("bits", "bands"))
            band = table.column("band").to_numpy().view(np.uint64)
            node, component, size = (table.column(c).to_numpy() for c in ("node", "component", "n_shingles"))
            left, right, main = (table.column(c).to_numpy() for c in ("is_left", "is_right", "is_main"))
            found = np.zeros(len(node), bool)
            for begin, end in zip(borders[:-1], borders[1:], strict=True):
                b = begin + np.flatnonzero(right[begin:end])
                before = int(np.argmax(bands[begin] == band[begin]))
                ones = begin + np.flatnonzero(left[begin:end])
                for a in (ones[k : k + 32, None] for k in range(0, len(ones), 32)):
                    likely = (component[a] != component[b]) & (main[b] | (node[a] < node[b]))
                    likely &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
                    x, y = np.nonzero(likely)
                    x, y = a[x, 0], b[y]
                    new = ~(bands[x, :before] == bands[y, :before]).any(axis=1)
                    x, y = x[new], y[new]
                    differ = (bits[x] ^ bits[y]).reshape(len(x), BITS, MINIMA // 64)
                    agree = 1 - np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1) / MINIMA
                    near = (agree - 0.5**BITS) / (1 - 0.5**BITS) >= percent / 100 - SLACK
                    found[x[near]] = found[y[near]] = True
            chosen = table.select([*UNIT, "node", "component", "is_left", "is_right", "is_main"]).filter(pa.array(found))
            yield from chosen.combine_chunks().to_batches()

    return search


def _joining(percent: int):
    """Compare the members of each unit on their full sets, and return links that join components."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_units(batches):
            links = []
            for begin, end in zip(borders[:-1], borders[1:], strict=True):
                unit = table.slice(begin, end - begin).combine_chunks()
                node, label = unit.column("node").to_numpy(), unit.column("component").to_numpy().copy()
                right, main = (unit.column(c).to_numpy() for c in ("is_right", "is_main"))
                sets = shingle_sets(unit.column("text").combine_chunks())
                size, begins = np.array([len(x) for x in sets]), np.cumsum([0, *map(len, sets)])
                known, at = np.unique(np.concatenate(sets), return_inverse=True)
                own = np.zeros(len(known), np.int64)
                for a in np.flatnonzero(unit.column("is_left").to_numpy()):
                    others = right & (label != label[a]) & (main | (node > node[a]))
                    if not others.any():
                        continue
                    own[at[begins[a] : begins[a + 1]]] = 1
                    shared = np.add.reduceat(own[at], begins[:-1])
                    own[at[begins[a] : begins[a + 1]]] = 0
                    for b in np.flatnonzero(others & (100 * shared >= percent * (size[a] + size - shared))):
                        if label[a] != label[b]:
                            links.append((node[a], node[b]))
                            label[label == label[b]] = label[a]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return compare


def missing_links(docs: DataFrame, buckets: DataFrame, facts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between components that share a bucket; enough of them to join all that belong together."""
    placed = buckets.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    largest = (
        placed.join(facts.select("node", "n_shingles"), "node").groupBy("band", "component")
        .agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
        .groupBy("band")
        .agg(
            F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("groups"),
            F.ceil(F.greatest(F.sum("size") / MEMBERS, F.sum("shingles") / SHINGLES)).alias("parts"),
        )
        .filter("groups > 1")
    )
    apart = saved(
        placed.join(largest, "band").selectExpr(
            "band", "node", "component", "component = main is_main", "parts", "pmod(xxhash64(node), parts) own"
        ),
        "apart",
    )
    units = apart.withColumn("x", F.explode(F.expr("sequence(0L, parts - 1)")))
    kept = ["band", "node", "component", "is_main"]
    units = (
        units.selectExpr(*kept, "x i", "own j", "x = own and not is_main is_left", "true is_right")
        .unionByName(units.filter("not is_main and x <> own").selectExpr(*kept, "own i", "x j", "true is_left", "false is_right"))
    )
    dealt = units.join(facts, "node").repartition(*UNIT).sortWithinPartitions(*UNIT)
    kinds = "band long, i long, j long, node long, component long, is_left boolean, is_right boolean, is_main boolean"
    promising = saved(dealt.mapInArrow(_promising(percent), kinds), "promising")
    return (
        docs.join(promising, F.col("doc_id") == F.col("node"))
        .select(*promising.columns, "text").repartition(*UNIT).sortWithinPartitions(*UNIT)
        .mapInArrow(_joining(percent), "a long, b long")
    )


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Join documents whose sets of five-word shingles overlap by at least ``percent`` of their union.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns for every row ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest doc_id that links lead to) and ``kept``
    (whether that is the document itself). A to Z are folded to lower case. A null or empty text has an
    empty set and no links; equal texts are always linked; a repeated doc_id counts as one document.
    An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    rows = saved(
        docs.mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>"
        ),
        "signatures",
    )
    classes = saved(
        rows.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits"))),
        "classes",
    )
    facts = classes.select("node", "n_shingles", "bits", "bands")
    members = classes.select(F.explode("bands").alias("band"), "node")
    crowded = members.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("size")).filter("size > 1")
    buckets = saved(members.join(crowded.select("band", "hub"), "band"), "buckets")

    def likely(left: str, right: str) -> Column:
        sizes = [f"{x}.n_shingles" for x in (left, right)]
        return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (
            likeness(f"{left}.bits", f"{right}.bits") >= percent / 100 - SLACK
        )

    stars = (
        buckets.filter("node <> hub").select("node", "hub").distinct()
        .join(facts.alias("l"), "node")
        .join(facts.withColumnRenamed("node", "hub").alias("r"), "hub")
        .filter(likely("l", "r"))
        .groupBy("node")
        .agg(F.max_by("hub", F.struct(likeness("l.bits", "r.bits"), -F.col("hub"))).alias("hub"))
    )
    links = saved(confirmed(docs, stars.select(F.col("node").alias("a"), F.col("hub").alias("b")), percent), "confirmed")
    groups = components(links)

    more = saved(missing_links(docs, buckets, facts, groups, percent), "confirmed")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    of_set = classes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return rows.join(of_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
