"""The trie of conversation prefixes: which conversations start alike, and how much text they share.

Conversations are sorted by their turns, so that those with a common start are neighbours. Each pair of
neighbours is an edge, as deep as their common start is long. Taken from the deepest edge up, union-find joins
the conversations, and every join makes a branching node; the nodes in between follow from the turns
themselves. Blocks of sorted conversations are joined on their own. What is left of a block's forest is the
path to its first and to its last conversation: only these nodes can go on in another block, and their sums
are added up there, less what both sides of a border counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.shared import saved

#: Bytes of a turn's digest; a conversation is sorted by the digests of its turns, one after the other.
STEP = 16
#: Distinct conversations that a task joins at a time; more make no difference but for memory.
BLOCK = 20_000

NODE = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, first binary, last binary, last_sizes array<int>"
)
NAMES = [x.split()[0] for x in NODE.split(", ")]


@dataclass
class Path:
    """A distinct conversation: the digests and lengths of its turns, and who has exactly these turns."""

    digests: bytes
    sizes: list[int]
    conv_id: int
    n_convs: int
    ends: str

    @property
    def depth(self) -> int:
        return len(self.digests) // STEP


@dataclass
class Tree:
    """Joined conversations, from ``first`` to ``last``, under a node at ``depth``."""

    first: int
    last: int
    depth: int
    conv_id: int
    n_convs: int
    n_leaves: int
    n_children: int = 0
    saved: int = 0
    ends: str | None = None
    below: list[int] = field(default_factory=list)


def common(a: bytes, b: bytes) -> int:
    """How many turns two conversations share at the start."""
    if a == b:
        return len(a) // STEP
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * STEP] == b[: middle * STEP] else (low, middle - 1)
    return low


def keys_along(digests: bytes) -> list[bytes]:
    """A name for each node on a path, the root's first."""
    running, keys = blake2b(digest_size=STEP), []
    for k in range(0, len(digests) + 1, STEP):
        keys.append(running.digest())
        running.update(digests[k : k + STEP])
    return keys


def joined(paths: list[Path]) -> list[dict]:
    """All nodes of sorted distinct conversations, as rows; nodes on the outer paths carry a key."""
    edges = [common(a.digests, b.digests) for a, b in zip(paths, paths[1:], strict=False)]
    trees = [
        Tree(k, k, p.depth, p.conv_id, p.n_convs, int(k == len(edges) or edges[k] < p.depth), ends=p.ends)
        for k, p in enumerate(paths)
    ]
    above = list(range(len(paths)))
    left, right = keys_along(paths[0].digests), keys_along(paths[-1].digests)
    nodes: list[dict] = []

    def root(k: int) -> int:
        while above[k] != k:
            above[k] = k = above[above[k]]
        return k

    def lift(tree: Tree, depth: int) -> None:
        """Finish the nodes on the way up to a depth."""
        sizes = paths[tree.first].sizes
        while tree.depth > depth:
            at = tree.depth
            tree.saved += (tree.n_convs - 1) * sizes[at - 1] if at else 0
            key = left[at] if tree.first == 0 else right[at] if tree.last == len(paths) - 1 else None
            for k in tree.below:
                nodes[k]["parent_key" if key else "parent_conv_id"] = key or tree.conv_id
            nodes.append(
                {"key": key, "depth": at, "conv_id": tree.conv_id, "n_convs": tree.n_convs, "n_children": tree.n_children,
                 "n_leaves": tree.n_leaves, "saved_tokens": tree.saved, "ends_sha256": tree.ends}
            )
            tree.below, tree.n_children, tree.ends, tree.depth = [len(nodes) - 1], 1, None, at - 1

    for k in np.argsort(-np.array(edges, np.int64), kind="stable").tolist():
        a, b = root(k), root(k + 1)
        one, other = trees[a], trees[b]
        lift(one, edges[k])
        lift(other, edges[k])
        if len(one.below) < len(other.below):
            one.below, other.below = other.below, one.below
        one.below += other.below
        one.last, one.conv_id, one.ends = other.last, min(one.conv_id, other.conv_id), one.ends or other.ends
        for name in ("n_convs", "n_leaves", "n_children", "saved"):
            setattr(one, name, getattr(one, name) + getattr(other, name))
        above[b] = a
    lift(trees[root(0)], -1)
    return nodes


def _rows(rows: list[dict]) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    kinds = [types[x.split()[1]] for x in NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(NAMES, kinds, strict=True)], NAMES)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    """Put the parts of each distinct conversation together; they come in the order of their ids."""
    path, running = None, sha256()
    for batch in batches:
        for digests, sizes, conv_id, n_convs, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "conv_id", "n_convs", "ids")), strict=True):
            if path and path.digests == digests:
                path.n_convs += n_convs
                running.update(b",")
            else:
                if path:
                    path.ends = running.hexdigest()
                    yield path
                path, running = Path(digests, sizes, conv_id, n_convs, ""), sha256()
            running.update(ids.encode())
    if path:
        path.ends = running.hexdigest()
        yield path


def _forests(size: int) -> Callable:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = _distinct(batches)
        while block := list(islice(paths, size)):
            border = {"first": block[0].digests, "last": block[-1].digests, "last_sizes": block[-1].sizes}
            yield _rows([border, *joined(block)])

    return join


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring blocks both counted, for each node that goes on from one to the other."""
    for batch in batches:
        for before, sizes, first in zip(*(batch.column(c).to_pylist() for c in ("before", "sizes", "first")), strict=True):
            shared = common(before, first)
            twice, rows = 0, []
            for depth, key in reversed(list(enumerate(keys_along(first[: shared * STEP])))):
                twice += sizes[depth - 1] if depth else 0
                rows.append(
                    {"key": key, "depth": depth, "n_convs": 0, "n_children": -int(depth < shared),
                     "n_leaves": -int(len(before) == shared * STEP), "saved_tokens": twice}
                )
            yield _rows(rows)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of ``role`` and ``text``.

    Turns are sorted by ``turn``, null first, and equal ones by role and text; a null role or text is empty.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    listed = F.sort_array(F.collect_list(F.struct("turn", *filled)))
    return turns.groupBy("conv_id").agg(F.transform(listed, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def prefix_trie(convs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every distinct start of a conversation, with who shares it and what storing it once would save.

    Reads ``conv_id``, unique and not null, and ``turns`` (see ``ordered_turns``); null or no turns make a
    conversation that only the root has. Returns a row per node: ``conv_id`` (the smallest that starts so),
    ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that all but one conversation repeat, below this node and in it) and
    ``ends_sha256`` (a digest of the ids, joined by commas, of conversations that end here). Other columns are
    ignored, and an empty table has no nodes.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    digest = "md5(concat(char_length(t.role), ' ', t.role, t.text))"
    paths = saved(
        convs.select("conv_id", turns.alias("turns")).selectExpr(
            "conv_id",
            f"unhex(array_join(transform(turns, t -> {digest}), '')) path",
            "transform(turns, t -> char_length(t.text)) sizes",
        ),
        "paths",
    )
    # many equal conversations are spread by their ids, so that each part of a group has a bounded list
    parts = (
        paths.repartitionByRange("path", "conv_id").withColumn("part", F.spark_partition_id())
        .groupBy("path", "part")
        .agg(
            F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        )
    )
    forests = saved(saved(parts, "parts").repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(_forests(block), NODE), "forests")
    following = Window.orderBy("first")  # one row per block
    seams = (
        forests.filter("first is not null")
        .select("first", F.lag("last").over(following).alias("before"), F.lag("last_sizes").over(following).alias("sizes"))
        .filter("before is not null")
        .mapInArrow(_seams, NODE)
    )
    outer = saved(
        forests.filter("key is not null").unionByName(seams).groupBy("key").agg(
            F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.max("ends_sha256").alias("ends_sha256"),
        ),
        "outer",
    )
    facts = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = forests.filter("key is null and first is null")
    hanging = inner.filter("parent_key is not null").drop("parent_conv_id", "key", "first", "last", "last_sizes").unionByName(
        outer.filter("parent_key is not null").drop("key")
    )
    above = outer.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (
        inner.filter("parent_key is null").select(facts)
        .unionByName(hanging.join(above, "parent_key").select(facts))
        .unionByName(outer.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(facts))
    )
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
