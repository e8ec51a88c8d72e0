"""The probability of a text under a small causal self-attention model, beside one that only counts words.

The attention model is written in numpy. It reads each word as its first and last subword and predicts the class of
the next word, which is that of its first subword; which member of the class follows is taken from word counts. So
there is one place to attend from for each word, whatever number of subwords it has, and long or new words aren't
paid for once per subword. Each round of training takes another part of the documents to learn from: every task goes
on from the same weights, and the mean of their changes makes the next ones. A text is read in overlapping windows,
many at a time, and each word is scored once, in the first window that gives it enough context. The plain score
counts words over the same documents: frequent words where texts are read, all others by a join with their counts.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.shared import saved
from chairside.llm.words import Words, slices, words_of

#: How byte-level subwords split a text before merging. A space always begins a part, so that words joined by single
#: spaces are split like each word alone.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s[^\S ]*(?!\S)|\s[^\S ]*"
#: Words in a window and how far the next one moves on when scoring; windows to learn from don't overlap.
WIDTH, STEP = 32, 24
CLASSES, SIZE = 64, 16
#: Windows in a step of training or scoring: few enough for their arrays to stay in a processor's cache.
TRAINED_AT_ONCE, SCORED_AT_ONCE = 64, 64
#: Size of the random vectors that stand for neighbours when ids are put into classes.
SIDES = 16
#: In how many rounds training reads all documents, and how fast it learns.
ROUNDS, RATE = 4, 0.006
#: Logits are kept within this distance of zero, so that no exponential overflows.
FAR = 60
#: Each place attends to itself and those before it.
BEFORE = np.tri(WIDTH, dtype=np.float32)
#: Pieces in which the tasks' results are added up.
BLOCKS = 64
#: Places for words whose subwords are remembered, as a power of two.
REMEMBERED = 20
#: Words that make up at least this part of all tokens are counted where texts are read, others by a join.
FREQUENT = 2.0**-20
#: Stands for the end of a text among the hashed words.
END_WORD = 0


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal values together, where in it each distinct value begins, and how often it occurs."""
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return order, first, np.diff(first, append=len(values))


class Subwords:
    """Words as one number each, made of their first and last subword id; the id after the last one ends a text."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.end = len(ranks)
        self.begins_word = np.zeros(self.end, bool)
        self.begins_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        #: Hash and number of the last word met at each place; the first bits of its hash tell the place.
        self.known = np.zeros((1 << REMEMBERED, 2), np.int64)

    def split(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, all found in one go."""
        ids = np.array(self.encoding.encode_ordinary((b" " + b" ".join(words)).decode()), np.int64)
        first = np.flatnonzero(self.begins_word[ids])
        return ids[first] << 32 | ids[np.append(first[1:], len(ids)) - 1]

    def numbers(self, words: Words, hashes: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """The numbers of words with these hashes: all ``words``, or those that stand ``at`` these places."""
        place, hashes = (hashes >> np.uint64(64 - REMEMBERED)).view(np.int64), hashes.view(np.int64)
        known, out = self.known.take(place, axis=0).T
        new = np.flatnonzero(known != hashes)
        if len(new):
            order, first, times = grouped(hashes[new])
            new, data = new[order], words.data.tobytes()
            which = new[first] if at is None else at[new[first]]
            spans = zip(words.starts[which].tolist(), words.ends[which].tolist(), strict=True)
            out[new] = np.repeat(self.split([data[a:b] for a, b in spans]), times)
            self.known[place[new]] = np.stack([hashes[new], out[new]], axis=1)
        return out

    def of(self, words: Words, hashes: np.ndarray) -> list[np.ndarray]:
        """The words of each text, an end before and after them."""
        found = self.numbers(words, hashes)
        out = np.full(len(found) + 2 * len(words), self.end << 32 | self.end, np.int64)
        out[np.arange(1, len(found) + 1) + 2 * words.document_of_word()] = found
        return np.split(out, words.first[1:-1] + 2 * np.arange(1, len(words)))


@lru_cache(maxsize=1)
def subwords(ranks_file: str) -> Subwords:
    return Subwords(ranks_file)


def windows(texts: list[np.ndarray], step: int = STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows over each text: words read, words to predict, which of these count here, and the text."""
    sizes = np.array([len(x) - 1 for x in texts])
    counts = 1 + np.maximum(0, -(-(sizes - WIDTH) // step))
    text = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    within = number[:, None] * step + np.arange(WIDTH)
    counted = (within < sizes[text][:, None]) & ((number[:, None] == 0) | (np.arange(WIDTH) >= WIDTH - step))
    joined, begins = np.concatenate(texts), np.cumsum(sizes + 1) - sizes - 1
    at = begins[text][:, None] + np.minimum(within, sizes[text][:, None] - 1)
    return joined[at], joined[at + 1], counted, text


def _row_sums(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ``at`` and the sum of the rows that stand at each."""
    order, first, _ = grouped(at)
    # Two neighbouring numbers add up like the parts of a complex one, in half the steps.
    pairs = rows.take(order, axis=0).view(np.result_type(rows, np.complex64))
    return at[order[first]], np.add.reduceat(pairs, first).view(rows.dtype)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sum over all places of each number on the left times each on the right."""
    return (left.transpose(0, 2, 1) @ right).sum(axis=0)


def _places(classes: np.ndarray) -> np.ndarray:
    """Where each place's class stands among the logits of all places."""
    return np.arange(0, classes.size * CLASSES, CLASSES).reshape(classes.shape) + classes


@dataclass
class Attention:
    """One head of causal attention with a direct path beside it; ``weights`` by name.

    ``ids`` holds a vector for each id as a word's first subword, then one for each as its last.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, n_ids: int, often: np.ndarray) -> Attention:
        """A model that at first only knows how often each class occurs."""
        r = np.random.default_rng(5)
        shapes = {"ids": (2 * n_ids, SIZE), "places": (WIDTH, SIZE), "query": (SIZE, SIZE), "key": (SIZE, SIZE), "value": (SIZE, SIZE)}
        shapes |= {"direct": (SIZE, SIZE), "out": (SIZE, CLASSES)}
        scale = {"ids": 0.3, "out": 0.1 * SIZE**-0.5}
        weights = {k: (r.normal(size=s) * scale.get(k, s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()}
        return cls(weights | {"bias": np.log(often / often.mean())[None].astype(np.float32)})

    def rows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors of each word's first and last subword stand."""
        return words >> 32, (words & 0xFFFFFFFF) + len(self.weights["ids"]) // 2

    def forward(self, words: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of the next word's class at each place, and what the backward pass needs."""
        w = self.weights
        first, last = self.rows(words)
        x = w["ids"].take(first, axis=0)
        x += w["ids"].take(last, axis=0)
        x += w["places"]
        q, k, v, h = ((x.reshape(-1, SIZE) @ w[name]).reshape(x.shape) for name in ("query", "key", "value", "direct"))
        q *= np.float32(SIZE**-0.5)
        a = q @ k.transpose(0, 2, 1)
        np.exp(np.clip(a, -FAR, FAR, out=a), out=a)
        a *= BEFORE
        a /= a @ np.ones((WIDTH, 1), a.dtype)
        seen = a @ v
        h += seen
        np.maximum(0, h, out=h)
        y = (h.reshape(-1, SIZE) @ w["out"]).reshape(*words.shape, -1)
        y += w["bias"]
        return np.clip(y, -FAR, FAR, out=y), (x, q, k, v, a, seen, h)

    def log_chances(self, words: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The log probability of the class that follows at each place."""
        y = self.forward(words)[0]
        found = y.ravel()[_places(classes)]
        return found - np.log(np.exp(y, out=y) @ np.ones(CLASSES, y.dtype))

    def slopes(self, words: np.ndarray, classes: np.ndarray, counted: np.ndarray) -> dict[str, tuple]:
        """By name, the rows of the weights that the mean loss depends on, and its slope there."""
        w, (dy, (x, q, k, v, a, seen, h)) = self.weights, self.forward(words)
        part = (counted / counted.sum()).astype(np.float32)
        np.exp(dy, out=dy)
        dy *= (part / (dy @ np.ones(CLASSES, dy.dtype)))[..., None]
        dy.ravel()[_places(classes)] -= part
        dh = (dy.reshape(-1, CLASSES) @ w["out"].T).reshape(h.shape)
        dh *= h > 0
        ds = dh @ v.transpose(0, 2, 1)
        ds -= np.einsum("btd,btd->bt", dh, seen)[..., None]
        ds *= a
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
        dq *= np.float32(SIZE**-0.5)
        own, dx = {}, np.zeros((x.size // SIZE, SIZE), x.dtype)
        for name, slope in (("query", dq), ("key", dk), ("value", dv), ("direct", dh)):
            own[name] = _products(x, slope)
            dx += slope.reshape(-1, SIZE) @ w[name].T
        own |= {"out": _products(h, dy), "places": dx.reshape(x.shape).sum(axis=0), "bias": dy.sum(axis=(0, 1))[None]}
        ids = _row_sums(np.concatenate([r.ravel() for r in self.rows(words)]), np.concatenate([dx, dx]))
        return {name: (slice(None), slope) for name, slope in own.items()} | {"ids": ids}


def summed(texts: DataFrame, ranks_file: str, work: Callable[[Iterator[list[np.ndarray]]], np.ndarray]) -> np.ndarray:
    """Add up, place by place, the long arrays that ``work`` makes from the ids of each partition's texts."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = subwords(ranks_file)
        parts = (words_of(part.column("text"), lower=True) for whole in batches for part in slices(whole, size=1 << 19) if len(part))
        for k, x in enumerate(np.array_split(work(own.of(words, words.hashes()) for words in parts), BLOCKS)):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([x.astype("<f4").tobytes()])], ["block", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), "<f4").astype(float) for x in rows.column("sums"))
        return pa.table({"block": rows.column("block")[:1], "sums": [total.astype("<f4").tobytes()]})

    form = "block int, sums binary"
    found = texts.select("text").mapInArrow(blocks, form).groupBy("block").applyInArrow(add, form).toArrow().sort_by("block")
    return np.frombuffer(b"".join(found.column("sums").to_pylist()), "<f4")


def _neighbours(n_ids: int) -> Callable:
    """For each first subword the sum of random vectors that stand for those of the words before and after it."""

    def work(parts: Iterator[list[np.ndarray]]) -> np.ndarray:
        sides = np.random.default_rng(4).normal(size=(2, n_ids, SIDES)).astype(np.float32)
        near = np.zeros((2, n_ids, SIDES), np.float32)
        for texts in parts:
            joined = np.concatenate(texts) >> 32
            pairs, n = np.unique(joined[:-1] * n_ids + joined[1:], return_counts=True)
            before, after = np.divmod(pairs, n_ids)
            for side, at, other in ((0, after, before), (1, before, after)):
                which, total = _row_sums(at, sides[side][other] * n[:, None].astype(np.float32))
                near[side][which] += total
        return near.ravel()

    return work


def group_ids(near: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Put ids with like neighbours into one class; ids that were never seen join the class nearest to no neighbours."""
    near = near / (size[:, None] + 3)
    centres = near[np.argsort(-size, kind="stable")[:CLASSES]]
    for _ in range(10):
        own = ((centres**2).sum(axis=1) - 2 * near @ centres.T).argmin(axis=1)
        total = np.zeros((len(centres), near.shape[1]))
        np.add.at(total, own, near * size[:, None])
        weight = np.bincount(own, size, len(centres))[:, None]
        centres = np.where(weight > 0, total / np.maximum(1, weight), centres).astype(np.float32)
    # An id without a count must not have a class of its own, which would never be a target.
    used = np.flatnonzero(np.bincount(own, size, len(centres)))
    if len(used):
        own = used[((centres[used] ** 2).sum(axis=1) - 2 * near @ centres[used].T).argmin(axis=1)]
    return own


def _changes(model: Attention, classes: np.ndarray, rate: float) -> Callable:
    """Fit the weights to one partition with Adam: their changes times the steps behind them, and these steps."""

    def work(parts: Iterator[list[np.ndarray]]) -> np.ndarray:
        own = Attention({k: x.copy() for k, x in model.weights.items()})
        first, second = ({k: np.zeros_like(x) for k, x in own.weights.items()} for _ in range(2))
        step, met, r = 0, np.zeros(len(own.weights["ids"]), np.float32), np.random.default_rng(3)
        for texts in parts:
            words, after, counted, _ = windows(texts, step=WIDTH)
            order = r.permutation(len(words))
            for at in (order[k : k + TRAINED_AT_ONCE] for k in range(0, len(order), TRAINED_AT_ONCE)):
                step += 1
                now = rate * (1 - 0.98**step) ** 0.5 / (1 - 0.9**step)
                for name, (rows, slope) in own.slopes(words[at], classes[after[at] >> 32], counted[at]).items():
                    mean, square = (x[name].take(rows, axis=0) if name == "ids" else x[name] for x in (first, second))
                    mean = mean * np.float32(0.9) + np.float32(0.1) * slope
                    square = square * np.float32(0.98) + np.float32(0.02) * slope**2
                    first[name][rows], second[name][rows] = mean, square
                    own.weights[name][rows] -= np.float32(now) * mean / (np.sqrt(square) + np.float32(1e-8))
                    if name == "ids":
                        met[rows] += 1
        changes = [(x - model.weights[k]) * (met[:, None] if k == "ids" else step) for k, x in own.weights.items()]
        return np.concatenate([*(x.ravel() for x in changes), met, [step]])

    return work


def train(learned: DataFrame, ranks_file: str, classes: np.ndarray, often: np.ndarray) -> Attention:
    """Fit the attention weights to all texts, in rounds that average what the tasks learn."""
    model = Attention.new(len(classes), often)
    n_rows = len(model.weights["ids"])
    for k in range(ROUNDS):
        part = learned.filter(F.expr(f"pmod(xxhash64(doc_id), {ROUNDS}) = {k}"))
        found = summed(part, ranks_file, _changes(model, classes, RATE * (1 - k / ROUNDS)))
        if not len(found):
            continue
        met, steps, at = found[-n_rows - 1 : -1, None], found[-1], 0
        for name, weight in model.weights.items():
            change = found[at : at + weight.size].reshape(weight.shape)
            model.weights[name] = weight + change / np.maximum(1, met if name == "ids" else steps)
            at += weight.size
    return model


def _counts(ranks_file: str) -> Callable:
    """How often each word (by hash) and the end occur in some texts, with the word's first subword."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, texts = subwords(ranks_file), 0
        names = ["word", "first", "n"]
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column("text"), lower=True)
            hashes = words.hashes()
            order, first, n = grouped(hashes)
            at = order[first]
            hashes = hashes[at]
            begins = own.numbers(words, hashes, at) >> 32
            texts += len(batch)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(begins), pa.array(n)], names)
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (END_WORD, own.end, texts)], names)

    return count


class Frequent:
    """The counts of frequent words by hash. Of words that share a place only one is held; others count as rare."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.held = np.zeros((1 << REMEMBERED, 2), np.int64)
        self.held[self.places(words)] = np.stack([words, counts], axis=1)

    @staticmethod
    def places(words: np.ndarray) -> np.ndarray:
        return (words.view(np.uint64) >> np.uint64(64 - REMEMBERED)).view(np.int64)

    def counts(self, words: np.ndarray) -> np.ndarray:
        """How often each word occurs, or zero for a rare one."""
        held, counts = self.held.take(self.places(words), axis=0).T
        return np.where(held == words, counts, 0)


def tokens(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and of each text's end, and the text that it is in."""
    ends = np.full(len(words), END_WORD)
    return np.concatenate([hashes.view(np.int64), ends]), np.concatenate([words.document_of_word(), np.arange(len(words))])


def _rare_words(frequent: tuple[np.ndarray, np.ndarray]) -> Callable:
    """How often each word that isn't frequent occurs in each text."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Frequent(*frequent)
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column("text"), lower=True)
            hashes, document = tokens(words, words.hashes())
            left = np.flatnonzero(known.counts(hashes) == 0)
            hashes, document = hashes[left], document[left]
            order = np.lexsort((hashes, document))
            document, hashes = document[order], hashes[order]
            first = np.flatnonzero(np.append(True, (np.diff(hashes) != 0) | (np.diff(document) != 0))[: len(hashes)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(document[first])),
                    pa.array(hashes[first]),
                    pa.array(np.diff(first, append=len(hashes)).astype(np.int32)),
                ],
                ["doc_id", "word", "times"],
            )

    return rare


def _scorer(ranks_file: str, model: Attention, classes: np.ndarray, within: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> Callable:
    """Each text's tokens, those of them that are frequent, the logarithms of their counts, and the chances of all classes."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = subwords(ranks_file), Frequent(*frequent)
        for batch in (part for whole in batches for part in slices(whole, size=1 << 19)):
            read = words_of(batch.column("text"), lower=True)
            hashes = read.hashes()
            every, document = tokens(read, hashes)
            counts = known.counts(every)
            sums = [np.bincount(document, x, len(batch)) for x in (None, counts > 0, np.log10(counts + 1))]
            words, after, counted, text = windows(own.of(read, hashes))
            after = classes[after >> 32]
            total = np.zeros(len(batch))
            for at in (slice(k, k + SCORED_AT_ONCE) for k in range(0, len(words), SCORED_AT_ONCE)):
                chance = model.log_chances(words[at], after[at]) - within[after[at]]
                total += np.bincount(text[at], np.where(counted[at], chance, 0).sum(axis=1, dtype=np.float64), len(batch))
            columns = [*(pa.array(x.astype(np.int64)) for x in sums[:2]), pa.array(sums[2]), pa.array(total / np.log(10))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "n_known", "found", "classes"])

    return score


def attention_scores(docs: DataFrame, learned: DataFrame, ranks_file: str) -> DataFrame:
    """Score every whole text of ``docs`` by models that learn from the texts of ``learned``.

    A to Z are folded to lower case; a text is its words and one end. Returns ``doc_id``, ``n_tokens`` (words and
    end), ``n_known`` (those that occur in ``learned``), ``train_tokens``, ``base_score`` (log10 probability by
    word counts plus one) and ``score`` (log10 probability by attention: that of each word's class, times its count
    plus one among the words of this class). Null and empty texts are an end alone, rows that repeat a doc_id add
    up to one document, and other columns are ignored. ``ranks_file`` has byte-level subwords in the form of tiktoken
    and must lie at the same path on every worker.
    """
    docs, learned = docs.select("doc_id", "text"), learned.select("doc_id", "text")
    counts = saved(
        learned.select("text").mapInArrow(_counts(ranks_file), "word long, first long, n long")
        .groupBy("word").agg(F.min("first").alias("first"), F.sum("n").alias("c")).filter("c > 0"),
        "counts",
    )
    # One row for each first subword: as many as the vocabulary has, at most.
    begins = counts.groupBy("first").agg(F.sum("c").alias("c"), F.count("*").alias("distinct")).toArrow()
    n_ids = subwords(ranks_file).end + 1
    size, distinct = np.zeros(n_ids), np.zeros(n_ids)
    size[begins.column("first").to_numpy()] = begins.column("c").to_numpy()
    distinct[begins.column("first").to_numpy()] = begins.column("distinct").to_numpy()
    total = int(size.sum())

    near = summed(learned, ranks_file, _neighbours(n_ids))
    near = near.reshape(2, n_ids, SIDES) if len(near) else np.zeros((2, n_ids, SIDES), np.float32)
    classes = group_ids(np.concatenate(near, axis=1), size)
    by_class = np.bincount(classes, size, CLASSES)
    model = train(learned, ranks_file, classes, by_class + 0.1)
    within = np.log(by_class + np.bincount(classes, distinct, CLASSES) + 1).astype(np.float32)

    often = counts.filter(F.col("c") >= total * FREQUENT).select("word", "c").toArrow()
    frequent = often.column("word").to_numpy(), often.column("c").to_numpy()
    read = docs.mapInArrow(
        _scorer(ranks_file, model, classes, within, frequent),
        "doc_id long, n_tokens long, n_known long, found double, classes double",
    )
    # Rare words that were never learned add nothing to what is found.
    rare = docs.mapInArrow(_rare_words(frequent), "doc_id long, word long, times int").join(counts.select("word", "c"), "word")
    by_words = rare.groupBy("doc_id").agg(
        F.lit(0).cast("long").alias("n_tokens"),
        F.sum("times").alias("n_known"),
        F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("found"),
        F.lit(0.0).alias("classes"),
    )
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "found", "classes")]
    return read.unionByName(by_words).filter("doc_id is not null").groupBy("doc_id").agg(*sums).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("found") - F.col("n_tokens") * float(np.log10(total + distinct.sum() + 1))).alias("base_score"),
        (F.col("found") + F.col("classes")).alias("score"),
    )
