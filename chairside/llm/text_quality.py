"""Text quality as the perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of bytes. Its counts are aggregated per n-gram by
Spark, one table for each order, and every batch of documents joins its distinct n-grams with these tables.
Documents whose perplexity lies far above the usual range of their language are rejected. That range comes
from quantiles over all documents of the language, and how far is too far from labelled documents that the
model has not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.shared import saved
from chairside.llm.words import SMALL_SLICE, slices

ORDER = 5
#: Interquartile ranges above the upper quartile at which a text may stop being usual for its language. Each
#: language takes the one that judges the fewest labelled documents wrongly, of equals the nearest to ``FENCE``.
FENCES = [k / 4 for k in range(41)]
FENCE = 3.0
#: A text of so many bytes moves half the way from the language's median to its own mean.
EVIDENCE = 100


def _mask(n: int) -> int:
    return (1 << 8 * n) - 1


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, line breaks standing before the text, and where each text's begin."""
    lead, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n" * (ORDER - 1), ""))
    texts = pc.binary_join_element_wise(lead, pc.fill_null(texts, "").cast(pa.large_string()), nothing)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.concatenate([np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) - 7,), "<i8", buffer=data, strides=(1,))
    lengths = np.diff(offsets) - (ORDER - 1)
    begins = np.cumsum(np.concatenate([[0], lengths]))
    at = np.arange(begins[-1]) + np.repeat(np.arange(len(lengths)) * (ORDER - 1), lengths)
    return eights[at] & _mask(ORDER), begins


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, size=SMALL_SLICE)):
        grams, counts = np.unique(ngrams(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])


@dataclass
class Order:
    """Sorted n-grams of one order with their discounted counts, and their contexts with total and spare weight."""

    grams: np.ndarray
    weights: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    spare: np.ndarray


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What an n-gram seen 0, 1, 2, or 3 times and more gives up (Chen and Goodman, 1999)."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.9, 2.9])])


def train(trusted: DataFrame) -> list[Order]:
    """Count n-grams of the texts; lower orders count in how many ways an n-gram is continued to the left."""
    counts = saved(trusted.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "ngrams")
    orders = []
    for n in range(ORDER, 0, -1):
        rows = counts.toArrow().sort_by("gram")
        grams, found = rows.column("gram").to_numpy(), rows.column("n").to_numpy()
        lost = _discounts(found)[np.minimum(found, 3)]
        contexts, at = np.unique(grams & _mask(n - 1), return_inverse=True)
        totals = np.bincount(at, found, len(contexts))
        orders.append(Order(grams, found - lost, contexts, totals, np.bincount(at, lost, len(contexts)) / totals))
        counts = counts.groupBy(F.shiftright("gram", 8).alias("gram")).agg(F.count("*").alias("n"))
    return orders[::-1]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_probabilities(model: list[Order], grams: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each n-gram's last byte after the others."""
    p = np.full(len(grams), 1 / 256)
    for n, order in enumerate(model, 1):
        own = grams >> 8 * (ORDER - n)
        at, seen = _find(order.grams, own)
        context, known = _find(order.contexts, own & _mask(n - 1))
        weight = np.where(seen, order.weights[at], 0) / order.totals[context]
        p = np.where(known, weight + order.spare[context] * p, p)
    return np.log(p)


def _scorer(model: list[Order]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, size=SMALL_SLICE)):
            grams, begins = ngrams(batch.column("text"))
            distinct, at = np.unique(grams, return_inverse=True)
            total = np.concatenate([[0], np.cumsum(log_probabilities(model, distinct)[at])])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("lang"),
                    pa.array(np.diff(begins)),
                    pa.array(total[begins[:-1]] - total[begins[1:]]),
                ],
                ["doc_id", "lang", "n_bytes", "surprise"],
            )

    return score


def text_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by its perplexity: ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``accepted``.

    Reads ``doc_id``, ``text`` and ``lang`` of the documents; ``labels`` tells with ``quality`` 1 which
    documents are trusted and with 0 which are poor. Half of the trusted ones train the model, and
    all other labelled ones set the thresholds. A null language is a language of its own. Null and
    empty texts have no perplexity and are accepted, as are all texts when none is trusted.
    """
    docs = docs.select("doc_id", "text", "lang")
    labels = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    good = docs.filter("length(text) > 0").select("doc_id").distinct().join(labels.filter("quality = 1"), "doc_id").select("doc_id")
    good = saved(good, "good")
    middle = good.agg(F.percentile_approx(F.xxhash64("doc_id"), 0.5, 10000)).first()[0]
    chosen = good.filter(F.xxhash64("doc_id") <= F.lit(middle))
    # Only ids travel to the documents: a shuffle would move every text.
    trusted = docs.join(F.broadcast(chosen), "doc_id").filter("length(text) > 0")
    if trusted.isEmpty():
        return docs.selectExpr(
            "doc_id", "lang", "cast(null as double) perplexity", "cast(null as double) threshold", "true accepted"
        )
    model = train(trusted)
    scores = saved(
        docs.mapInArrow(_scorer(model), "doc_id long, lang string, n_bytes long, surprise double"), "perplexity"
    ).withColumn("mean", F.when(F.col("n_bytes") > 0, F.col("surprise") / F.col("n_bytes")))
    usual = scores.groupBy(F.col("lang").alias("of")).agg(
        F.percentile_approx("mean", [0.25, 0.5, 0.75], 10000).alias("q")
    )
    weighed = (F.col("surprise") + EVIDENCE * F.expr("q[1]")) / (F.col("n_bytes") + EVIDENCE)
    judged = scores.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn("weighed", weighed)

    def limit(fence: float | Column) -> Column:
        return F.expr("q[2]") + fence * F.expr("q[2] - q[0]")

    errors = [
        F.struct(
            F.count_if((F.col("weighed") <= limit(x)) != (F.col("quality") == 1)).alias("wrong"),
            F.lit(abs(x - FENCE)).alias("off"),
            F.lit(x).alias("fence"),
        )
        for x in FENCES
    ]
    unseen = judged.filter("n_bytes > 0").join(labels.join(chosen, "doc_id", "left_anti"), "doc_id")
    fences = saved(unseen.groupBy(F.col("lang").alias("within")).agg(F.array_min(F.array(*errors))["fence"].alias("fence")), "fences")
    threshold = limit(F.coalesce("fence", F.lit(FENCE)))
    return judged.join(F.broadcast(fences), F.col("lang").eqNullSafe(F.col("within")), "left").select(
        "doc_id",
        "lang",
        F.exp("mean").alias("perplexity"),
        F.exp(threshold).alias("threshold"),
        F.coalesce(F.col("weighed") <= threshold, F.lit(True)).alias("accepted"),
    )
