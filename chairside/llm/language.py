"""Language of a text by sparse logistic regression on TF-IDF weights of character n-grams.

Document frequencies come from all labelled documents. The regression is trained on a bounded number of
documents per language with the follow-the-regularised-leader rule, whose elastic-net penalty keeps most
weights at zero, and one part of them is set aside to choose the temperature that makes its probabilities
honest. Because the weights are linear in the counts, scoring a text is one look-up and sum per character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.shared import saved
from chairside.llm.words import MIX, slices

#: Lengths of the n-grams, and the number of hashed features as a power of two.
LENGTHS, FEATURE_BITS = (1, 2, 3), 16
FEATURES = 1 << FEATURE_BITS
#: Documents per language that the regression is trained on at most.
PER_LANGUAGE = 600
PASSES, RATE, LASSO, RIDGE = 3, 0.5, 0.02, 0.1
#: Brings relative frequencies to about one.
SCALE = 30.0
SLICE = 1 << 20


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Every code point that is a letter, and a space for all others."""
    return np.array([k if chr(k).isalpha() else 32 for k in range(0x110000)], np.uint32)


def features(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each length the feature that starts at each character, the number of characters and of letters by text.

    Runs of other characters than letters count as spaces; a text is read between some of them.
    """
    lead = " " * (max(LENGTHS) - 1)
    codes = [letters()[np.frombuffer(f"{lead}{x.lower()} ".encode("utf-32-le"), "<u4")] for x in texts]
    sizes = np.array([len(x) for x in codes], np.int64)
    joined = np.concatenate([*codes, np.full(2, 32, np.uint32)]).astype(np.uint64)
    found, rolling = [], np.zeros(int(sizes.sum()), np.uint64)
    for n in range(max(LENGTHS)):
        rolling = (rolling + joined[n : n + len(rolling)] + np.uint64(1)) * MIX
        if n + 1 in LENGTHS:
            found.append((rolling >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return found, sizes, np.array([np.count_nonzero(x != 32) for x in codes])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in (part for whole in batches for part in slices(whole, size=SLICE)):
        yield batch, [x or "" for x in batch.column("text").to_pylist()]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of this task each feature occurs; feature -1 counts the texts."""
    total, count = np.zeros(FEATURES, np.int64), 0
    for _, texts in _texts(batches):
        for begin in range(0, len(texts), 256):
            found, sizes, _ = features(texts[begin : begin + 256])
            present = np.zeros((len(sizes), FEATURES), bool)
            for own in found:
                present[np.repeat(np.arange(len(sizes)), sizes), own] = True
            total += np.count_nonzero(present, axis=0)
            count += len(sizes)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], count))], ["feature", "n"]
    )


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in _texts(batches):
        rows = []
        for text in texts:
            found, sizes, _ = features([text])
            own, counts = np.unique(np.concatenate(found), return_counts=True)
            rows.append((own, counts / sizes[0]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("lang"),
                pa.array([x[0] for x in rows], pa.list_(pa.int64())),
                pa.array([x[1] for x in rows], pa.list_(pa.float64())),
            ],
            ["doc_id", "lang", "features", "shares"],
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _fit(rows: list[tuple[np.ndarray, np.ndarray, int]], n_langs: int) -> np.ndarray:
    """Weights by feature and language after some passes over the rows (McMahan et al., 2013)."""
    lead, squares = np.zeros((FEATURES, n_langs)), np.zeros((FEATURES, n_langs))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        return np.where(np.abs(z) > LASSO, (np.sign(z) * LASSO - z) / ((1 + np.sqrt(squares[at])) / RATE + RIDGE), 0)

    for _ in range(PASSES):
        for at, x, label in rows:
            own = weights(at)
            error = _softmax(x @ own)
            error[label] -= 1
            slope = x[:, None] * error
            more = squares[at] + slope**2
            lead[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / RATE * own
            squares[at] = more
    return weights(slice(None))


def _temperature(rows: list[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray) -> float:
    """The divisor of the scores that makes the labels of unseen rows likeliest."""
    if not rows:
        return 1.0
    scores, label = np.array([x @ weights[at] for at, x, _ in rows]), np.array([x[2] for x in rows])
    tried = np.geomspace(0.05, 20, 100)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(label)), label] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _predictor(table: np.ndarray, langs: list[str]) -> Callable:
    names = pa.array(langs + ["und"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            found, sizes, n_letters = features(texts)
            begins = np.cumsum(sizes) - sizes
            scores = sum(np.add.reduceat(table[own], begins, axis=0, dtype=np.float64) for own in found)
            chance = _softmax(scores / sizes[:, None])
            best = np.where(n_letters > 0, chance.argmax(axis=1), len(langs))
            sure = np.where(n_letters > 0, chance.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(best)), pa.array(sure)], ["doc_id", "lang_pred", "score"]
            )

    return predict


def predict_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The likeliest language of every text: ``doc_id``, ``lang_pred`` and its probability, ``score``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang`` of the documents to learn from; rows without a
    language are left out. Predictions use the text alone. A text that is null or has no letter is ``und``
    with score 0, and so is every text when nothing is labelled. Columns beyond these are ignored.
    """
    docs, labelled = docs.select("doc_id", "text"), labelled.select("doc_id", "text", "lang").filter("lang is not null")
    by_lang = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = saved(
        labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(by_lang))
        .filter(F.col("place") <= PER_LANGUAGE).select("doc_id").distinct(),
        "chosen",
    )
    sample = labelled.join(chosen, "doc_id").mapInArrow(
        _vectors, "doc_id long, lang string, features array<long>, shares array<double>"
    ).toArrow().sort_by([("doc_id", "ascending")])
    if not len(sample):
        return docs.selectExpr("doc_id", "'und' lang_pred", "0D score")
    counts = labelled.select("text").mapInArrow(_document_counts, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    counted = dict(zip(*(x.to_numpy() for x in counts.toArrow().columns), strict=True))
    rarity = np.full(FEATURES, np.log(1.0 + counted[-1]))
    for feature, n in counted.items():
        if feature >= 0:
            rarity[feature] = np.log((1 + counted[-1]) / (1 + n)) + 0.01
    langs = sorted(set(sample.column("lang").to_pylist()))
    rows = []
    for k in np.random.default_rng(9).permutation(len(sample)):
        at = sample.column("features")[k].values.to_numpy()
        share = sample.column("shares")[k].values.to_numpy()
        rows.append((at, SCALE * share * rarity[at], langs.index(sample.column("lang")[k].as_py())))
    aside = len(rows) // 5
    weights = _fit(rows[aside:], len(langs))
    table = SCALE * rarity[:, None] * weights / _temperature(rows[:aside], weights)
    return docs.mapInArrow(_predictor(table.astype(np.float32), langs), "doc_id long, lang_pred string, score double")
