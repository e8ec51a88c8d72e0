"""Quality rules as a learned decision list.

Every text becomes a row of plain statistics. Rules over these are learned from labelled documents by
sequential covering: a rule grows one threshold at a time on some of the rows, is pruned on the others, and
the rows that it covers are set aside before the next rule is learned. The list becomes one conditional
expression, which Spark evaluates for all documents and which people can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.shared import saved
from chairside.llm.words import LOWER, MIX, SMALL_SLICE, Words, mixed, rolled, slices, words_of

WINDOW = 5
SYMBOLS = "#*$%&|<>"
MARKS = "!?.,;:"
#: What a text must have at least, and may have at most, before any learned rule is asked.
BASICS = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
#: Labelled documents that the rules are learned from at most, give or take a few; of more, a random share.
LABELLED = 40_000
#: The share of poor texts among those that a rule rejects, on rows that the rule didn't grow on.
PRECISION = 0.95
#: Thresholds tried per statistic, and thresholds that one rule may join.
CUTS, CONDITIONS = 64, 4

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoed_words", "n_capitals", "n_marks", "n_digits"]
#: Shares that rules are made of. None of them drifts with the length of a text, as the share of distinct words would.
SHARES = {
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "echoed_word_share": "n_echoed_words / n_words",
    "capital_share": "n_capitals / word_chars",
    "mark_share": "n_marks / word_chars",
    "digit_share": "n_digits / word_chars",
    "line_words": "n_words / n_lines",
}


def _marked(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


def _sums(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring borders."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[borders])


def _repeats(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether its document has it more than once, and whether it had it before."""
    _, first, at, counts = np.unique(
        mixed(keys + documents.astype(np.uint64) * MIX), return_index=True, return_inverse=True, return_counts=True
    )
    return counts[at] > 1, first[at] != np.arange(len(keys))


def _lines(words: Words) -> tuple[Words, np.ndarray]:
    """The lines that have a word, and the document of each."""
    ends = np.union1d(np.flatnonzero(words.data == 10), words.offsets[1:])
    starts = np.concatenate([[0], ends[:-1] + (words.data[np.minimum(ends[:-1], len(words.data) - 1)] == 10)]) if len(ends) else ends
    # a line break at the very start of a text ends an empty line, and one text never runs into the next
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    first = np.searchsorted(starts, words.offsets)
    lines = Words(words.data, starts, ends, first, words.offsets)
    return lines, lines.document_of_word()


def counted(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text, by the names in ``COUNTS``."""
    words = words_of(texts)
    hashes, of = words.hashes(), words.document_of_word()
    n_words = np.diff(words.first)
    letters = np.flatnonzero((words.data & 0xC0) != 0x80)
    separators = np.isin(words.data, [32, *range(9, 14)])
    in_words = np.bincount(np.searchsorted(words.offsets, letters[~separators[letters]], side="right") - 1, minlength=len(words))

    runs = rolled(hashes, WINDOW)
    whole = of[: len(runs)] == of[WINDOW - 1 :] if len(runs) else np.empty(0, bool)
    twice = np.zeros(len(runs), bool)
    twice[whole] = _repeats(runs[whole], of[: len(runs)][whole])[0]
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[: len(runs)] += twice
    edges[WINDOW : WINDOW + len(runs)] -= twice
    echoed = np.zeros(len(hashes), bool)
    echoed[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    lines, line_of = _lines(words)
    seen = _repeats(lines.hashes(), line_of)[1]
    return dict(
        zip(
            COUNTS,
            [
                n_words,
                in_words[: len(words)],
                _sums(_marked(SYMBOLS)[words.data], words.offsets),
                np.diff(lines.first),
                _sums(seen, lines.first),
                _sums(np.cumsum(edges)[:-1] > 0, words.first),
                _sums(echoed, words.first),
                _sums(LOWER[words.data] != words.data, words.offsets),
                _sums(_marked(MARKS)[words.data], words.offsets),
                _sums((words.data >= 48) & (words.data < 58), words.offsets),
            ],
            strict=True,
        )
    )


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, size=SMALL_SLICE)):
        found = counted(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in found.values())], ["doc_id", *found])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts and the shares of every text; a share without a base is 0."""
    counts = docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{x} long" for x in COUNTS))
    return counts.withColumns({name: F.coalesce(F.expr("try_divide({}, {})".format(*share.split(" / "))), F.lit(0.0)) for name, share in SHARES.items()})


@dataclass(frozen=True)
class Condition:
    """One threshold: the statistic lies above it, or else at or below it."""

    name: str
    above: bool
    limit: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.name].to_numpy()
        return values > self.limit if self.above else values <= self.limit

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.limit!r}D"


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *(c.holds(rows) for c in rule)])


def _best_condition(rows: pd.DataFrame, poor: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold that gains most: poor rows kept, times the bits by which they become surer."""
    best, chosen, before = 0.0, None, np.log2(poor.mean())
    for name in SHARES:
        values = rows[name].to_numpy()
        cuts = np.unique(np.quantile(values, np.linspace(0, 1, CUTS + 1), method="lower"))[:-1]
        if not len(cuts):
            continue
        at = np.searchsorted(cuts, values)
        below = np.cumsum(np.bincount(at, minlength=len(cuts) + 1))[:-1]
        poor_below = np.cumsum(np.bincount(at, poor, len(cuts) + 1))[:-1]
        for above, p, n in ((False, poor_below, below), (True, poor.sum() - poor_below, len(rows) - below)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(n, 1)) - before), 0)
            if gain.max() > best:
                k = int(gain.argmax())
                higher = values[values > cuts[k]].min()
                best, chosen = float(gain[k]), Condition(name, above, float((cuts[k] + higher) / 2))
    return best, chosen


def _grown(rows: pd.DataFrame, poor: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < CONDITIONS and poor.any() and not poor.all():
        gain, condition = _best_condition(rows, poor)
        if condition is None or gain < 1e-9:
            break
        rule = (*rule, condition)
        inside = condition.holds(rows)
        rows, poor = rows[inside], poor[inside]
    return rule


def _pruned(rule: Rule, rows: pd.DataFrame, poor: np.ndarray) -> tuple[Rule, float]:
    """The start of the rule that tells poor rows best on rows that it didn't grow on, and how sure it is there."""
    best: tuple[float, int, float] = (-1.0, 0, 0.0)
    for n in range(len(rule), 0, -1):
        inside = covers(rule[:n], rows)
        p, q = int(poor[inside].sum()), int((~poor)[inside].sum())
        if p + q:
            best = max(best, ((p - q) / (p + q), -n, p / (p + q)))
    return rule[: -best[1]], best[2]


def learned_rules(rows: pd.DataFrame, poor: np.ndarray) -> list[Rule]:
    """Rules for poor texts in the order in which they were learned; every third row prunes."""
    rules: list[Rule] = []
    while poor.any() and not poor.all():
        held = np.arange(len(rows)) % 3 == 2
        rule = _grown(rows[~held], poor[~held])
        rule, sure = _pruned(rule, rows[held], poor[held])
        if not rule or sure < PRECISION:
            break
        rules.append(rule)
        rest = ~covers(rule, rows)
        rows, poor = rows[rest], poor[rest]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a text, from 1, and null for texts that none rejects."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(F.expr(" and ".join(map(str, rule))), F.lit(number)).otherwise(found)
    return found


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Tell for every document which rule rejects it, if any, from statistics of its whole text.

    Reads ``doc_id`` and ``text`` of the documents, and ``quality`` of ``labels``: 1 for good texts, 0 for poor
    ones, anything else ignored; a doc_id labelled twice counts as poor if one of the labels says so. Returns each
    row's ``doc_id``, the counts and shares of ``text_statistics``, ``base_failed`` (the text is too short or
    repeats itself, see ``BASICS``), ``rule`` (the number of the learned rule that rejects it) and ``kept``. A
    null text is an empty one. Without labels of both kinds only the basics decide; repeated rows are judged
    alike, other columns are ignored, and an empty table gives an empty result.
    """
    rows = saved(text_statistics(docs).withColumn("base_failed", F.expr(BASICS)), "statistics")
    known = saved(labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")), "labels")
    share = LABELLED / max(LABELLED, known.count())
    chosen = (
        known.filter(F.abs(F.xxhash64("doc_id") / 2.0**63) <= share).join(rows.filter("not base_failed"), "doc_id")
        .select("doc_id", "quality", *SHARES).toPandas().drop_duplicates("doc_id").sort_values("doc_id")
        .sample(frac=1, random_state=1, ignore_index=True)
    )
    rules = learned_rules(chosen[list(SHARES)], (chosen["quality"] == 0).to_numpy())
    return rows.withColumn("rule", F.when(~F.col("base_failed"), verdict(rules))).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )
