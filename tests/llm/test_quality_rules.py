"""Statistics of texts against plain Python, and learned rules on documents that they haven't seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd

from chairside.llm.quality_rules import SHARES, covers, judge_documents, learned_rules, text_statistics
from tests.llm.conftest import made_text


def plain_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}),
        "n_echoed_words": sum(a == b for a, b in zip(words, words[1:], strict=False)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_marks": len(re.findall("[!?.,;:]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
    }


LINES = ["\n", "\n\na", "a\na\n a\n", "a\n\na", "end", "b\n", "b", "b\nb", "é ü\n\r\né ü\n", "x y z x y z x y z x y z", "a b c d e f", "a b c d e f", "#1 <b>&amp;</b> 50% | 7!"]


def test_statistics_equal_plain_counts(spark, docs, rows):
    texts = {**dict(rows), **{100 + k: t for k, t in enumerate(LINES)}}
    more = spark.createDataFrame([(k, t) for k, t in texts.items() if k >= 100], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.asDict() for r in text_statistics(docs.select("doc_id", "text").union(more)).collect()}
    assert {k: {c: got[k][c] for c in plain_counts("")} for k in texts} == {k: plain_counts(t) for k, t in texts.items()}


def poor_text(seed: int) -> str:
    """Made-up junk: shouting, words in a row, or signs after every word."""
    words, kind = made_text(seed, 80).split(" "), seed % 3
    return " ".join([w.upper() + "!!" if kind == 0 else f"{w} {w}" if kind == 1 else w + " |" for w in words])


def labelled(spark, n: int, first: int = 0):
    texts = [(first + k, poor_text(first + k) if k % 4 == 0 else made_text(first + k, 20 + k % 90) + ".") for k in range(n)]
    return spark.createDataFrame(texts, "doc_id long, text string"), [(i, int((i - first) % 4 > 0)) for i, _ in texts]


def test_rules_tell_poor_documents_that_they_have_not_seen(spark):
    docs, labels = labelled(spark, 600)
    known = spark.createDataFrame([x for x in labels if x[0] < 300] + [(5, 7), (6, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_documents(docs, known).collect()}
    held = [(got[i].kept, bool(good)) for i, good in labels if i >= 300]
    assert sum(a != b for a, b in held) <= 3
    assert all((r.rule is None) == (r.kept or r.base_failed) for r in got.values())


def test_odd_rows_without_labels_get_the_basic_rules_only(docs, no_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in judge_documents(docs.union(docs.filter("doc_id = 1")), none).collect()}
    assert not any(got[i] for i in (24, 25, 26, 27, 28, 29, 31)) and all(got[i] for i in (*range(12), 20, 21, 22, 23, 30))
    assert judge_documents(no_docs, none).collect() == []


def test_learning_goes_rule_by_rule_and_stops():
    r = random.Random(1)
    rows = pd.DataFrame([{name: r.random() for name in SHARES} for _ in range(3000)])
    poor = ((rows.symbol_share > 0.8) | ((rows.capital_share > 0.7) & (rows.mark_share <= 0.3))).to_numpy()
    rules = learned_rules(rows, poor)
    rejected = sum(covers(rule, rows) for rule in rules) > 0
    assert {c.name for rule in rules for c in rule} >= {"symbol_share", "capital_share", "mark_share"}
    assert (rejected != poor).mean() < 0.02
    assert learned_rules(rows.head(0), poor[:0]) == [] and learned_rules(rows, poor | True) == []
