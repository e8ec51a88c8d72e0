"""Near duplicates and repeated passages against direct comparison of all texts."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
import pytest

from chairside.llm.near_duplicates import near_duplicates, shingle_sets
from chairside.llm.repeated_passages import cleaned, without_repeats
from chairside.llm.shared import components
from tests.llm.conftest import made_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets, group = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == group[i]) for i, r in found.items())
    assert group[20] == 0 and group[21] == 1 and group[22] == 22


def test_short_texts_that_are_just_near_enough_are_linked(spark):
    """A text of 7 words and the same with one more share 3 of 4 shingles."""
    pairs = [made_text(1000 + k, 8) for k in range(300)]
    texts = [x for k, t in enumerate(pairs) for x in ((2 * k, t.rsplit(" ", 1)[0]), (2 * k + 1, t))]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in texts}


@pytest.mark.parametrize("members", [4, 2000])
def test_a_group_of_copies_around_the_limit_equals_all_pairs(spark, monkeypatch, members):
    monkeypatch.setattr("chairside.llm.near_duplicates.MEMBERS", members)
    r, base = random.Random(members), made_text(7, 150).split(" ")
    texts = [" ".join(w if r.random() > share else "edit" for w in base) for share in [0.01, 0.03, 0.05, 0.07, 0.09] * 14]
    sets = [_shingles(t) for t in texts]
    near = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [x.component_id for x in sorted(found)] == group and len(set(group)) > 5


def test_near_duplicates_try_every_partner_in_a_small_table(spark):
    """The third text looks more like the first, which it is not near enough to, than like the second, which it is."""
    words = made_text(226, 400).split(" ")
    second = ["changed" if k % 33 == 20 and k < 200 else "other" if k % 33 == 4 and 200 < k < 350 else w for k, w in enumerate(words)]
    third = ["changed" if k % 33 == 20 else w for k, w in enumerate(words)]
    texts = [(k, " ".join(x)) for k, x in enumerate((words, second, third))]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [0, 0, 0]


def test_near_duplicates_of_repeated_rows_and_of_nothing(docs, no_docs):
    assert near_duplicates(no_docs).count() == 0
    twice = near_duplicates(docs.union(docs)).collect()
    assert len(twice) == 2 * docs.count()
    assert {r.doc_id for r in twice if r.kept} == {r.doc_id for r in near_duplicates(docs).collect() if r.kept}


def test_shingles_stay_within_a_text():
    together = shingle_sets(pa.array(["a b c d e f", "g h", None, "i j k l m"]))
    assert [len(x) for x in together] == [2, 1, 0, 1]
    assert list(together[3]) == list(shingle_sets(pa.array(["i j k l m"]))[0])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def _without_repeats(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                gone[k : k + window] = [True] * window
            seen.add(run)
        out[doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone, strict=True) if not g])
    return out


def test_repeated_passages_equal_a_direct_search(docs, rows):
    found = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in without_repeats(docs).collect()}
    assert found == _without_repeats(rows, 20)
    assert found[20][2] == [] and found[31][1] > 0


def test_cleaned_rows_keep_their_columns(docs, no_docs, rows):
    before, after = ({r.doc_id: r for r in d.collect()} for d in (docs, cleaned(docs)))
    assert cleaned(docs).columns == docs.columns and before.keys() == after.keys()
    assert all(after[i].text == before[i].text for i in (0, 1, 5, 24, 25, 26, 32))
    assert all(after[i].spans == "a" and after[i].n == i for i in after)
    assert cleaned(no_docs).count() == 0


def test_repeated_rows_are_one_document(docs, rows):
    twice = without_repeats(docs.union(docs)).collect()
    want = _without_repeats(rows, 20)
    assert len(twice) == 2 * len(rows) and all(r.n_removed == want[r.doc_id][1] for r in twice)
