"""Nearest vectors and fingerprints against exact computation."""

from __future__ import annotations

import numpy as np

from chairside.llm.fingerprints import containment, distinct_shingles, edited_fingerprints, fingerprint, merged, resemblance, words
from chairside.llm.similar_vectors import nearest_vectors
from tests.llm.conftest import made_text


def test_nearest_vectors_reach_the_exact_ones(spark):
    r = np.random.default_rng(0)
    vectors = r.normal(size=(1500, 24)).astype(np.float32)
    vectors[700:1000] = vectors[700]  # one vector in many rows
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2010, [0.0] * 24), (2020, [None, *[1.0] * 23]), (2030, [float("nan")] * 24), (2040, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = nearest_vectors(table, "vec_id % 10 = 0").toPandas()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    assert set(found.query_id) == set(range(0, 1500, 10))
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21)) and query not in set(own.vec_id)
        assert np.allclose(own.score, exact[query, own.vec_id]) and (np.diff(own.score) <= 1e-12).all()
        hits += len(set(own.vec_id) & set([k for k in np.lexsort((np.arange(1500), -exact[query])) if k != query][:20]))
    assert hits >= 0.9 * len(found)
    assert nearest_vectors(table.filter("vec_id >= 2000"), "true").count() == 0
    few = nearest_vectors(table.filter("vec_id < 3"), "true").toPandas()
    assert sorted(few["rank"]) == [1, 1, 1, 2, 2, 2]


def test_edited_texts_and_their_likeness(docs, no_docs, rows):
    found = {
        r.doc_id: r
        for r in edited_fingerprints(docs.union(docs))
        .select("*", resemblance("sketch", "edited_sketch").alias("near"), distinct_shingles("sketch").alias("size"))
        .collect()
    }
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        assert found[i].edited == text[: len(text) - half] + after[:half] and found[i].n_chars == len(text)
        own, new = ({tuple(t.split()[k : k + 5]) for k in range(max(1, len(t.split()) - 4))} if t.split() else set() for t in (text, found[i].edited))
        if own | new:
            assert abs(found[i].near - len(own & new) / len(own | new)) < 0.3
        assert abs(found[i].size - len(own)) <= 0.5 * len(own)
    assert found[0].sketch == found[20].sketch and len(found) == len(rows)
    assert edited_fingerprints(no_docs).count() == 0


def test_words_are_cut_at_white_space_only(spark):
    texts = ["foo bar leaf", "\f\v\t foo\r\n\fbar\x0bleaf\f", "f", "\f", "", None, "\u00a0x"]
    found = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", words("t").alias("w")).collect()
    assert [r.w for r in sorted(found)] == [["foo", "bar", "leaf"]] * 2 + [["f"], [], [], [], ["\u00a0x"]]


def test_fingerprints_equal_the_smallest_hashes_of_all_shingles(spark):
    """Likeness and containment from whole sets of hashes, while all of them are kept."""
    texts = [" ".join(made_text(k, 50).split(" ")[:n] + made_text(9, 20).split(" ")) for k, n in ((1, 20), (1, 5), (2, 0), (3, 24))]
    table = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", words("t").alias("w")).select("k", fingerprint("w").alias("s"))
    pairs = table.crossJoin(table.selectExpr("k k2", "s s2")).select("k", "k2", resemblance("s", "s2").alias("r"), containment("s", "s2").alias("c"))
    sets = [{tuple(t.split(" ")[k : k + 5]) for k in range(len(t.split(" ")) - 4)} for t in texts]
    for r in pairs.collect():
        a, b = sets[r.k], sets[r.k2]
        assert np.isclose(r.r, len(a & b) / len(a | b)) and np.isclose(r.c, len(a & b) / len(a))


def test_parts_merge_to_the_whole(spark):
    text = " ".join(map(str, range(500)))
    parts = " ".join(map(str, range(300))), " ".join(map(str, range(296, 500)))
    one = spark.createDataFrame([(text, *parts)], "t string, a string, b string").select(words("t").alias("t"), words("a").alias("a"), words("b").alias("b"))
    row = one.select(fingerprint("t").alias("t"), fingerprint("a").alias("a"), fingerprint("b").alias("b")).select("t", merged("a", "b").alias("m")).first()
    assert row.t == row.m
