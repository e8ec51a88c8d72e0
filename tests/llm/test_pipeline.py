"""The stages of the corpus pipeline one by one, on documents with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from chairside.llm.shared import saved
from tests.llm.conftest import made_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "made up", len(t or "")) for i, t in texts], COLUMNS).repartition(2)


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_what_is_clean_and_acts_on_the_rest(spark, labels_dir):
    clean = [(k, made_text(k, 120)) for k in range(60)]
    passage = made_text(500, 60)
    texts = [
        *clean,
        (100, "$% #@! " * 80),  # junk
        (101, clean[3][1]), (5, clean[5][1]),  # a copy, and a document that was delivered twice
        (102, f"{made_text(501, 90)} {passage}"), (103, f"{made_text(502, 90)} {passage}"),
        (104, f"{made_text(503, 60)} call +1 506-555-0134"),  # a made-up number
        (105, None), (106, ""), (106, ""),
    ]
    docs, left = documents(spark, texts), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = saved(stage(spark, docs, labels_dir), "stage")
        assert docs.columns == columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    quality, unique, passages, private = left
    assert set(quality) == {i for i, _ in texts} - {100}
    assert set(unique) == set(quality) - {101} and docs.count() == len(unique)
    assert passage in passages[102] and passages[103].rstrip() == made_text(502, 90)
    assert "0134" not in private[104] and private[104].startswith(made_text(503, 60))
    assert all(private[i] == t for i, t in clean) and private[105] is None and private[106] == ""
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, labels_dir)
    assert {r.doc_id for r in pieces.collect()} == set(private)


def test_every_stage_takes_an_empty_table(spark, labels_dir):
    docs = documents(spark, [(1, "x")]).filter("doc_id > 1")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, labels_dir).count() == 0
