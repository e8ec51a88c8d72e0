"""Packing and pieces against the tokenizers' own libraries."""

from __future__ import annotations

import itertools
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chairside.llm.packing import TokenIds, hilbert_keys, pack_documents, token_ids
from chairside.llm.pieces import encode_documents, transducer

TEXT = st.text(st.sampled_from("ab the's12 \n\t▁ 　é漢."), max_size=40)


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_hilbert_neighbours_touch():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_remembered_ids_equal_the_tokenizer(text):
    ids = token_ids(_file("byte_bpe_50k.json"))
    assert np.frombuffer(ids.of([text])[0], "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_back_every_document(docs, no_docs, rows):
    file = _file("byte_bpe_50k.json")
    tokenizer = token_ids(file).tokenizer
    packed = pack_documents(docs, file, length=64).toPandas()
    for doc_id, text in rows:
        own = packed[packed.doc_id == doc_id].sort_values("start")
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == want
        assert set(own.doc_tokens) == {len(want)} and list(own.start) == list(own.length.cumsum() - own.length)
    in_order = packed.sort_values(["sequence_id", "offset"])
    assert (in_order.groupby("sequence_id").length.cumsum() - in_order.length == in_order.offset).all()
    sizes = packed.groupby("sequence_id").length.sum()
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes)
    assert pack_documents(no_docs, file).count() == 0


@settings(max_examples=500, deadline=None)
@given(TEXT)
def test_shortest_path_equals_sentencepiece(text):
    import sentencepiece

    file = _file("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=file), transducer(file)
    ids = np.frombuffer(own.encode([text])[0], "<i4").tolist()
    assert ids == library.encode(text)
    assert own.decode(ids) == library.decode(ids) == text.replace("▁", " ")


def test_encoded_documents_decode_to_themselves(docs, no_docs, rows):
    file = _file("piece_bpe_32k.model")
    found = {r.doc_id: r for r in encode_documents(docs, file).collect()}
    assert {i: r.text for i, r in found.items()} == {i: t or "" for i, t in rows}
    assert found[24].ids == [] and encode_documents(no_docs, file).count() == 0


def test_remembered_pieces_give_the_tokenizers_own_ids():
    own = token_ids(_file("byte_bpe_50k.json"))
    texts = ["", " ", "  a", "a  b", "a \n b", "a\n b ", "one.\nTwo  three", "a\tb \tc", "x\x1cy \x1cz", "Ġ a Ġb", "é 🙂 🙂a", "don't 'll"]
    for _ in range(2):
        found = own.of(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [own.tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


def test_only_pieces_that_are_met_often_stay_in_memory():
    own = TokenIds(_file("byte_bpe_50k.json"))
    for k in range(5):
        text = "it is often said " + " ".join(f"rare{k}x{n} line{k}x{n}\nbreak" for n in range(2000))
        assert np.frombuffer(own.of([text])[0], "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert {"is", "often", "said"} <= own.known.keys() and len(own.known) < 200


def test_a_word_is_looked_up_apart_from_the_signs_around_it():
    own = TokenIds(_file("byte_bpe_50k.json"))
    for _ in range(3):
        own.of(["it was said, he said. (They said) said: said\nsaid; said!", "а мир, за мир"])
    assert {"said", "мир"} <= own.known.keys()
    assert not {x for x in own.known if "said" in x} - {"said"}


#: Made-up bits of text on which cuts could go wrong: odd white space, several scripts, apostrophes and a special token.
BITS = [*"abT's12 \n\t\r\x0b\x1c\x00.,-\x85\xa0\u2003\u3000\u200b漢—²", "  ", "\n\n", " the", "'re", " мир", "e\u0301", "<|endoftext|>", "<|", "text|>"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(BITS), max_size=12).map("".join), max_size=6))
def test_texts_looked_up_together_get_the_tokenizers_own_ids(texts):
    own = token_ids(_file("byte_bpe_50k.json"))
    assert [np.frombuffer(x, "<u4").tolist() for x in own.of(texts)] == [own.tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
