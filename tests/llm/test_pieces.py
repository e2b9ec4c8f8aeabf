"""Token ids, source bytes and decoded texts against the SentencePiece library itself."""

from __future__ import annotations

import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st
from sentencepiece import sentencepiece_model_pb2 as format

from shopframe.llm.pieces import Pieces, document_token_digests, encoded_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "   ", "a", " a", "a ", "  two  spaces  ", "Hello World, this is 2024!", "tab\tline\n\n end\r\n", "▁sign ▁▁ x",
         "日本語のテキスト and ไทย", "é é ﬁ ½ ①", "😀👩‍👩‍👧 \U0001F1E9\U0001F1EA", "a\x00b\x7f", "<s> </s> <unk> <0x0A>", "ＡＢＣ　ｄ e", "x" * 300,
         "no-space" * 200, "﻿bom​zero", "क्षत्रिय", "̈́가"]


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    """The public model as it is, and with the map and spacing rules of a normalising one."""
    changed = format.ModelProto()
    with open(MODEL, "rb") as file:
        changed.ParseFromString(file.read())
    found = [MODEL]
    for extra in (False, True):
        rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        changed.normalizer_spec.ParseFromString(rules)
        changed.normalizer_spec.add_dummy_prefix = True
        changed.normalizer_spec.escape_whitespaces = True
        changed.normalizer_spec.remove_extra_whitespaces = extra
        path = tmp_path_factory.mktemp("model") / "normalising.model"
        path.write_bytes(changed.SerializeToString())
        found.append(str(path))
    return [(Pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)) for path in found]


def same(models, text):
    for ours, library in models:
        ids, ends = ours.encode(text)
        assert ids.tolist() == library.encode(text), text
        proto = library.encode(text, return_type="proto")
        assert ends.tolist() == [p.end for p in proto.pieces], text
    ours, library = models[0]
    assert ours.decode(ours.encode(text)[0]) == library.decode(library.encode(text))


def test_chosen_texts(models):
    for text in TEXTS:
        same(models, text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" ▁aeo.tn1́\n")), max_size=40))
def test_any_text(models, text):
    same(models, text)


def test_new_words_of_all_texts_are_merged_together(monkeypatch):
    alone = []
    monkeypatch.setattr(Pieces, "_merged", lambda self, word: alone.append(word))
    texts = [" ".join(f"{word}{i * 7919:x}\n{i}" for word in ("colour", "Straße", "x")) for i in range(2000)]
    found = [ids.tolist() for ids, _ in Pieces(MODEL).encode_all(texts)]
    assert found == sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)
    assert alone == []


def test_documents_with_odd_rows(spark):
    rows = [(i, text, "x", None) for i, text in enumerate([*TEXTS, None, "again", "again"])] + [(None, "no id", "x", None)]
    rows.append((99, "A long text with many words. " * 50_000, None, None))
    found = encoded_documents(spark.createDataFrame(rows, "doc_id int, text string, ids string, decoded int"), MODEL).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(found) == len(rows)
    for row, (doc, text, *_) in zip(sorted(found, key=lambda r: (r.doc_id is None, r.doc_id)), sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        ids = library.encode(text or "", add_eos=True)
        assert (row.doc_id, row.ids, row.decoded) == (doc, ids, library.decode(ids))
        assert row.ends[-1] == len((text or "").encode()) and row.ends == sorted(row.ends)
    assert encoded_documents(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_digests_of_all_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in document_token_digests(spark, folder).collect()}
    ids = {doc: library.encode(text, add_eos=True) for doc, text in texts.items()}
    assert found == {doc: (len(x), digest(" ".join(map(str, x))), digest(library.decode(x))) for doc, x in ids.items()}
