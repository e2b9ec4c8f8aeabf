"""Token ids made word by word against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from shopframe.llm.packing import WordIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", "The cat, the CAT... cat!", "don't STOP?! 12,5% #tag", "ΣΑΣ Σας", "İstanbul ǅ ß ẞ", "a\x1cb\x1f c\x0bd", "日本語 ไทย é É.", "x.y z: ;;"]


@pytest.fixture(scope="module")
def both():
    return WordIds(PATH), Tokenizer.from_file(PATH)


def same(both, texts):
    ids = [np.frombuffer(x, "<u4").tolist() for x in both[0].encode(texts)]
    assert ids == [both[1].encode(x, add_special_tokens=False).ids for x in texts]


def test_chosen_texts(both):
    same(both, TEXTS)
    same(both, TEXTS)      # now from memory


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("abcABC ΣςİıſKé.,!?;:%\x1ć ")), max_size=30), max_size=4))
def test_any_texts(both, texts):
    same(both, texts)
