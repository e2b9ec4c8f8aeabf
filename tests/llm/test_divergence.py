"""Divergence of sources against a plain count with whole numbers."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopframe.llm import divergence as module
from shopframe.llm.divergence import divergence, document_source_divergence, source_divergence

SCHEMA = "n long, text string, source string, term string, lang string"


def plainly(rows):
    """The same table from (text, lang, source) rows, term by term."""
    texts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((x or "" for x in row) for row in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        texts[lang, source].update(words)
        docs[lang].update(set(words))
    result = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        counts = {s: texts[lg, s] for lg, s in texts if lg == lang}
        counts[None] = sum(counts.values(), Counter())
        shares = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept} for s, c in counts.items()}
        f = lambda p, q: (p - q)**2 // q
        for s in counts.keys() - {None}:
            pair = [(-sum(f(shares[s][t], shares[o][t]) for t in kept), o.encode(), o) for o in counts if o not in (s, None)]
            term = [(-f(shares[s][t], shares[None][t]), t.encode(), t) for t in kept if counts[s][t] and shares[s][t] > shares[None][t]]
            for part, found, most in (("pair", pair, None), ("term", term, 200)):
                result += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(sorted(found)[:most])]
    return sorted(result)


@pytest.mark.parametrize("block", [2, 4096])
def test_odd_rows_match_the_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rows = [("The cat, the DOG", "en", "a"), ("the cat\x00the\x7fcat", "en", "b"), ("THE dog É é日本", "en", "b"), ("É the cat日本", "en", None),
            (None, "en", "empty"), ("", "en", "empty"), ("1 2 3", "de", "x"), ("nur einmal", "de", "y"), (None, None, None),
            ("ÀB àb Àb", None, "a"), ("Àb", None, "b"), ("Àb", None, "b"), ("z" * 100_000, "en", "long")]
    rows += [("the cat sat", "en", "copies")] * 40 + [("É É fish", "en", "b")] * 3
    found = source_divergence(spark.createDataFrame([(1, t, s, "x", lang) for t, lang, s in rows], SCHEMA))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plainly(rows)


def test_all_documents_match_the_plain_count(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, document_source_divergence(spark, folder).collect())) == plainly(docs)


def test_an_empty_table_has_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_both_directions_of_a_pair_are_priced():
    a, b = (np.array([1, 4, 9]), np.array([5, 1, 2]), 8), (np.array([4]), np.array([7]), 7)
    there, back = divergence(a, b, 10, 10)
    assert (back, there) == divergence(b, a, 10, 10)
    dense = lambda ids, n, total: [1 + 10**9 * (dict(zip(ids.tolist(), n.tolist())).get(t, 0) + 1) // (total + 10) for t in range(10)]
    assert there == sum((p - q)**2 // q for p, q in zip(dense(*a), dense(*b)))
