"""Passages repeated with some words changed are found inside otherwise unlike texts made up of random words."""

import random

import numpy as np
import pyarrow as pa

from shopframe.llm import passages
from shopframe.llm.passages import _reach, repeated_passages


def test_passages_with_changed_words_are_found(spark):
    pick = random.Random(5)
    def words(n):
        return [f"w{pick.randrange(20_000)}" for _ in range(n)]
    rows, planted = [], []
    for size, changes in ((51, 0), (51, 1), (60, 1), (80, 2), (120, 3)):
        for _ in range(30):
            passage = words(size)
            changed = list(passage)
            for at in pick.sample(range(size), changes):
                changed[at] = "changed"
            planted.append((len(rows), len(rows) + 1))
            rows += [(len(rows) + i, " ".join(words(60) + x + words(60))) for i, x in enumerate((passage, changed))]
    clean = range(len(rows), len(rows) + 100)
    rows += [(i, " ".join(words(150))) for i in clean]
    rows += [(clean.stop, None), (clean.stop + 1, "")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    ids = {x.doc_id for x in found}
    assert sum(a in ids and b in ids for a, b in planted) >= 0.95 * len(planted)
    assert max(ids) < clean.start
    assert all(x.passage_words >= 20 for x in found)


def test_repeats_are_extended_to_the_end_of_the_passage():
    shared = np.zeros(500, bool)
    shared[100:300] = True
    shared[200:205] = False  # a changed word
    assert _reach(shared, np.array([150, 400]), np.array([158, 410])).tolist() == [204, 410 - 100]


def test_few_keys_of_a_paragraph_find_all_near_ones(spark, monkeypatch):
    pick, texts = random.Random(6), []
    for _ in range(300):  # 7 of 9 shingles in common
        first, *rest, last = (f"w{pick.randrange(20_000)}" for _ in range(12))
        texts += [" ".join([first, *rest, last]), " ".join([first, *rest, "other"])]
    seen, links_by_key = [], passages.links_by_key
    monkeypatch.setattr(passages, "links_by_key", lambda docs, keyed: seen.append(keyed) or links_by_key(docs, keyed))
    roots = {x.node: x.root for x in passages._near(spark.createDataFrame([(x,) for x in texts], "text string")).collect()}
    names = passages.Paragraphs(pa.array(texts)).names.tolist()
    assert all(roots[a] == roots[b] == min(a, b) for a, b in zip(names[::2], names[1::2]))
    assert sum(len(keys) for keys, _ in seen[0](pa.record_batch([pa.array(texts)], ["text"]))) <= 3 * len(texts)


def test_places_of_shingles_are_packed_small_and_whole():
    places = np.flatnonzero(np.random.default_rng(7).random(500_000) < 0.02).astype(np.uint32)
    repeated = np.repeat(places[::-50], 50)
    assert (passages._unpack(passages._pack(places), len(places)) == places).all()
    assert (passages._unpack(passages._pack(repeated), len(repeated)) == repeated).all()
    assert len(passages._pack(places)) < 1.5 * len(places)
