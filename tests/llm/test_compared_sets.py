"""Sets are compared many groups at a time, with the same links as one by one; texts are made up of random words."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from shopframe.llm import jaccard_join, shingles
from shopframe.llm.graph import narrow
from shopframe.llm.passages import Paragraphs


def test_groups_in_one_table_are_compared_each_on_its_own():
    pick, rows = random.Random(8), []
    for root, size in enumerate((1, 2, 3, 8, 9, 30, 2, 5)):
        base = [pick.randrange(1, 2**40) for _ in range(12)]
        left, right = root % 2, 1
        for i in range(size):
            tokens = sorted({*base[:12 - i % 4], *(pick.randrange(1, 2**40) for _ in range(i % 3))})
            rows.append((root % 6, left, right, pick.choice((left, right)), 1000 - len(rows), 1 + i % 2, tokens))
    pick.shuffle(rows)
    columns = dict(zip(("root", "left", "right", "part", "set_id", "copies"), zip(*(r[:6] for r in rows))))
    found = jaccard_join._compare(pa.table({**columns, "tokens": [narrow(np.array(r[6], np.uint64)) for r in rows]})).to_pylist()
    reach, links = {r[4]: r[4] for r in rows}, {}
    linked = [(x, y) for x, y in combinations(rows, 2) if x[:3] == y[:3] and (x[1] == x[2] or x[3] != y[3])
              and 4 * len({*x[6]} & {*y[6]}) >= 3 * len({*x[6]} | {*y[6]})]
    for x, y in linked:
        links[x[4]], links[y[4]] = links.get(x[4], 0) + y[5], links.get(y[4], 0) + x[5]
    for _ in rows:
        for x, y in linked:
            reach[x[4]] = reach[y[4]] = min(reach[x[4]], reach[y[4]])
    assert len(links) > 20
    assert {x["a"]: (x["b"], x["links"]) for x in found} == {a: (reach[a], n) for a, n in links.items()}


def test_small_groups_share_tasks(spark, monkeypatch):
    pick, rows = random.Random(9), []
    for i in range(400):
        base = [pick.randrange(1, 2**40) for _ in range(9)]
        rows += [(2 * i, 9, 1, narrow(np.array(base, np.uint64))), (2 * i + 1, 8, 1, narrow(np.array(base[1:], np.uint64)))]
    sets = spark.createDataFrame(rows, "set_id long, n long, copies long, tokens binary")
    assert {(x.a, x.b) for x in jaccard_join.exact_links(sets, len(rows)).collect()} == {(i, i // 2 * 2) for i in range(800)}
    monkeypatch.setattr(jaccard_join, "_compare", lambda table: pa.table({"a": [len(table)], "b": [0], "links": [0]}))
    calls = [x.a for x in jaccard_join.exact_links(sets, len(rows)).collect()]
    assert sum(calls) >= len(rows) and len(calls) <= 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_words_of_any_length_keep_their_hashes():
    texts = ["Short words", "x" * 24 + " " + "y" * 25, "é" * 40_000 + "\tEnd", None, "", " \n"]
    _, _, hashes, bounds = shingles.words(pa.array(texts))
    expected = []
    for word in " ".join(x or "" for x in texts).encode().split():
        value = shingles._BYTE[np.frombuffer(word, np.uint8)] * shingles._PLACE[np.arange(len(word)) & 0xFFFF]
        expected.append(np.array([value.sum() + np.uint64(len(word))]))
    assert hashes.tolist() == shingles.mix(np.concatenate(expected)).tolist()
    assert bounds.tolist() == [0, 2, 4, 6, 6, 6, 6]


def test_places_in_text_count_characters_and_sets_hold_distinct_shingles():
    text = "naïve 語 𝄞 end"
    before = shingles.characters_before(np.frombuffer(text.encode(), np.uint8))
    assert [int(before[len(text[:i].encode())]) for i in range(len(text) + 1)] == list(range(len(text) + 1))
    found = Paragraphs(pa.array(["a b c d e a b c d e a b", "one two three four five six", "few words", None]))
    elements, sizes = found.sets()
    bounds = np.append(found.heads, len(found.shingles))
    expected = [sorted({int(x) & (2**40 - 1) for x in found.shingles[a:b]}) for a, b in zip(bounds, bounds[1:])]
    assert sizes.tolist() == [len(x) for x in expected] and elements.tolist() == sum(expected, [])
