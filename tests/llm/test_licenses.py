"""Licences with nearly the same words are told apart, also with a word changed."""

from shopframe.llm.license_texts import LICENSE_TEXTS
from shopframe.llm.licenses import licensed_passages


def licenses_of(spark, texts):
    rows = licensed_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[x.license for x in rows if x.doc_id == i] for i in range(len(texts))]


def test_every_text_is_reported_under_its_own_license(spark):
    texts = [(name, text) for name, versions in LICENSE_TEXTS.items() for text in versions]
    assert licenses_of(spark, [f"Read this first. {text} Then go on." for _, text in texts]) == [[name] for name, _ in texts]


def test_a_changed_word_never_turns_one_license_into_another(spark):
    changed = []
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
        for text in LICENSE_TEXTS[name]:
            words = text.split()
            changed += [(name, " ".join([*words[:i], "changed", *words[i + 1:]])) for i in range(len(words))]
    found = licenses_of(spark, [text for _, text in changed])
    assert all(set(licenses) <= {name} for licenses, (name, _) in zip(found, changed))
    assert sum(map(len, found)) > 0.7 * len(changed)


def test_related_notices_in_other_words(spark):
    texts = {
        "licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        LICENSE_TEXTS["LGPL-2.1"][0].replace("program", "library"): ["LGPL-2.1"],
        LICENSE_TEXTS["GPL-3.0"][0].replace("version 3 ", "version 3.0 "): ["GPL-3.0"],
        LICENSE_TEXTS["GPL-2.0"][0].replace("version 2 ", "version 7 "): [],
    }
    assert licenses_of(spark, texts) == list(texts.values())
