"""Language identification on two made-up languages."""

import random

from panelcast.llm.language_id import identify, learn

SOUNDS = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["ště", "vö", "gry", "ка"]}


def sentences(lang, seed, n, length=12):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4)))
    return [" ".join(word() for _ in range(length)).capitalize() + "!" for _ in range(n)]


def test_unseen_texts_get_their_language(spark, odd_docs):
    train = [(t, lang) for lang in SOUNDS for t in sentences(lang, 1, 60)] + [("ka ka", None), (None, "aa")]
    languages = learn(spark.createDataFrame(train, "text string, lang string"))
    assert languages.names == ["aa", "bb"]
    test = [(t, lang) for lang in SOUNDS for t in sentences(lang, 2, 50)]
    found = identify(spark.createDataFrame(test, "text string, truth string"), languages).collect()
    assert sum(r.truth == r.lang_pred for r in found) == len(test)
    assert all(0.5 < r.score <= 1 for r in found)

    odd = identify(odd_docs, languages)
    assert odd.columns == [*odd_docs.columns, "lang_pred", "score"]
    assert {(r.doc_id, r.lang_pred) for r in odd.collect() if r.doc_id in (1, 2, 3)} == {(1, "und"), (2, "und"), (3, "und")}


def test_nothing_to_learn_from(spark, odd_docs):
    languages = learn(odd_docs.where("lang = 'none'"))
    assert {(r.lang_pred, r.score) for r in identify(odd_docs, languages).collect()} == {("und", 0.0)}
