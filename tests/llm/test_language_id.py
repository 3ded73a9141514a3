"""Languages of texts that the model has not seen."""

import random

import numpy as np

from billflow.llm.language_id import fit_languages, identify_language, temperature

SYLLABLES = {"aa": "ka ta mo ri", "bb": "schü ter ung ein", "cc": "да не ли по"}  # made-up languages


def made_up(pick, lang):
    return " ".join("".join(pick.choices(SYLLABLES[lang].split(), k=3)) for _ in range(pick.randint(3, 30)))


def test_unseen_texts_get_their_language(spark):
    pick = random.Random(1)
    langs = [pick.choice("aaab") * 2 if n % 3 else "cc" for n in range(400)]
    rows = [(n, made_up(pick, lang), lang, 0.5) for n, lang in enumerate(langs)]
    odd = [(900, None, "aa", 0.1), (901, "", "bb", 0.1), (902, "12 :: 34", None, 0.1), (None, "kata", "aa", 0.1), rows[3], rows[3]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = fit_languages(docs.where("doc_id < 300 or doc_id >= 900"))
    assert model.languages == ["aa", "bb", "cc"] and (model.weights == 0).mean() > 0.5
    found = identify_language(docs, model).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(rows) + len(odd)
    assert np.mean([got[n].lang_pred == langs[n] for n in range(300, 400)]) > 0.97
    assert all(tuple(got[n])[1:] == ("und", 0.0) for n in (900, 901, 902)) and got[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found)

    single = identify_language(docs, fit_languages(docs.where("lang = 'aa'"))).where("doc_id = 1").first()
    assert (single.lang_pred, single.score) == ("aa", 1.0)
    unlearnt = identify_language(docs, fit_languages(docs.where("false")))
    assert {r.lang_pred for r in unlearnt.collect()} == {"und"}
    assert identify_language(docs.where("false"), model).count() == 0


def test_temperature_restores_the_odds_that_texts_were_drawn_by():
    random = np.random.default_rng(1)
    odds = random.normal(size=(20_000, 3))
    chances = np.exp(odds) / np.exp(odds).sum(1, keepdims=True)
    target = (chances.cumsum(1) < random.random((20_000, 1))).sum(1)
    assert abs(temperature(3 * odds, target) - 3) < 0.2
