"""Language, toxicity and language-model scores: held-out accuracy and defined answers for odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm.language import UNDETERMINED, LanguageModel, fit_language_model, identify_language
from kestrel.llm.language_model import frequent_words, score_texts
from kestrel.llm.toxicity import BoostedTrees, fit_toxicity_model, isotonic, score_toxicity

# Words for invented texts in two made-up languages.
WORDS = {"aa": ["bala", "moro", "tana", "laro", "mana"], "bb": ["strick", "kwelf", "dring", "zwerk", "pfink"]}


def invented(n, seed=0):
    rng = random.Random(seed)
    langs = [rng.choice(["aa", "bb"]) for _ in range(n)]
    return [(i, " ".join(rng.choices(WORDS[k], k=rng.randint(5, 60))), k) for i, k in enumerate(langs)]


def test_gradients_of_the_byte_network():
    model = LanguageModel(["a", "b"], hidden=3)
    model.weights = [w.astype(np.float64) for w in model.weights]
    rng = np.random.default_rng(0)
    x, y = rng.integers(97, 102, (7, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    def loss():
        return -np.log(model.label(x)[:, y, np.arange(4)]).mean()

    for w, g in zip(model.weights, model._gradients(x, y)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 1e-2
        up = loss()
        w[at] -= 2e-2
        down = loss()
        w[at] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(g[at], rel=0.05, abs=1e-4)


def test_languages_of_unseen_texts_and_odd_rows(spark):
    model = fit_language_model(spark.createDataFrame(invented(300), "doc_id long, text string, lang string"))
    fresh = invented(200, seed=9)
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 !?", "bb"), (1003, "bala " * 40_000, "aa"), (0, fresh[0][1], "x")]
    got = identify_language(spark.createDataFrame(fresh + odd, "doc_id long, text string, score string"), model).toPandas()
    told = dict(zip(got["doc_id"], got["lang_pred"]))
    assert len(got) == 205 and np.mean([told[i] == k for i, _, k in fresh]) > 0.98
    assert [told[i] for i in range(1000, 1004)] == [UNDETERMINED] * 3 + ["aa"]
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_language(nothing, fit_language_model(nothing)).count() == 0


def test_toxicity_of_unseen_texts_and_odd_rows(spark):
    rng, rows = random.Random(1), invented(1500, seed=3)
    abuse = ["glorp", "snurk", "idiot"]  # two of them are made up and must be learnt
    labelled = []
    for i, text, _ in rows:
        toxic, words = int(rng.random() < 0.15), text.split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(abuse))
        labelled.append((i, " ".join(words), toxic))
    known = spark.createDataFrame(labelled[:1000], "doc_id long, text string, toxic int")
    model = fit_toxicity_model(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    odd = [(5000, None, 0), (5001, "", 0), (5002, "bala " * 30_000, 0)]
    got = score_toxicity(spark.createDataFrame(labelled[1000:] + odd, "doc_id long, text string, predicted int"), model).toPandas()
    found = dict(zip(got["doc_id"], got["predicted"]))
    assert got["score"].between(0, 1).all()
    assert np.mean([found[i] == t for i, _, t in labelled[1000:]]) > 0.97
    assert [found[i] for i in (5000, 5001, 5002)] == [0, 0, 0]


def test_trees_fit_an_interaction_and_isotonic_steps_rise():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 4))
    y = ((x[:, 0] > 0.5) != (x[:, 2] > 0.3)).astype(float)
    assert ((BoostedTrees().fit(x, y, np.ones(2000)).raw(x) > 0) == y).mean() > 0.95
    at, height = isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]), np.ones(4))
    assert at.tolist() == [1.0, 2.5, 4.0] and height.tolist() == [0.0, 0.5, 1.0]
    at, height = isotonic(np.ones(4), np.array([0.0, 0, 0, 1]), np.ones(4))  # equal scores share one step
    assert at.tolist() == [1.0] and height.tolist() == [0.25]


def test_text_scores_rest_on_exact_counts_and_beat_them(spark):
    rows = [(i, t) for i, t, _ in invented(400, seed=5)] + [(900, None), (901, ""), (902, "NEVER seen"), (902, "NEVER seen")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_tokens int")
    learn = F.col("doc_id") % 5 != 1
    got = score_texts(docs, learn, sent_words=4).toPandas()
    words = {i: [*(t or "").lower().split(), ""] for i, t in rows}
    counts = Counter(w for i, _ in rows if i % 5 != 1 for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    for r in got.itertuples():
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
    held = got[got["held_out"] & (got["doc_id"] < 900)]
    assert len(got) == len(rows) and held["score"].sum() > held["base_score"].sum() * 0.95


def test_frequent_words_fill_the_limit_by_whole_bands(spark):
    counts = spark.createDataFrame([(w.encode(), n) for w, n in [("a", 9), ("c", 5), ("b", 5), ("d", 1), ("e", 1)]], "word binary, n long")
    found = {limit: [w.decode() for w, _ in frequent_words(counts, limit)] for limit in (0, 2, 4, 5)}
    assert found == {0: [], 2: ["a"], 4: ["a", "b", "c"], 5: ["a", "b", "c", "d", "e"]}
