"""The string kernel against a plain sum over subsequences, and disguised insults against plain ones."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from replygraph.llm import toxicity


def plain_kernel(a, b):
    """Cosine of two words by their three-letter subsequences, wider ones weighing less."""
    def weights(word):
        word, found = f"^{word}$", {}
        for i, j, k in itertools.combinations(range(len(word)), 3):
            if k - i <= toxicity.REACH:
                key = word[i] + word[j] + word[k]
                found[key] = found.get(key, 0) + toxicity.DECAY ** (k - i - 2)
        return found

    x, y = weights(a), weights(b)
    # A scored word's length is that of its subsequences taken one by one.
    size = sum(toxicity.DECAY ** (2 * (k - i - 2)) for i, _, k in itertools.combinations(range(len(a) + 2), 3) if k - i <= toxicity.REACH)
    cosine = sum(w * y.get(s, 0) for s, w in x.items()) / np.sqrt(size * sum(w * w for w in y.values()))
    return np.clip((cosine - toxicity.LEAST_KERNEL) / (toxicity.FULL_KERNEL - toxicity.LEAST_KERNEL), 0, 1)


def test_kernel_equals_plain_sum():
    landmarks = ("idiot", "loser", "stupid")
    words = ["idiot", "idxiot", "loxser", "losers", "studip", "closer", "stupidly", "table", "is"]
    found = toxicity.Kernel(landmarks).closest(words)
    want = [[plain_kernel(w, mark) for mark in landmarks] for w in words]
    assert found == pytest.approx(np.array(want), abs=0.05)


def test_repeated_subsequences_count_together():
    # Made-up word in which the landmark's letters recur.
    assert toxicity.Kernel(("rerer",)).closest(["fürererüver"])[0, 0] > 0.5


def test_values_stay_right_once_known_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(toxicity, "_KNOWN_WORDS", 4)
    kernel, found = toxicity.Kernel(("idiot", "loser")), []
    for text in ["an idiot", "two losers there", "loser", "a plain table", "idiot"]:
        found.append(kernel.closest([text])[0].round(2).tolist())
    assert found == [toxicity.Kernel(("idiot", "loser")).closest([text])[0].round(2).tolist()
                     for text in ["an idiot", "two losers there", "loser", "a plain table", "idiot"]]


@pytest.mark.parametrize("text", ["l.o.s.e.r", "looooser", "l0ser", "you l o s e r there", "(l o s e r)", "l  o  s\ne r", "LOSER!!", "lo$$ser"])
def test_disguises_spell_like_the_plain_word(text):
    assert toxicity.Kernel(("loser",)).closest([text])[0, 0] == pytest.approx(1)


def test_scores_without_texts_or_labels(spark):
    rng = random.Random(1)
    # Made-up sentences; the toxic ones hold an insult.
    clean = [" ".join(rng.choices(["tree", "river", "stone", "cloud", "window", "garden"], k=12)) for _ in range(60)]
    rows = [(t + (" what an idiot" if k % 3 == 0 else ""), int(k % 3 == 0), 1.0) for k, t in enumerate(clean)]
    labelled = spark.createDataFrame(rows + [(None, 0, 1.0), ("", 0, 1.0)], "text string, toxic int, share double")
    texts = spark.createDataFrame([(0, None), (1, ""), (2, clean[1]), (3, "such an idiot"), (4, "such an idxiot"), (5, "i d i o t")], "k int, text string")

    def scores(model):
        return [r.s for r in texts.select("k", model.score(texts.text).alias("s")).orderBy("k").collect()]

    found = scores(toxicity.ToxicityModel(labelled))
    assert max(found[:3]) < toxicity.TOXIC_FROM < min(found[3:])
    assert scores(toxicity.ToxicityModel(labelled.where("toxic = 0"))) == pytest.approx([0] * 6)
    assert scores(toxicity.ToxicityModel(labelled.limit(0))) == pytest.approx([0] * 6)
