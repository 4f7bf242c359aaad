"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from replygraph.llm import lexical_search


def plain_search(docs, items):
    held = [(d, [m.translate({c: c + 32 for c in range(65, 91)}) for m in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]) for d, t in docs]
    n_docs, all_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    df = {}
    for _, found in held:
        for t in set(found):
            df[t] = df.get(t, 0) + 1
    out = []
    for item, text in items:
        wanted = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)})))
        scored = []
        for d, found in held:
            score = 0
            for t in wanted & set(found):
                m = 10 + 90 * len(found) * n_docs // all_terms
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * (1_000_000_000 * found.count(t) // (1000 * found.count(t) + 8 * m))
            if score:
                scored.append((-score, d))
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scored)[:10])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over a small vocabulary with common and rare words, copies, and odd characters."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)] + ["É", "日本", "Straße"]
    topics = [rng.sample(words, 40) for _ in range(12)]

    def text(n):
        topic = rng.choice(topics)
        return rng.choice(" -\n").join(rng.choice(topic) if rng.random() < 0.7 else words[int(len(words) * rng.random() ** 4)] for _ in range(n))

    docs = [(k * 7 % 1999, text(rng.randint(0, 60))) for k in range(1500)]
    docs += [(5000 + k, docs[3][1]) for k in range(15)] + [(6000, None), (6001, "..."), (6002, "W1 w1 W1" * 3000)]
    return docs, [(k, text(rng.randint(1, 12)).upper()) for k in range(40)] + [(90, None), (91, "unheard"), (92, docs[3][1])]


def tables(spark, docs, items):
    return (spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, n int").repartition(3),
            spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, doc int"))


@pytest.mark.parametrize("block,at_once", [(8, 1000), (64, 10)])
def test_equals_scoring_everything(spark, rows, monkeypatch, block, at_once):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    found = lexical_search.best_documents(*tables(spark, *rows))
    assert sorted(tuple(r) for r in found.collect()) == plain_search(*rows)


def test_bounds_hold_and_skip_blocks(rows):
    docs, items = rows
    held = [sorted(set(lexical_search.terms(t))) for _, t in docs]
    ids = {t: k for k, t in enumerate(sorted(set().union(*held)))}
    column = pa.array([[ids[t] for t in found] for found in held], pa.list_(pa.int32()))
    rarity = 1 / np.bincount(column.flatten())[column.flatten()]
    part = lexical_search.Part(column, rarity, len(ids))
    docs_of = part.lists[int(np.argmax([x.size for x in part.lists]))]
    block, summary = part.blocks(docs_of)
    wanted = np.isin(np.arange(len(ids)), [ids[t] for t in held[3]])
    scores = part.scores(docs_of, wanted)
    bounds = summary[:, wanted].sum(1)[block]
    assert (bounds >= scores - 1e-9).all() and (bounds < scores.max()).mean() > 0.5


def test_empty_tables(spark, rows):
    docs, items = rows
    assert lexical_search.best_documents(*tables(spark, [], items)).count() == 0
    assert lexical_search.best_documents(*tables(spark, docs, [])).count() == 0
