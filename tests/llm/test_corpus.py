"""Corpus operators against plain versions of the same results, on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from replygraph.llm import bpe, line_dedup, minhash, mixing, quality, simhash, tool_calls, toxicity, url_filter, vector_search

# Made-up texts: null, empty, blank, short, long, repeated, odd characters.
TEXTS = [None, "", " \n\t", "one", "one two", "a b c d e f g", "a b c d e f g", "É ß 日本 \x00 x y", "word " * 3000,
         "The <|endoftext|> of  double   spaces \n\n and it's the end "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", None if k == 3 else f"s{k % 2}", 0, "extra") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")


def test_fingerprints(spark, docs):
    rng = random.Random(1)
    words = [str(rng.random()) for _ in range(900)]
    made = docs.select("text").union(spark.createDataFrame([(" ".join(words[a:a + 600]),) for a in (0, 100)], "text string"))
    prints = [r.f for r in made.select(minhash.fingerprint(made.text).alias("f")).collect()]
    assert prints[0] == prints[1] == prints[2] and prints[5] == prints[6] and len({len(f) for f in prints}) == 1
    near = spark.createDataFrame([(prints[-1], prints[-2]), (prints[5], prints[6]), (prints[1], prints[8])], "a string, b string")
    found = [r.x for r in near.select(minhash.likeness(near.a, near.b).alias("x")).collect()]
    assert found[0] == pytest.approx(5 / 7, abs=0.15) and found[1] == 1 and found[2] < 0.2


def test_next_row_by_descending_id(spark):
    ids = [5, 1, 9, 40, 7, 2]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next for r in minhash.with_next(rows, "doc_id", {"text": "next"}).collect()}
    order = sorted(ids, reverse=True)
    assert got == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
    assert minhash.with_next(rows.limit(0), "doc_id", {"text": "next"}).count() == 0


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 4).tolist()) for i in range(300)] + [(900, None), (901, [1, None, 2, 3]), (902, [1, 2]), (None, [1, 1, 1, 1])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = sorted(tuple(r) for r in vector_search.top_matches(table, table.id % 20 == 0, k=7).collect())
    want = []
    for q, v in rows[:300:20]:
        best = sorted((-int(np.dot(v, w)), i) for i, w in rows[:300] if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == sorted(want)
    assert vector_search.top_matches(table.limit(0), table.id == 0).count() == 0


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block")]
    urls = [None, "", "no scheme", "http://", "http://com", "HTTP://A.EXAMPLE.com/en/x?y", "http://www.example.com/en/", "http://xexample.com/en/",
            "http://a.net/fr", "http://a.net/fr/?q=://b.com/", "http://.net/fr/a#b", "http://a.net/fr/?q=://b.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert tuple(r.judged) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_cascade_is_exact_on_its_universe(spark):
    keys = spark.range(20000).selectExpr("cast(id as string) as key")
    cascade = url_filter.Cascade(keys.where("key % 7 = 0"), keys)
    assert len(cascade.levels) > 1
    judged = keys.withColumn("bits", cascade.bits())
    assert judged.where(cascade.contains(judged.key, judged.bits) != (judged.key % 7 == 0)).count() == 0


def test_quality_agrees_with_labels(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    scored = table.select("doc_id", quality.QualityModel(table).score(table.text).alias("q"))
    rows = scored.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    assert ((rows.q >= quality.KEEP_FROM) == (rows.quality == 1)).mean() > 0.97


def test_boilerplate_lines(spark, docs):
    rows = [(k, f"menu\ntext {k}", "a") for k in range(20)] + [(20, "menu", "a"), (21, "menu\nother", "b"), (22, None, "b"), (23, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_boilerplate(table).collect()}
    assert got == {k: (f"text {k}", 1) for k in range(20)} | {20: ("menu", 0), 21: ("menu\nother", 0), 22: (None, 0), 23: ("", 0)}
    assert line_dedup.drop_boilerplate(docs).count() == len(TEXTS)


def test_boilerplate_lines_of_small_sites(spark):
    rows = [(k, f"menu\ntext {k}", "three") for k in range(3)] + [(k, f"copied\ntext {k}", "two") for k in (3, 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(table).collect()}
    assert got == {k: f"text {k}" for k in range(3)} | {k: f"copied\ntext {k}" for k in (3, 4)}


def test_bpe_equals_the_tokenizers_library(spark, docs):
    path = bpe.byte_bpe_file()
    library, rng = tokenizers.Tokenizer.from_file(path), random.Random(2)
    with open(path, encoding="utf-8") as f:
        own = bpe.Vocabulary(f.read())
    parts = ["a", "aa", "th", "ing", " ", "  ", "\n", "\t", "1", "é", "日", "!", "==", "\x1c", " ", "🙂", "'s", "\r\n", "<|endoftext|>", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)] + ["a" * 500, "ha" * 300, "xqz" * 90]
    packed = own.encode(texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert list(map(own.decode, packed)) == texts
    found = bpe.encode_documents(docs, path).select("text", bpe.token_array(bpe.F.col("tokens")).alias("ids")).collect()
    assert all(r.ids == library.encode(r.text or "", add_special_tokens=False).ids for r in found)


def test_tool_calls(spark):
    # Made-up calls: c needs b, b needs a; d and e need each other; f has no result.
    calls = [(1, 0, "a", None, "add", '{"y":2,"x":1}'), (1, 1, "b", "a", "add", '{"x":"1"}'), (1, 2, "c", "b", "add", "no json"),
             (2, 0, "d", "e", "add", '{"x":1}'), (2, 1, "e", "d", "add", '{"x":1}'), (3, 0, "f", None, "none", "{}"), (3, 1, None, None, "add", '{"x":1}')]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, needs string, tool string, arguments string"),
        spark.createDataFrame([(i, "ok") for i in "aabcdez"], "call_id string, content string"),
        spark.createDataFrame([("add", [("x", "integer", True), ("y", "number", False)])],
                              "tool string, parameters array<struct<name:string,kind:string,required:boolean>>"))
    got = {r.call_id: (r.depth, r.faults, r.line) for r in linked.collect()}
    assert got["a"] == (0, [], '{"arguments":{"x":1,"y":2},"id":"a","result":"ok","tool":"add"}')
    assert got["b"][:2] == (1, ["x is not of kind integer"]) and got["c"][:2] == (2, ["arguments are no JSON object"])
    assert got["d"][:2] == got["e"][:2] == (None, ["needs itself"]) and got["f"][1] == ["no result", "unknown tool"]
    assert got[None][1] == ["no id", "no result"]


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (k % 9), None if k % 4 == 3 else "abc"[k % 4]) for k in range(4000)]
    sized = mixing.sized_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    mixed = mixing.mix(sized, mixing.mixing_plan(sized, mixing.repeating_weights(sized))).select("source", "size", "mix.*").toPandas()
    for _, part in mixed.groupby("source", dropna=False):
        assert abs((part["size"] * part.copies).sum() - part.target.iloc[0]) <= 8 and part.copies.max() <= 3
    assert mixing.mix(sized.limit(0), mixing.mixing_plan(sized.limit(0), mixing.repeating_weights(sized))).count() == 0


def test_near_duplicates_equal_brute_force(spark, docs):
    base = [str(k) for k in range(60)]
    texts = TEXTS + [" ".join(base[:k] + ["x"] + base[k:]) for k in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint_of(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert {tuple(r) for r in simhash.near_duplicates(table).collect()} == {(k, f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, group))}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_labels(spark, sf001):
    found = toxicity.toxic_documents(spark, os.path.join(os.path.dirname(sf001), "sf0.1")).join(
        spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "labels.parquet")), "doc_id").where("held_out").toPandas()
    bad, good = found.score[found.toxic == 1].to_numpy(), found.score[found.toxic == 0].to_numpy()
    assert (bad[:, None] > good).mean() > 0.9


def test_pipeline(spark, docs, tmp_path):
    docs.drop("size").write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "source", "tokens", "n_tokens"] and encoded.where("n_tokens > 0").count() > 0
    docs.drop("size").limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
