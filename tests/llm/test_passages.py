"""Removal of repeated passages against a plain scan over all strings of 100 bytes."""

from __future__ import annotations

import random

import pytest

from replygraph.llm import passages


def plain_removal(rows):
    """Per id the bytes left, the number removed and the removed runs, by remembering every string."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - passages.SPAN + 1):
            string = data[i:i + passages.SPAN]
            if string in seen:
                gone[i:i + passages.SPAN] = b"\1" * passages.SPAN
            seen.add(string)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out[doc] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def removal(spark, rows):
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, tag string").repartition(3)
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.without_repeats(docs).collect()}


@pytest.fixture(scope="module")
def made_rows():
    """Made-up texts that share whole and cut passages, with blank, short and periodic ones."""
    rng = random.Random(1)
    shared = ["".join(rng.choice("abcdefgh é") for _ in range(rng.randint(90, 260))) for _ in range(12)]

    def piece():
        kind = rng.randrange(3)
        whole = rng.choice(shared)
        return whole if kind == 0 else whole[rng.randint(0, 80):] if kind == 1 else "".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 120)))

    rows = [(i * 3 - 50, "".join(piece() for _ in range(rng.randint(0, 6)))) for i in range(200)]
    odd = [None, "", "a" * 500, "ab" * 300, "a" * 99, "a" * 100, "abc" * 1000 + "x" + "abc" * 50]
    return rows + [(None, shared[0] + shared[1])] + list(enumerate(odd, 5000))


@pytest.mark.parametrize("common,chunk", [(2000, 1 << 21), (3, 700)])
def test_equals_plain_scan(spark, made_rows, monkeypatch, common, chunk):
    monkeypatch.setattr(passages, "COMMON_TRIGGER", common)
    monkeypatch.setattr(passages, "CHUNK_BYTES", chunk)
    assert removal(spark, made_rows) == plain_removal(made_rows)


def test_repeated_rows_are_one_document(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(7, text), (7, text), (8, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in passages.without_repeats(docs).collect()) == [(7, 0), (7, 0), (8, len(text))]


def test_no_documents(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
