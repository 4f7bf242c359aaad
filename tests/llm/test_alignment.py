"""Token groups and links against a plain comparison of every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
import tokenizers

from replygraph.llm import alignment

# Made-up texts: null, empty, blank, odd characters, special tokens' strings, repeated and long ones.
TEXTS = [None, "", " ", "\n\t x", "one two three", "one two three", "It's <|endoftext|> or <s> text", "É ß 日本 \x00 🙂 x▁y", "word " * 2000,
         "thequick  brown\r\nfox1234 jumps", "a" * 3000]


def plain_alignment(texts):
    """Every pair of overlapping tokens by comparing their byte ranges, group by group."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The printable stand-ins of byte-level vocabularies: printable bytes as they are, the others from U+0100.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}

    def spans(tokens):
        end, out = 0, []
        for token, data in tokens:
            out.append((token, end, end + len(data)))
            end += len(data)
        return out, b"".join(data for _, data in tokens)

    rows = []
    for text in texts:
        whole = " " + (text or "")
        a, a_text = spans([(i, bytes(byte_of[c] for c in a_side.id_to_token(i))) for i in a_side.encode(whole, add_special_tokens=False).ids])
        names = [(i, b_side.id_to_piece(i)) for i in b_side.encode(text or "")]
        b, b_text = spans([(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i, p in names])
        if not text or a_text != whole.encode() or b_text != whole.encode():
            rows.append(([], [], [], []))
            continue
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([i for i, _, e in a if lo < e <= hi], [i for i, _, e in b if lo < e <= hi]) for lo, hi in zip([0] + cuts, cuts)]
        starts = {}
        for j, s, e in b:
            for k in range(s, e):
                starts[k] = (j, s)
        links = [(i, j) for i, s, e in a for j, _ in dict.fromkeys((starts[k] for k in range(s, e)))]
        rows.append((a, b, groups, links))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    for a, b, groups, links in rows:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if a else "")


def aligned_rows(spark, folder, rows):
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, pairs int").write.parquet(f"{folder}/documents.parquet")
    return sorted(tuple(r) for r in alignment.document_alignments(spark, str(folder)).collect())


def test_equals_plain_comparison(spark, tmp_path):
    assert aligned_rows(spark, tmp_path, enumerate(TEXTS)) == [(k, *row) for k, row in enumerate(plain_alignment(TEXTS))]


def test_no_documents(spark, tmp_path):
    assert aligned_rows(spark, tmp_path, []) == []


def test_rows_of_one_id_stay_apart(spark, tmp_path):
    found = aligned_rows(spark, tmp_path, [(1, "some words"), (1, "some words"), (1, "others")])
    assert found == sorted((1, *row) for row in plain_alignment(["some words", "some words", "others"]))
