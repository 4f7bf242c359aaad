"""Alignment of two tokenizers' ids over the same texts.

A byte-level BPE vocabulary (A) and a sentence-piece model (B) cut one text differently. Where
tokens of both end at the same byte, the text can be cut into groups that stand for the same
bytes. Per text, a dictionary from each token's end to its place is made for A and for B; the ends
in both, sorted, cut the two lists of ids. Within a group every overlapping pair of tokens is a
link. How many documents hold a pair of ids linked tells which ids stand for each other.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replygraph.operators.iteration import materialize, materialize_observed, sized_broadcast
from replygraph.sources.tables import read_table

#: How byte-level BPE splits a text into the words that it encodes one by one.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts aligned between two batches of results.
TEXTS_AT_ONCE = 200


def _decimals(n: int, width: int) -> np.ndarray:
    """Each of 0 to n - 1 in decimal, filled up with zero bytes to one less than ``width``, and a comma."""
    return np.array([str(i).ljust(width - 1, "\0") + "," for i in range(n)], f"S{width}").view(np.uint8).reshape(n, width)


class Aligner:
    """Both vocabularies with the bytes of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes):
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_size = max(known.values()) + 1
        self.b_size = self.b.vocab_size()
        names = map(self.b.id_to_piece, range(self.b_size))
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.a_length = np.zeros(self.a_size, np.int64)
        self.a_length[list(known.values())] = [len(token) for token in known]
        self.b_length = np.array([len(token) for token in self.b_bytes])
        width = len(str(max(self.a_size, self.b_size))) + 1
        self.a_digits, self.b_digits = _decimals(self.a_size, width), _decimals(self.b_size, width)

    def align(self, text: str, b_ids: list[int]) -> tuple:
        """Numbers of tokens, groups and links, the groups, and the linked id pairs with how often each occurs."""
        whole = (" " + text).encode()
        a, b = np.array(self.a.encode_ordinary(" " + text)), np.array(b_ids)
        a_ends = self.a_length[a].cumsum()
        # A has a token for every byte, so it always spells a text out; B may fold characters.
        if not text or b"".join(map(self.b_bytes.__getitem__, b_ids)) != whole:
            return 0, 0, 0, 0, "", [], []
        b_ends = self.b_length[b].cumsum()
        a_at, b_at = (dict(zip(ends.tolist(), range(ends.size))) for ends in (a_ends, b_ends))
        common = sorted(a_at.keys() & b_at.keys())
        a_last, b_last = (np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (a_at, b_at))
        # A group's tokens are linked step by step: each step goes to the next end of either list.
        steps = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        steps = steps[np.diff(steps, prepend=0) > 0]
        pairs = a[np.searchsorted(a_ends, steps)] * self.b_size + b[np.searchsorted(b_ends, steps)]
        return a.size, b.size, len(common), steps.size, self._written(a, b, a_last, b_last), *np.unique(pairs, return_counts=True)

    def _written(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        a_to = np.arange(a.size) + np.repeat(b_last + 1 - b_sizes, a_sizes)
        b_to = np.arange(b.size) + np.repeat(a_last + 1, b_sizes)
        letters = np.empty((a.size + b.size, self.a_digits.shape[1]), np.uint8)
        letters[a_to], letters[b_to] = self.a_digits[a], self.b_digits[b]
        letters[a_to[a_last], -1] = ord("|")
        letters[b_to[b_last], -1] = ord(";")
        return letters[letters > 0][:-1].tobytes().decode()


@lru_cache(maxsize=2)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def _contents(spark: SparkSession, *files: str):
    """The vocabulary files, a few MB, for every task."""
    found = []
    for file in files:
        with open(file, "rb") as f:
            found.append(f.read())
    return spark.sparkContext.broadcast(tuple(found))


def aligned(docs: DataFrame, ranks_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_a, n_b, n_groups, n_links``, the ``groups`` written as ``a1,a2|b1;a3|b2,b3``, and the
    linked ``pairs`` (A's id times B's size plus B's id) with the ``times`` each occurs.

    Special tokens' strings are plain text. Null and empty texts have no tokens, and neither have
    texts that the ids of either side don't spell out byte by byte.
    """
    files = _contents(docs.sparkSession, ranks_file, pieces_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _aligner(*files.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(lo, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = zip(*(both.align(t, ids) for t, ids in zip(texts, both.b.encode(texts, num_threads=1))))
                kinds = (pa.int64(),) * 4 + (pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc"), *(pa.array(list(r), k) for r, k in zip(rows, kinds))],
                                                 ["doc", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    made = texts.mapInArrow(align, f"doc {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")
    return made.withColumnRenamed("doc", id_col)


def linked_documents(pairs: DataFrame, b_size: int) -> DataFrame:
    """``pair, n_docs, is_best``: in how many rows' ``pairs`` each occurs, and whether none of the same A id has more."""
    counts = pairs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    # At most as many rows per A id as B has ids.
    best = F.max("n_docs").over(Window.partitionBy(F.expr(f"pair div {b_size}")))
    return counts.withColumn("is_best", F.col("n_docs") == best)


def document_alignments(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the two public vocabularies align on each of ``documents``, and how usual its links are in the corpus."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    found = aligned(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    facts = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    found = materialize(found.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).select(*facts, "pairs", "times"))

    counts, size = materialize_observed(
        linked_documents(found, sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size()), n=F.count(F.lit(1)))
    links = found.select(*facts, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link")).select(*facts, "link.*")
    links = links.join(sized_broadcast(counts, size["n"]), links.pairs == counts.pair, "left")
    return links.groupBy(*facts).agg(
        F.coalesce(F.sum(F.when(F.col("is_best"), F.col("times"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("n_docs")), F.lit(0)).alias("count_sum"),
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
