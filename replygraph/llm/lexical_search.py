"""Ranked search for terms, over posting lists cut into blocks of similar documents.

Documents are searched in parts, one Arrow batch at a time. In each part every query term's
posting list is clustered by document similarity, and each block of the list is summed up by its
coordinatewise maximum: no document in the block adds more to any term. The sum of a summary over an
item's terms therefore bounds the scores in the block, which is skipped only if that bound is below
the item's tenth best score so far. All other documents are scored exactly.

A term is a run of letters and digits; every character beyond ASCII counts as one, and only A to Z are
lower-cased. With N documents that have terms, L terms in all, n terms in a document, ``df`` documents with
a term and ``tf`` occurrences in the document, a term adds ``w * (10^9 tf // (1000 tf + 8 m))``, where
``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and ``m = 10 + 90 n N // L``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replygraph.operators.iteration import materialize_observed
from replygraph.sources.tables import read_table

BEST = 10
#: Documents to a block, and queries searched for at once: their terms are held in every task.
BLOCK = 64
ITEMS_AT_ONCE = 1000
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; null has none."""
    return (text or "").encode().translate(_TO_WORDS).split()


class Part:
    """Some documents' terms, each with what it adds to a score, in order of the documents' ids."""

    def __init__(self, term_ids: pa.Array, adds: np.ndarray, n_terms: int):
        sizes = pc.list_value_length(term_ids).to_numpy(zero_copy_only=False)
        self.n_docs, self.n_terms = sizes.size, n_terms
        self.term, self.adds = term_ids.flatten().to_numpy(), adds
        self.doc = np.repeat(np.arange(sizes.size), sizes)
        self.sizes, self.begin = sizes, np.cumsum(sizes) - sizes
        # A short random image of each document tells similar ones apart from others.
        image = np.zeros((sizes.size, 16))
        np.add.at(image, self.doc, np.random.default_rng(0).choice([-1.0, 1.0], (n_terms, 16))[self.term] * adds[:, None])
        self.image = image / np.maximum(np.linalg.norm(image, axis=1, keepdims=True), 1e-9)
        by_term = np.argsort(self.term, kind="stable")
        self.lists = np.split(self.doc[by_term], np.cumsum(np.bincount(self.term, minlength=n_terms))[:-1])

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` each of their terms belongs to, and where it is."""
        sizes = self.sizes[docs]
        owner = np.repeat(np.arange(docs.size), sizes)
        return owner, np.arange(owner.size) + np.repeat(self.begin[docs] - np.cumsum(sizes) + sizes, sizes)

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` for an item, given which terms it wants."""
        owner, at = self.entries(docs)
        return np.bincount(owner, np.where(wanted[self.term[at]], self.adds[at], 0), docs.size)

    def blocks(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each document of a posting list, and each block's highest addition per term."""
        centres = self.image[docs[::BLOCK]]
        _, block = np.unique((self.image[docs] @ centres.T).argmax(1), return_inverse=True)
        owner, at = self.entries(docs)
        summary = np.zeros((block.max() + 1) * self.n_terms)
        np.maximum.at(summary, block[owner] * self.n_terms + self.term[at], self.adds[at])
        return block, summary.reshape(-1, self.n_terms)


def search(part: Part, wanted: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each item's best documents of a part with their scores; ``least`` holds the items' tenth best scores
    so far and is raised. ``wanted`` says which terms (columns) each item (row) has."""
    chosen = np.zeros((len(wanted), part.n_docs), bool)
    short = np.array([0 < docs.size <= BLOCK for docs in part.lists])
    for item, has in enumerate(wanted):  # Rare terms first: their documents tell what a good score is.
        rare = np.flatnonzero(has & short)
        if rare.size:
            chosen[item, np.concatenate([part.lists[t] for t in rare])] = True
            scores = part.scores(np.flatnonzero(chosen[item]), has)
            if scores.size >= BEST:
                least[item] = max(least[item], np.partition(scores, -BEST)[-BEST])
    for term, docs in enumerate(part.lists):
        items = np.flatnonzero(wanted[:, term])
        if docs.size > BLOCK and items.size:
            block, summary = part.blocks(docs)
            possible = summary @ wanted[items].T.astype(float) >= least[items]
            chosen[items[:, None], docs] |= possible[block].T
    for item, has in enumerate(wanted):
        docs = np.flatnonzero(chosen[item])
        scores = part.scores(docs, has)
        best = np.lexsort((docs, -scores))[:BEST]
        if best.size == BEST:
            least[item] = max(least[item], scores[best[-1]])
        best = best[(scores[best] > 0) & (scores[best] >= least[item])]
        yield item, docs[best], scores[best]


def _search_items(docs: DataFrame, items: pa.Table) -> DataFrame:
    """``item, doc, score``: at least the ten best documents of each item, whose texts are in a list."""
    item_terms = [set().union(*map(terms, texts)) for texts in items["texts"].to_pylist()]
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*item_terms)))}
    wanted = np.zeros((len(item_terms), len(vocabulary)), bool)
    for k, found in enumerate(item_terms):
        wanted[k, [vocabulary[t] for t in found]] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, times = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                ids.append(list(held))
                times.append(list(held.values()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int32()))], ["doc", "n", "ids", "times"])

    kind = docs.schema["doc"].dataType.simpleString()
    counted, corpus = materialize_observed(docs.mapInArrow(count, f"doc {kind}, n long, ids array<int>, times array<int>"),
                                           docs=F.count_if(F.col("n") > 0), terms=F.sum("n"))
    n_docs, all_terms = corpus["docs"], corpus["terms"]
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for row in counted.select(F.explode("ids").alias("id")).groupBy("id").count().collect():  # One row per query term.
        weights[row["id"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(len(wanted))
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("doc"), null_placement="at_start"))
            ids, n = batch.column("ids"), batch.column("n").to_numpy()
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            length = np.repeat(10 + 90 * n * n_docs // all_terms, pc.list_value_length(ids).to_numpy(zero_copy_only=False))
            adds = weights[ids.flatten().to_numpy()] * (1_000_000_000 * times // (1000 * times + 8 * length))
            found = list(search(Part(ids, adds.astype(float), len(vocabulary)), wanted, least))
            item, doc, score = (np.concatenate(x) for x in zip(*((np.full(d.size, i), d, s) for i, d, s in found)))
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), batch.column("doc").take(pa.array(doc, pa.int64())),
                                              pa.array(score.astype(np.int64))], ["item", "doc", "score"])

    found = counted.where("size(ids) > 0").select("doc", "n", "ids", "times").mapInArrow(best, f"item int, doc {kind}, score long")
    names = docs.sparkSession.createDataFrame(items.select(["id"]).append_column("item", pa.array(range(len(items)), pa.int32())))
    return found.join(F.broadcast(names), "item").select("id", "doc", "score")


def best_documents(docs: DataFrame, items: DataFrame, doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ten highest-scoring documents with a score above 0.

    Equal scores rank by ascending document id. Items that share an id are one item with the
    terms of all their texts. Null and empty texts have no terms, so they neither find nor are found.
    Of rows that share a document id each may be ranked. Without documents or items the result is empty.
    """
    docs = docs.select(F.col(doc_col).alias("doc"), F.col(text_col).alias("text"))
    items = items.groupBy(F.col(item_col).alias("id")).agg(F.collect_list(text_col).alias("texts"))
    parts = items.count() // ITEMS_AT_ONCE + 1
    some = [items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == k).toArrow() for k in range(parts)]
    found = reduce(DataFrame.union, [_search_items(docs, t) for t in some if len(t)] or [items.crossJoin(docs.limit(0)).select("id", "doc", F.lit(0).cast("long"))])
    found = found.toDF("id", "doc", "score")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= BEST).select(
        F.col("id").alias(item_col), "rank", F.col("doc").alias(doc_col), "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten of ``documents`` that share most with each text of ``benchmark``."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
