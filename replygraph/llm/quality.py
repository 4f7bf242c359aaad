"""Text quality without hand-made labels: heuristic labellers, weighed by agreement.

Each labeller flags texts for one kind of damage and keeps silent otherwise. Expectation
maximisation over the counts of all flag combinations estimates how often each labeller hits
damaged and sound texts, and so the probability that a text with given flags is sound. These
probabilities train a linear scorer on hashed character trigrams and flags, which also
grades texts that no labeller flags. It is fitted on about ``SAMPLE_ROWS`` texts; the
labellers' accuracies are estimated on all.
"""

from __future__ import annotations

from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from replygraph.operators.iteration import materialize
from replygraph.sources.tables import read_table

SAMPLE_ROWS = 4000
TRIGRAM_BUCKETS = 1 << 10
KEEP_FROM = 0.5
# A labeller is written to hit at most this share of sound texts.
MOST_FALSE_FLAGS = 0.005


LABELLERS = ("symbols", "symbol_runs", "lone_symbols", "shouting", "echoes", "no_words")
BUCKETS = TRIGRAM_BUCKETS + (1 << len(LABELLERS))
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_SYMBOL = np.isin(_BYTES, list(b"%#*&$|<>{}=~^@\\"))
# Neither white space nor part of a letter or digit.
_MARK = ~(_UPPER | _LOWER | _SPACE | (_BYTES >= 128) | (_BYTES >= 48) & (_BYTES <= 57))


def flags_of(text: str) -> int:
    """What each of ``LABELLERS`` says of a text, as the bits of one integer."""
    raw = np.frombuffer(f" {text} ".encode(), np.uint8)
    space, mark = _SPACE[raw], _MARK[raw]
    words = text.split()
    n, several = max(1, len(words)), len(words) >= 5
    upper, lower = np.count_nonzero(_UPPER[raw]), np.count_nonzero(_LOWER[raw])
    ends = np.flatnonzero(~space[1:-1] & space[2:]) + 1
    runs = np.count_nonzero(mark[ends] & mark[ends - 1])
    plain = np.cumsum(~(mark | space))
    lone = np.count_nonzero(np.diff(plain[ends], prepend=0) == 0)
    says = (
        np.count_nonzero(_SYMBOL[raw]) > 0.2 * n + 3,
        several and runs > 0.15 * n,
        several and lone > 0.1 * n,
        several and upper > lower,
        several and sum(map(eq, words, islice(words, 1, None))) > 0.15 * n,
        plain[-1] == 0,
    )
    return sum(1 << k for k, said in enumerate(says) if said)


def flags(text: Column) -> Column:
    """``flags_of`` a text column."""

    @F.arrow_udf("int")
    def said(texts: pa.Array) -> pa.Array:
        return pa.array([flags_of(t.as_py()) for t in texts], pa.int32())

    return said(text)


def soundness_by_flags(counts: dict[int, int], n_labellers: int, rounds: int = 200) -> np.ndarray:
    """The probability that a text is sound, for every combination of flags.

    ``counts`` has the number of texts by combination. Damage comes in kinds, to begin with one
    per labeller, as a text full of symbols says nothing about repetition. Within a kind, and
    within sound texts, labellers are taken to flag independently.
    """
    said = (np.arange(1 << n_labellers)[:, None] >> np.arange(n_labellers) & 1).astype(bool)
    n = np.array([counts.get(k, 0) for k in range(1 << n_labellers)], np.float64)
    # The first row is for sound texts, the others are for kinds of damage.
    share = np.array([0.9] + [0.1 / n_labellers] * n_labellers)
    flags = np.vstack([np.full(n_labellers, MOST_FALSE_FLAGS), np.eye(n_labellers) * 0.88 + 0.02])
    for _ in range(rounds):
        like = share[:, None] * np.where(said, flags[:, None], 1 - flags[:, None]).prod(2)
        belongs = like / like.sum(0)
        texts = belongs * n
        share = (texts.sum(1) + 0.1) / (n.sum() + 0.1 * len(share))
        flags = np.clip((texts @ said + 0.1) / (texts.sum(1)[:, None] + 0.2), 1e-6, 0.98)
        flags[0] = np.minimum(flags[0], MOST_FALSE_FLAGS)
        flags[1:] = np.maximum(flags[1:], np.eye(n_labellers) * 0.5)
    return belongs[0]


def _features(text: str) -> np.ndarray:
    """Hashed trigram shares of a text's bytes, and its flags in the last buckets."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    row = np.zeros(BUCKETS, np.float32)
    if raw.size > 2:
        at = (raw[:-2] * np.uint32(2654435761) + raw[1:-1] * np.uint32(2246822519) + raw[2:] * np.uint32(3266489917)) >> np.uint32(22)
        row[:TRIGRAM_BUCKETS] = np.bincount(at, minlength=TRIGRAM_BUCKETS) * (20 / at.size)
    row[TRIGRAM_BUCKETS + flags_of(text)] = 1
    return row


class QualityModel:
    """Labeller accuracies from all of ``docs`` and a scorer from a sample of them."""

    def __init__(self, docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS):
        text = F.coalesce(F.col(text_col), F.lit(""))
        flagged = materialize(docs.select(flags(text).alias("flags")))
        counts = {r["flags"]: r["count"] for r in flagged.groupBy("flags").count().collect()}
        self.sound = soundness_by_flags(counts, len(LABELLERS))
        # Every text has a fixed chance to be in the sample.
        part = min(1.0, sample_rows / max(1, sum(counts.values())))
        sample = docs.select(text.alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(part * 1_000_000) + 1)

        @F.arrow_udf(ArrayType(FloatType()))
        def features(texts: pa.Array) -> pa.Array:
            return pa.array([_features(t.as_py()) for t in texts], pa.list_(pa.float32()))

        # Copies of one text teach nothing new, and there may be very many.
        rows = sample.distinct().limit(2 * sample_rows).select(
            features(F.col("text")).alias("x"), flags(F.col("text")).alias("flags")).toPandas()
        self.weights = np.zeros(BUCKETS + 1)
        if len(rows):
            x = np.column_stack([np.stack(rows["x"]), np.ones(len(rows), np.float32)])
            self.weights = self._fit(x, self.sound[rows["flags"].to_numpy()])

    @staticmethod
    def _fit(x: np.ndarray, sound: np.ndarray, steps: int = 300) -> np.ndarray:
        """Logistic regression on probabilities, by gradient steps with momentum."""
        w = v = np.zeros(x.shape[1], np.float32)
        top = np.ones(x.shape[1], np.float32)
        for _ in range(20):
            top = x.T @ (x @ (top / np.linalg.norm(top)))
        rate = 4 / np.linalg.norm(top)
        for k in range(steps):
            ahead = (w + k / (k + 3) * (w - v)).astype(np.float32)
            # In single precision throughout, or every step would copy the whole matrix.
            slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - sound).astype(np.float32) + 1e-3 * ahead
            v, w = w, (ahead - rate * slope).astype(np.float32)
        return w

    def score(self, text: Column) -> Column:
        """The probability that a text is sound; null counts as the empty text."""
        weights = self.weights

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            margin = [_features(t.as_py()) @ weights[:-1] + weights[-1] for t in texts]
            return pa.array(1 / (1 + np.exp(-np.array(margin, np.float64))))

        return scores(F.coalesce(text, F.lit("")))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all ``documents`` and whether it suffices to keep them."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", QualityModel(docs).score(F.col("text")).alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= KEEP_FROM)
