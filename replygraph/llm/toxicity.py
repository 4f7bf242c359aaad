"""Toxicity scores from a string kernel that sees through gaps and inserted characters.

Two words are compared by the three-letter subsequences they share, where letters may be
apart by a few others and wider ones weigh less; ``^`` and ``$`` mark a word's ends. So a word with
an inserted letter stays close to the plain one. Before that, symbols within words go, repeated
letters become one, digits that stand for letters are read as these, and single letters in a row are joined.

The kernel is approximated by its values against landmarks (Nyström): the words that are most
typical of texts labelled toxic and stand in enough of them. A text is described by its closest word
to each landmark, and a linear support vector machine learns the label from that. Margins become
probabilities by a logistic fit at the labels' true proportions. Without toxic or clean examples, or
for empty and null texts, the same holds with no word close to any landmark.

The model is fitted on at most ``SAMPLE_ROWS`` labelled texts of each label; scoring reads
every word of every text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from replygraph.operators.iteration import materialize
from replygraph.sources.tables import read_table

SAMPLE_ROWS = 4000
LANDMARKS = 96
#: A landmark stands in three toxic texts at least, and is at least this share as typical as the most typical
#: word. Chance words of a few copied texts mostly aren't.
LEAST_TEXTS, LEAST_TYPICAL = 3, 0.05
REACH = 5
DECAY = 0.7
#: Kernel values up to the first are chance; from the second on a word counts as the landmark.
LEAST_KERNEL, FULL_KERNEL = 0.55, 0.7
TOXIC_FROM = 0.3
_CODES = 1 << 16
_KNOWN_WORDS = 400_000


# Digits that are written for letters.
_FOR_LETTERS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"})
# Single letters with gaps between them. Only places after a gap are tried, so a run's first letter may stand before the match.
_SPACED = re.compile(r"\s+\w(?:\s+\w)+\b")
_SINGLE = re.compile(r"\b\w$")
_REPEATED = re.compile(r"(.)\1+")


def _bare(word: str) -> str:
    """A word as it is compared, so that ``i.d.i.o.t``, ``iddiot`` and ``1diot`` spell like ``idiot``."""
    word = word if word.isalnum() else "".join(filter(str.isalnum, word))
    if not word.isalpha() and not word.isdigit():
        word = word.translate(_FOR_LETTERS)
    return _REPEATED.sub(r"\1", word)


def _words(text: str | None) -> set[str]:
    """The different words of a text in lower case, and those spelled out in single letters."""
    text = (text or "").lower()
    words = {*text.split()}
    for found in _SPACED.finditer(text):
        first = _SINGLE.search(text, max(found.start() - 2, 0), found.start())
        letters = (first[0] if first else "") + "".join(found[0].split())
        if len(letters) > 2:
            words.add(letters)
    return words


def _summed(table: np.ndarray, owner: np.ndarray, code: np.ndarray, weight: np.ndarray, at_once: int = 1 << 20):
    """The table's rows for each word's subsequences, weighted and summed up: words and their sums, some words at a time."""
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.append(starts[1:], owner.size)
    step = max(1, at_once // (table.shape[1] * 16))
    for lo in range(0, starts.size, step):
        a, b = starts[lo], ends[min(lo + step, starts.size) - 1]
        rows = table[code[a:b]]
        rows *= weight[a:b, None]
        yield owner[starts[lo:lo + step]], np.add.reduceat(rows, starts[lo:lo + step] - a)


class Kernel:
    """Normalised subsequence kernel of words against fixed landmarks."""

    def __init__(self, landmarks: tuple[str, ...]):
        self.size = len(landmarks)
        self.table, self.in_table = np.zeros((_CODES, self.size), np.float32), np.ones(_CODES, bool)
        owner, code, weight = self._subsequences([*map(_bare, landmarks)])
        np.add.at(self.table, (code, owner), weight)
        self.table /= np.maximum(np.linalg.norm(self.table, axis=0), 1e-9)
        self.in_table = self.table.any(1)
        # Landmarks side by side in the alphabet are alike, so a bound for several at once is close.
        self.bounds = [np.maximum.reduceat(self.table, np.arange(0, self.size, some), axis=1) for some in (self.size, 6)]
        self._forget()

    def _forget(self) -> None:
        """Start the known words anew; row 0 stands for words unlike any landmark."""
        self.seen: dict[str, int] = {}
        self.rows = [np.zeros((1, self.size), np.float32)]
        self.n_rows = 1

    def _subsequences(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bare word's number, code and weight of the subsequences that the table has, by word; repeats stay apart."""
        marked = ["^" + w + "$" for w in words]
        letters = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), "<u4")
        owner = np.repeat(np.arange(len(marked), dtype=np.int32), [len(w) for w in marked])
        found = []
        for last in range(2, REACH + 1):
            ends = letters[:-last] * np.uint32(2654435761) + letters[last:] * np.uint32(2246822519)
            same = owner[:-last] == owner[last:]
            for middle in range(1, last):
                code = (ends + letters[middle:middle - last] * np.uint32(3266489917)) * np.uint32(668265263) >> np.uint32(16)
                hit = np.flatnonzero(self.in_table[code] & same)
                found.append((owner[hit], code[hit], np.full(hit.size, DECAY ** (last - 2), np.float32)))
        owner, code, weight = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(owner, kind="stable")
        return owner[order], code[order], weight[order]

    def _learn(self, words: list[str]) -> None:
        """Remember each word's row of kernel values, row 0 for words unlike any landmark."""
        spelled: dict[str, list[str]] = {}
        for word in words:
            spelled.setdefault(_bare(word), []).append(word)
        bare = [*spelled]
        length = np.array([len(w) + 2 for w in bare])
        norm = np.sqrt(sum(np.maximum(length - last, 0) * (last - 1) * DECAY ** (2 * last - 4) for last in range(2, REACH + 1)))
        owner, code, weight = self._subsequences(bare)
        # Most words stay too far off even if each subsequence counts for the landmark where it weighs most.
        for bound in self.bounds:
            near = np.zeros(len(bare), bool)
            for some, values in _summed(bound, owner, code, weight):
                near[some] = (values > LEAST_KERNEL * norm[some, None]).any(1)
            owner, code, weight = (x[near[owner]] for x in (owner, code, weight))
        self.seen.update(dict.fromkeys(words, 0))
        for some, values in _summed(self.table, owner, code, weight):
            values = np.clip((values / norm[some, None] - LEAST_KERNEL) / (FULL_KERNEL - LEAST_KERNEL), 0, 1)
            close = values.any(1)
            self.rows.append(values[close])
            for row, word in enumerate(some[close], self.n_rows):
                self.seen.update(dict.fromkeys(spelled[bare[word]], row))
            self.n_rows += int(close.sum())

    def closest(self, texts: list[str | None]) -> np.ndarray:
        """For each text its highest kernel value against each landmark."""
        words = [_words(t) for t in texts]
        new = set().union(*words).difference(self.seen)
        if len(self.seen) + len(new) > _KNOWN_WORDS:
            self._forget()
            new = set().union(*words)
        if new:
            self._learn(list(new))
            self.rows = [np.concatenate(self.rows)]
        table = self.rows[0]
        return np.stack([table[[*{0, *map(self.seen.__getitem__, w)}]].max(0) for w in words])


@lru_cache(maxsize=2)
def _kernel(landmarks: tuple[str, ...]) -> Kernel:
    return Kernel(landmarks)


def _in_groups(kernel: Kernel, texts: pa.Array) -> np.ndarray:
    """Texts are worked off a few hundred at a time, which bounds the words held at once."""
    return np.concatenate([kernel.closest(texts[lo:lo + 500].to_pylist()) for lo in range(0, len(texts), 500)]
                          or [np.zeros((0, kernel.size))])


def typical_words(labelled: DataFrame, n: int = LANDMARKS) -> list[str]:
    """The words most over-represented in toxic texts, by a chi-squared statistic.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). Spellings that differ in symbols only count
    as one word, and so do those that are compared alike.
    """
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0) + 1, counts.get(0, 0) + 1
    words = labelled.select("toxic", F.explode(F.array_distinct(F.transform(
        F.split(F.lower("text"), r"\s+"), lambda w: F.regexp_replace(w, r"[^\p{L}\p{N}]", "")))).alias("word"))
    held = words.where((F.char_length("word") > 2) & (F.char_length("word") <= 40)).groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    excess = F.col("t") / toxic - F.col("c") / clean
    spread = (F.col("t") + F.col("c") + 1) / (toxic + clean)
    typical = (excess * excess / spread).alias("typical")
    best = held.where((F.col("t") >= LEAST_TEXTS) & (excess > 0)).select("word", typical).orderBy(F.desc("typical"), "word").limit(n).collect()
    return sorted({_bare(r["word"]) for r in best if r["typical"] >= LEAST_TYPICAL * best[0]["typical"]})


def _descend(x: np.ndarray, loss_slope, steps: int = 3000) -> np.ndarray:
    """Weights that minimise a convex loss, by gradient steps with momentum."""
    w = v = np.zeros(x.shape[1])
    rate = 1 / (2 * np.linalg.norm(x, 2) ** 2 + 1e-3)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - v)
        v, w = w, ahead - rate * loss_slope(ahead)
    return w


class ToxicityModel:
    """Landmarks, weights and the logistic fit, learned from ``text, toxic, share``.

    ``share`` is how many labelled texts a row stands for. With no toxic examples at all
    every score is 0.
    """

    def __init__(self, labelled: DataFrame, n_landmarks: int = LANDMARKS):
        labelled = materialize(labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"), "share"))
        self.landmarks = tuple(typical_words(labelled, n_landmarks)) or ("",)
        rows = labelled.select(self.closest(F.col("text")).alias("x"), "toxic", "share").toPandas()
        kernel = _kernel(self.landmarks)
        among = np.stack([kernel.closest([w])[0] for w in self.landmarks]).astype(np.float64)
        values, axes = np.linalg.eigh((among + among.T) / 2)
        self.to_features = axes / np.sqrt(np.maximum(values, 0.05))
        if not rows["toxic"].any():
            self.weights, self.fit = np.zeros(len(self.landmarks) + 1), (0.0, -np.inf)
            return
        x = np.column_stack([np.stack(rows["x"]) @ self.to_features, np.ones(len(rows))])
        y, share = np.where(rows["toxic"] == 1, 1.0, -1.0), rows["share"].to_numpy(np.float64)
        even = np.where(y > 0, 0.5 / (y > 0).mean(), 0.5 / max((y < 0).mean(), 1e-9))
        even /= even.max()
        # Squared hinge loss, both labels weighing the same.
        self.weights = _descend(x, lambda w: w * 0.5 - 2 * x.T @ (even * y * np.maximum(0, 1 - y * (x @ w))))
        margin = np.column_stack([x @ self.weights, np.ones(len(rows))])
        share /= share.max()
        self.fit = tuple(_descend(margin, lambda w: w * 1e-3 - margin.T @ (share * y / (1 + np.exp(y * (margin @ w))))))

    def closest(self, text: Column) -> Column:
        """A text column's highest kernel value against each landmark."""
        landmarks = self.landmarks

        @F.arrow_udf(ArrayType(FloatType()))
        def values(texts: pa.Array) -> pa.Array:
            return pa.array(list(_in_groups(_kernel(landmarks), texts).astype(np.float32)), pa.list_(pa.float32()))

        return values(text)

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text would be labelled toxic; null counts as empty."""
        landmarks, (slope, offset) = self.landmarks, self.fit
        weights, bias = self.to_features @ self.weights[:-1], self.weights[-1]

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            margin = _in_groups(_kernel(landmarks), texts) @ weights + bias
            return pa.array(1 / (1 + np.exp(-np.clip(slope * margin + offset, -500, 500))))

        return scores(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_label: int = SAMPLE_ROWS) -> DataFrame:
    """``text, toxic, share`` of at most ``rows_per_label`` labelled documents of each label."""
    totals = {r["toxic"]: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    parts = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label).select(
        "doc_id", "toxic", F.lit(n / min(n, rows_per_label)).alias("share")) for t, n in totals.items()]
    chosen = parts[0].union(parts[1]) if len(parts) == 2 else parts[0] if parts else labels.limit(0).select("doc_id", "toxic", F.lit(1.0).alias("share"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "share")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``; a quarter of the labels, chosen by id, is held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = ToxicityModel(labelled_sample(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
