"""Removal of passages that already stand earlier in a corpus, by prefix-free parsing.

A byte is removed if a string of ``SPAN`` bytes that covers it also starts earlier: in a
document of smaller id, or further up in the same one.

1. *Parse.* A rolling hash makes the lowest of the ``TRIGGER``-byte strings within every
   ``SPAN`` bytes a trigger. Neighbouring strings with the same trigger form a phrase, so equal
   passages are cut alike wherever they stand. Only phrases whose trigger occurs twice go on.
2. *Dictionary.* Of equal phrases only the first place is kept.
3. *Corpus order.* Different phrases with one trigger may still share strings. Each is taken
   with the bytes that follow it, and a suffix array over these puts equal strings side by side.
   As strings are compared to ``SPAN`` bytes only, the following bytes stand in for the
   order of the rest of the parse.

A trigger with very many different phrases, such as the end of a common line, is not given to
one task: its strings are compared by digest in an aggregation instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.operators.iteration import materialize
from replygraph.sources.tables import read_table

SPAN = 100
TRIGGER = 24
#: Bytes parsed at once, phrases ordered in one task, and phrases of one trigger above which it is split.
CHUNK_BYTES = 1 << 21
PHRASES_PER_TASK = 20_000
COMMON_TRIGGER = 2_000
_LOW = np.uint64(0xFFFFFFFF)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings from those of their first and last parts."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _windowed(values: np.ndarray, lengths: tuple[int, ...], combine) -> list[np.ndarray]:
    """``combine`` over the window at each position, for ascending window lengths, by doubling."""
    size, found = 1, []
    for n in lengths:
        while 2 * size <= n:
            values = combine(values[:-size], values[size:])
            size *= 2
        found.append(values if n == size else combine(values[:values.size - n + size], values[n - size:]))
    return found


def _bytes_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column's values one after another, and where each begins and the last ends."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = pc.fill_null(column, b"").cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _packed(tag, start, length):
    """Place of ``length`` neighbouring starts in a text, ordered by text and start."""
    return (tag << 40) | (start << 8) | length


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of ``doc, tag, text``: hashes of trigger and phrase, the document and the place."""
    for batch in batches:
        data, ends = _bytes_of(batch.column("text"))
        tags = batch.column("tag").to_numpy()
        for lo in range(0, data.size, CHUNK_BYTES):
            part = data[lo:lo + CHUNK_BYTES + SPAN - 1]
            if part.size < SPAN:
                continue
            marks, strings = _windowed(part.astype(np.uint64) + np.uint64(1), (TRIGGER, SPAN), _joined)
            (lowest,) = _windowed((marks & ~_LOW) | np.arange(marks.size, dtype=np.uint64), (SPAN - TRIGGER + 1,), np.minimum)
            trigger = (lowest & _LOW).astype(np.int64)
            # Strings that reach into the next document belong to no phrase.
            whole = np.ones(trigger.size + 2, bool)
            whole[[0, -1]] = False
            for end in ends[np.searchsorted(ends, lo, "right"):np.searchsorted(ends, lo + part.size, "left")] - lo:
                whole[max(end - SPAN + 2, 1):min(end + 1, trigger.size + 1)] = False
            turn = np.concatenate([[True], trigger[1:] != trigger[:-1], [True]])
            first = np.flatnonzero(whole[1:-1] & (turn[:-1] | ~whole[:-2]))
            last = np.flatnonzero(whole[1:-1] & (turn[1:] | ~whole[2:]))
            owner = np.searchsorted(ends, first + lo, "right") - 1
            length = last - first + 1
            phrase = _joined(_joined(strings[first], strings[last]), length.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks[trigger[first]].view(np.int64)), pa.array(phrase.view(np.int64)), batch.column("doc").take(pa.array(owner)),
                 pa.array(_packed(tags[owner], first + lo - ends[owner], length))], ["trigger", "phrase", "doc", "at"])


def _first_strings(phrases: pa.Table) -> pa.Table:
    """The places of ``doc, at, content`` at which a string stands that no earlier place has."""
    order = pc.sort_indices(phrases, sort_keys=[("doc", "ascending"), ("at", "ascending")], null_placement="at_start")
    phrases = phrases.take(order)
    data, ends = _bytes_of(phrases["content"])
    at = phrases["at"].to_numpy()
    length = at & 0xFF
    # Suffix array by prefix doubling, to SPAN bytes: ranks of 8, 16, 32 and 64 bytes, then of all.
    rank = data.astype(np.uint64)
    for size in (1, 2, 4):
        rank = rank[:-size] << np.uint64(8 * size) | rank[size:]
    size = 8
    while 2 * size <= SPAN:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        rank = rank[:-size] << np.uint64(32) | rank[size:]
        size *= 2
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    owner = np.repeat(np.arange(length.size), length)
    offset = np.arange(owner.size) - np.repeat(np.cumsum(length) - length, length)
    start = ends[owner] + offset
    first = np.zeros(owner.size, bool)
    first[np.unique(rank[start] << np.uint64(32) | rank[start + SPAN - size], return_index=True)[1]] = True
    begins = np.flatnonzero(first & ~(np.roll(first, 1) & (offset > 0)))
    stops = np.flatnonzero(first & ~(np.roll(first, -1) & (offset < length[owner] - 1)))
    places = (at[owner[begins]] & ~0xFF) + (offset[begins] << 8) + stops - begins + 1
    return pa.table({"doc": phrases["doc"].take(pa.array(owner[begins])), "at": places})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes covered by strings that are repeated and not the first of their kind."""
    for batch in batches:
        rows = []
        for text, *places in zip(*(batch.column(c).to_pylist() for c in ("text", "repeated", "first"))):
            if not places[0]:
                rows.append((text, 0, 0))
                continue
            data = np.frombuffer(text, np.uint8)
            change = np.zeros(data.size + 1, np.int64)
            for sign, at in zip((1, -1), places):
                at = np.unique(np.array(at or [], np.int64))
                start = at >> 8 & 0xFFFFFFFF
                np.add.at(change, start, sign)
                np.add.at(change, start + (at & 0xFF), -sign)
            later = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
            cover = np.zeros(data.size + 1, np.int64)
            np.add.at(cover, np.flatnonzero(np.diff(later) == 1), 1)
            np.add.at(cover, np.flatnonzero(np.diff(later) == -1) + SPAN - 1, -1)
            gone = np.cumsum(cover)[:-1] > 0
            rows.append((data[~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())))
        kept, removed, spans = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                          pa.array(kept, pa.binary())], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def _starts(at: Column) -> Column:
    return F.shiftright(at, 8).bitwiseAND(0xFFFFFFFF).cast("int")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes left.

    A null text is empty; texts shorter than ``SPAN`` bytes lose nothing. A null id comes before
    all others. Rows of one id and one text are one document, so each gets the same result;
    different texts under one id follow one another by their hash. ``kept`` may begin or end
    within a character of several bytes. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).bitwiseAND(0xFFFFF).alias("tag"), text.alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    phrases = texts.mapInArrow(_parse, f"trigger long, phrase long, doc {kind}, at long")
    # Written first, so that the join may split a trigger that very many phrases share.
    twice = materialize(phrases.groupBy("trigger").count().where("count > 1").select("trigger"))
    repeated = materialize(phrases.join(twice, "trigger", "left_semi"))

    # One column for both hashes: equal phrases are first combined where they are read.
    dictionary = materialize(repeated.groupBy(F.struct("trigger", "phrase").alias("phrase")).agg(F.min(F.struct("doc", "at")).alias("place"))
                             .select("phrase.trigger", "place.doc", "place.at"))
    entries = dictionary.groupBy("trigger").agg(F.count("*").alias("n_phrases"))
    entries = materialize(dictionary.join(entries, "trigger").select("trigger", "doc", "at", "n_phrases"))
    several = entries.where("n_phrases > 1").select("trigger", F.col("doc").alias("of"), "at", "n_phrases")
    length = F.col("at").bitwiseAND(0xFF).cast("int")
    found = texts.join(several, F.col("doc").eqNullSafe(F.col("of")) & (F.col("tag") == F.shiftright("at", 40)))
    found = materialize(found.select("trigger", "doc", "at", "n_phrases", F.substring("text", _starts(F.col("at")) + 1, length + SPAN - 1).alias("content")))

    tasks = found.count() // PHRASES_PER_TASK + 1
    ordered = found.where(F.col("n_phrases") <= COMMON_TRIGGER).groupBy(F.pmod(F.xxhash64("trigger"), F.lit(tasks)).alias("part"))
    ordered = ordered.applyInArrow(lambda t: _first_strings(t.select(["doc", "at", "content"])), f"doc {kind}, at long")
    single = found.where(F.col("n_phrases") > COMMON_TRIGGER).select("doc", "at", "content", F.explode(F.sequence(F.lit(0), length - 1)).alias("k"))
    place = F.col("at") - length + F.shiftleft(F.col("k").cast("long"), 8) + 1
    single = single.groupBy(F.unhex(F.md5(F.substring("content", F.col("k") + 1, SPAN)))).agg(F.min(F.struct("doc", place.alias("at"))).alias("place"))
    first = entries.where("n_phrases = 1").select("doc", "at").union(ordered).union(single.select("place.*"))

    places = repeated.select("doc", "at", F.lit(False).alias("is_first")).union(first.withColumn("is_first", F.lit(True)))
    places = places.groupBy(F.col("doc").alias("of"), F.shiftright("at", 40).alias("of_tag")).agg(
        F.collect_list(F.when(~F.col("is_first"), F.col("at"))).alias("repeated"), F.collect_list(F.when(F.col("is_first"), F.col("at"))).alias("first"))
    marked = texts.join(places, F.col("doc").eqNullSafe(F.col("of")) & (F.col("tag") == F.col("of_tag")), "left")
    marked = marked.select("doc", F.octet_length("text").cast("long").alias("n_bytes"), "text", "repeated", "first")
    return marked.mapInArrow(_cut, f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("doc", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from each of ``documents``, with a digest of the bytes left."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
