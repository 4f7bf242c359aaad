"""SimHash near-duplicate groups: documents linked by fingerprints a few bits apart.

A fingerprint has one bit per position that is set in more than half of the
text's shingle hashes. Two fingerprints within ``max_distance`` bits are linked
and the linked documents form groups.

Finding the links takes four steps, none of which lists all pairs of a group:

1. Equal fingerprints are one node, however many documents share it.
2. The 64 bits are cut into ``max_distance + 3`` blocks. Fingerprints within the
   distance agree on at least three blocks, so every link lies inside a bucket of
   equal block triples. Buckets above ``BUCKET_ROWS`` are cut into cells that
   together hold every pair.
3. In a bucket, a table of distances to many reference fingerprints discards
   pairs: distances of linked fingerprints to any reference differ by no more
   than their own. Survivors are verified on their bits.
4. A bucket returns only links that join groups not joined yet, at most one per
   member, and connected components merge them across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from replygraph.operators.iteration import materialize
from replygraph.operators.summary import connected_components
from replygraph.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
AGREEING_BLOCKS = 3
BUCKET_ROWS = 4096
REFERENCES = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
_COUNTED_AT_ONCE = 50_000


def _shingle_hashes(text: str, shingle_words: int) -> Iterator[int]:
    words = text.encode().lower().split()
    if not words:
        return iter(())
    width = min(shingle_words, len(words))
    shingles = zip(*(islice(words, k, None) for k in range(width)))
    return (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles)


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text; null and wordless texts have 0."""
    hashes, total, ones = _shingle_hashes(text or "", shingle_words), 0, np.zeros(64, np.int64)
    while (part := np.fromiter(islice(hashes, _COUNTED_AT_ONCE), np.uint64)).size:
        total += part.size
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [fingerprint_of(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints(text)


def _block_keys(fp: Column, max_distance: int) -> Column:
    """One key per choice of agreeing blocks, the choice's number in the top bits."""
    n_blocks = max_distance + AGREEING_BLOCKS
    edges = [64 * k // n_blocks for k in range(n_blocks + 1)]
    blocks = [(F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)), hi - lo)
              for lo, hi in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(blocks, AGREEING_BLOCKS)):
        key = F.lit(number).cast("long")
        for bits, width in chosen:
            key = F.shiftleft(key, width).bitwiseOR(bits)
        keys.append(key)
    return F.array(*keys)


def _joining_pairs(run: np.ndarray, fp: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Positions of linked pairs that connect each run's groups; runs lie side by side."""
    table = np.bitwise_count(fp[:, None] ^ REFERENCES).astype(np.int8)
    root, pairs = np.arange(fp.size), []
    left, step = np.arange(fp.size), 0
    while left.size:
        step += 1
        left = left[left + step < fp.size]
        left = left[run[left] == run[left + step]]
        near = left[root[left] != root[left + step]]
        for distances in table.T:
            near = near[np.abs(distances[near] - distances[near + step]) <= max_distance]
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= max_distance]
        for a in near.tolist():
            ends = [a, a + step]
            for k in (0, 1):
                while root[ends[k]] != ends[k]:
                    ends[k] = root[ends[k]]
            if ends[0] != ends[1]:
                root[max(ends)] = min(ends)
                pairs.append((a, a + step))
        while near.size and (root[root] != root).any():
            root = root[root]
    return pairs


def _bucket_links(max_distance: int):
    """Joining links of buckets, from rows ``key, cell, fp`` sorted by bucket."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(key, cell, fp):
            new = (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])
            pairs = _joining_pairs(np.concatenate([[0], np.cumsum(new)]), fp.view(np.uint64), max_distance)
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(fp[a]), pa.array(fp[b])], names=["u", "v"])

        open_rows = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([old, new.to_numpy()]) for old, new in zip(open_rows, batch.columns)]
            if not rows[0].size:
                continue
            last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            start = int(np.argmax(last))  # the last bucket may go on in the next batch
            if start:
                yield found(*(r[:start] for r in rows))
            open_rows = [r[start:] for r in rows]
        if open_rows[0].size:
            yield found(*open_rows)

    return links


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``u, v`` that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one distinct column ``fp``. Every two fingerprints within the
    distance are connected by returned links, though not each by a link of its own.
    """
    keyed = fingerprints.select("fp", F.explode(_block_keys(F.col("fp"), max_distance)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BUCKET_ROWS)
    own = F.pmod(F.xxhash64("fp"), parts)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1),
                        lambda other: F.least(own, other) * parts + F.greatest(own, other))
    # Spark sizes ``keyed`` by the fingerprints before they were exploded and would broadcast all of it.
    rows = keyed.join(shared.hint("merge"), "key").select("key", F.explode(cells).alias("cell"), "fp")
    return (rows.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(_bucket_links(max_distance), "u long, v long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row ``doc_id, fingerprint, component_id`` per row of ``docs``.

    ``component_id`` is the smallest id that links reach. Null and wordless texts have
    fingerprint zero and are linked like any other. A row without an id belongs to its
    group but never names it; a group without any id has a null component. Repeated
    rows are kept, an empty table gives no rows, and other columns are ignored.
    """
    printed = materialize(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    nodes = materialize(printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    found = materialize(fingerprint_links(nodes.select("fp"), max_distance))
    groups = connected_components(found.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    named = nodes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(ids, "component").select("fp", "component_id")
    return printed.join(members, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
