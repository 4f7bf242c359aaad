"""Document fingerprints by one-permutation MinHash, in built-in column functions only.

A text's shingles are hashed once. The top bits of a hash choose one of ``BINS`` bins and
every bin keeps its smallest hash. An empty bin copies from a filled one found by hashing the
empty bin's number, so each empty bin draws its source independently and two texts with
the same filled bins draw alike (optimal densification). Only ``DIGIT_BITS`` low bits per
bin are stored, one hexadecimal digit per bin; ``likeness`` corrects for
digits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replygraph.sources.tables import read_table

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
DIGIT_BITS = 4
DRAWS = 12
WHITE_SPACE = r"[\x20\x09-\x0D]+"




def _empty() -> Column:
    """The largest hash of each bin, in the order of signed 64-bit integers."""
    return F.array(*[F.lit(((b + 1 - BINS // 2) << (64 - BIN_BITS)) - 1) for b in range(BINS)])


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - shingle_words)
        return F.when(F.size(h) < shingle_words, F.array(F.xxhash64(h))).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(shingle_words)])))

    return bind(hashes, shingles)


def _bin(h: Column) -> Column:
    return F.shiftright(h, 64 - BIN_BITS) + BINS // 2


def _drawn(minima: Column, b: Column) -> Column:
    """The minimum of the filled bin that empty bin ``b`` copies: the first filled one of
    a series of bins hashed from ``b``, or after ``DRAWS`` misses the filled bin whose hash with ``b`` is smallest."""

    def if_filled(at: Column) -> Column:
        return F.nullif(F.get(minima, at), F.get(_empty(), at))

    draws = [if_filled(F.xxhash64(b, F.lit(k)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for k in range(DRAWS)]
    every = F.transform(minima, lambda m, at: F.when(m != F.get(_empty(), at), F.struct(F.xxhash64(b, at), m.alias("m"))))
    return F.coalesce(*draws, F.array_min(every)["m"])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A text's fingerprint: ``BINS`` hexadecimal digits.

    Words are parted by ASCII white space. A text with fewer words than a shingle is one
    shingle of all its words; null counts as the empty text.
    """
    def smallest_per_bin(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, i - 1))))

    def digits(minima: Column) -> Column:
        # The bin's number is mixed in, so that copies of one minimum agree by chance independently.
        return F.transform(minima, lambda m, b: F.hex(F.xxhash64(
            F.coalesce(F.nullif(m, F.get(_empty(), b)), _drawn(minima, b)), b).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))))

    # With every bin's largest value added, each bin has a smallest one and empty bins show it.
    hashes = F.sort_array(F.concat(_shingle_hashes(text, shingle_words), _empty()))
    return F.lower(F.array_join(bind(bind(hashes, smallest_per_bin), digits), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (Jaccard) of two fingerprinted texts, from 0 to 1."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    chance = 2.0 ** -DIGIT_BITS
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def with_next(rows: DataFrame, id_col: str, carried: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the next row by descending id; after the last comes the first.

    ``carried`` maps columns to the names that the next row's values get. The ids are cut
    into as many ranges as the session shuffles into; each range's largest id is also
    handed to the range above, where it follows the smallest. Null ids come last.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(id_col), F.lit(-(2**63)))
    cuts = rows.agg(F.percentile_approx(order, [k / ranges for k in range(1, ranges)] + [1.0], 100 * ranges), F.max(order)).first()
    cuts = sorted({*(cuts[0] or []), cuts[1]} - {None}) or [0]
    cut = F.array(*map(F.lit, cuts))
    own = F.size(F.filter(cut, lambda c: c < order))
    places = F.when(F.array_contains(cut, order), F.array(
        F.struct(own.alias("range"), F.lit(False).alias("follows")),
        F.struct(((own + 1) % len(cuts)).alias("range"), F.lit(True).alias("follows")),
    )).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("follows"))))
    placed = rows.select("*", F.explode(places).alias("_place"))
    in_range = Window.partitionBy("_place.range").orderBy("_place.follows", order.desc(), *carried)
    return placed.select("*", *[F.lead(c).over(in_range).alias(name) for c, name in carried.items()]).where(
        "not _place.follows").drop("_place")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text, fingerprint`` per row; repeated rows stay, null texts count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), fingerprint(text, shingle_words).alias("fingerprint"))


def edited_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints follow an edit: each document against itself with its second half replaced.

    The replacement is the beginning of the next document by descending id, whose own
    likeness is reported too.
    """
    docs = with_next(fingerprint_documents(read_table(spark, data_dir, "documents")), "doc_id",
                     {"text": "next_text", "fingerprint": "next_fingerprint"})
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    docs = docs.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
