"""URL rules looked up in a Bloom filter cascade, in built-in functions only.

A rule names a host and the beginning of a path and fits the host, all its subdomains and
every path that begins so. The keys a URL could match are cut out of the URL itself, one per
combination of host depth and path length that occurs among the rules.

Whether such a key is listed is answered by a few bit arrays and no join. The first filter
holds the listed keys; the second holds those keys of the corpus that the first lets through
wrongly; the third those listed keys that the second catches wrongly, and so on until none is
left. On the keys of the corpus it was built for, the cascade makes no mistake. Its size
follows the list, not the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.operators.iteration import materialize, materialize_observed
from replygraph.sources.tables import read_table

BITS_PER_KEY = 12
PROBES = 5
ALLOW, BLOCK = "allow", "block"
# Host, beginning of the path, verdict.
LANGUAGE_SECTIONS = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _positions(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * PROBES + k)), F.lit(n_bits)) for k in range(PROBES)]


class Filter:
    """One level: a bit array in 64-bit words, kept as a table of one row."""

    def __init__(self, keys: DataFrame, n_keys: int, level: int):
        self.level, self.n_bits = level, 64 * max(1, -(-n_keys * BITS_PER_KEY // 64))
        at = keys.select(F.explode(F.array(*_positions(F.col("key"), level, self.n_bits))).alias("at"))
        words = at.groupBy(F.shiftright("at", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
        every = keys.sparkSession.range(self.n_bits // 64).join(words, F.col("id") == F.col("word"), "left")
        in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
        self.table = materialize(every.agg(in_order["bits"].alias("bits")))

    def contains(self, key: Column, bits: Column) -> Column:
        """False for keys that are surely not in the filter, given its bit array."""
        hits = [F.getbit(F.get(bits, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1
                for at in _positions(key, self.level, self.n_bits)]
        return reduce(Column.__and__, hits)

    def passing(self, keys: DataFrame) -> DataFrame:
        """The rows whose ``key`` the filter lets through."""
        return keys.withColumn("_bits", self.table.scalar()).where(self.contains(F.col("key"), F.col("_bits"))).drop("_bits")


class Cascade:
    """Exact membership in ``listed`` for all keys of ``universe``; both have one column ``key``."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        held, seen = materialize_observed(listed.where("key is not null").distinct(), n=F.count(F.lit(1)))
        self.levels = [Filter(held, seen["n"], 0)]
        others = self.levels[0].passing(universe).distinct().join(held, "key", "left_anti")
        others, wrong = materialize_observed(others, n=F.count(F.lit(1)))
        while wrong["n"]:
            level = Filter(others, wrong["n"], len(self.levels))
            self.levels.append(level)
            held, others = others, level.passing(held)
            others, wrong = materialize_observed(others, n=F.count(F.lit(1)))

    def bits(self) -> Column:
        """All levels' bit arrays as one value, for a column that ``contains`` reads."""
        return F.array(*[level.table.scalar() for level in self.levels])

    def contains(self, key: Column, bits: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.contains(key, F.get(bits, F.lit(level.level))) & ~answer
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with a column ``judged``: ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    ``rules`` has ``host, path, verdict``, a verdict being ``allow`` or ``block``. The longest
    fitting rule decides, of equally long ones that with the longer host, and ``block`` if it
    is listed with both verdicts. A URL that no rule fits is allowed and its rule is null; so is
    a null URL or one without ``://``, whose host and path are empty. A column ``judged`` is replaced.
    """
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("length")).distinct().collect()
    pages = pages.drop("judged").withColumns({"_host": host(F.col(url_col)), "_path": path(F.col(url_col))})
    site, section = F.col("_host"), F.col("_path")
    keys = [F.concat(F.substring_index(site, ".", -s["labels"]), F.substring(section, 1, s["length"])) for s in sorted(shapes)]
    universe = pages.select(F.explode(F.array(*keys) if keys else F.array(F.lit(""))).alias("key"))
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    allowed, blocked = (Cascade(listed.where(F.col("verdict") == v).select("key"), universe) for v in (ALLOW, BLOCK))

    def fit(key: Column) -> Column:
        # Longer strings win; a host is what stands before the first slash.
        is_blocked = blocked.contains(key, F.col("_blocked"))
        return F.when(is_blocked | allowed.contains(key, F.col("_allowed")), F.struct(
            F.char_length(key).alias("length"), F.char_length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("rule"), F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")))

    none = F.lit(None).cast("struct<length:int,host_length:int,rule:string,verdict:string>")
    best = F.array_max(F.array(none, *map(fit, keys)))
    found = pages.withColumns({"_allowed": allowed.bits(), "_blocked": blocked.bits()}).withColumn("_best", best)
    return found.withColumn("judged", F.struct(
        site.alias("host"), section.alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(ALLOW)).alias("verdict"))).drop(
            "_host", "_path", "_allowed", "_blocked", "_best")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every URL of ``pages`` by language section."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(LANGUAGE_SECTIONS, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "judged.*")
