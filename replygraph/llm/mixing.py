"""Mixing text sources to target weights by hash thresholds, in built-in functions only.

Every document has a fixed pseudo-random position between 0 and 2^63, hashed from its id.
A source gives all documents below its threshold, so a larger budget takes a superset and
reruns agree. Thresholds come from histograms of words by source and position: the bucket
that a budget ends in is split again until it holds one document. Nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replygraph.operators.iteration import materialize, materialize_observed
from replygraph.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
BUCKET_BITS = 12
_POSITION_BITS = 63


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; null texts have none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def position(id_: Column) -> Column:
    """A row's fixed pseudo-random position."""
    return F.shiftrightunsigned(F.xxhash64(id_), 64 - _POSITION_BITS)


def targets(sources: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with each one's ``target``.

    The targets share ``share`` of all sizes by weight. None exceeds ``max_repeats`` times
    its source; what a source can't give is shared among the others, again by weight.
    """
    full = F.col("source_size") * max_repeats
    per_weight, before = 0.0, None
    while per_weight != before:
        capped = F.lit(per_weight) * F.col("weight") > full
        total, given, weights = sources.agg(
            F.sum("source_size") * F.lit(float(share)), F.sum(F.when(capped, full)), F.sum(F.when(~capped, F.col("weight")))).first()
        before, per_weight = per_weight, ((total or 0) - (given or 0)) / weights if weights else per_weight
    return sources.withColumn("target", F.least(F.lit(per_weight) * F.col("weight"), full.cast("double")))


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, threshold``: positions below it hold about ``budget`` words of the source.

    ``sized`` has ``source, size, position`` per document, ``budgets`` ``source, budget``.
    The document that a budget ends in is taken if that comes nearer to the budget.
    """
    open_, shift = budgets.select("source", F.lit(0).cast("long").alias("prefix"), F.col("budget").alias("left")), _POSITION_BITS
    settled = None
    while True:
        finer = max(0, shift - BUCKET_BITS)
        inside = sized.alias("d").join(open_.alias("o"), F.expr(f"d.source <=> o.source and shiftright(d.position, {shift}) = o.prefix"
                                                                if shift < _POSITION_BITS else "d.source <=> o.source"))
        buckets = inside.groupBy("o.source", F.shiftright("d.position", finer).alias("prefix")).agg(
            F.sum("d.size").alias("words"), F.count(F.lit(1)).alias("n"), F.first("o.left").alias("left"))
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("prefix"))
        ends = buckets.withColumn("before", up_to - F.col("words")).where("before <= left and left < before + words")
        ends, seen = materialize_observed(
            ends.select("source", "prefix", (F.col("left") - F.col("before")).alias("left"), "words", "n"), most=F.max("n"))
        last = (F.col("n") == 1) | F.lit(finer == 0)
        end = F.shiftleft(F.col("prefix") + F.when(F.col("left") * 2 >= F.col("words"), 1).otherwise(0), finer)
        done = ends.where(last).select("source", end.alias("threshold"))
        settled = done if settled is None else settled.union(done)
        if finer == 0 or (seen["most"] or 0) <= 1:
            return settled
        open_, shift = ends.where(~last).select("source", "prefix", "left"), finer


def mixing_plan(sized: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How each source is mixed: ``source, source_size, target, repeats, threshold``.

    All documents are taken ``repeats`` times and those below the threshold once more.
    ``weights`` has ``source, weight``; sources without a positive weight give nothing.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left").select(
        "s.source", "source_size", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias("weight"))
    goals = materialize(targets(materialize(weighted), share, max_repeats)).withColumn(
        "repeats", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    ends = thresholds(sized, goals.select("source", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget")))
    return materialize(goals.alias("g").join(ends.alias("e"), F.expr("g.source <=> e.source"), "left").select(
        "g.source", "source_size", "target", "repeats", F.coalesce("threshold", F.lit(0)).alias("threshold")))


def mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` with a column ``mix``: its source's ``source_size`` and ``target``, and how many
    ``copies`` of the document the mix takes. A column of that name is replaced."""
    docs = docs.drop("mix")
    plan = plan.select(F.struct("*").alias("_plan"))
    copies = F.col("_plan.repeats") + (position(F.col(id_col)) < F.col("_plan.threshold")).cast("long")
    return docs.join(plan, F.col(source_col).eqNullSafe(F.col("_plan.source")), "left").select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.struct("_plan.source_size", "_plan.target", copies.alias("copies")).alias("mix"))


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size, position`` per document, written once for the histograms."""
    return materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        position(F.col(id_col)).alias("position")))


def repeating_weights(sized: DataFrame, pattern: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source, weight``: the pattern repeated over the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    at = (F.row_number().over(order) - 1) % len(pattern)
    return sized.select("source").distinct().select("source", F.get(F.array(*map(F.lit, pattern)), at).alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix as large as all ``documents`` takes of each, sources weighing 5, 2 and 1 in turn."""
    sized = sized_documents(read_table(spark, data_dir, "documents"))
    mixed = mix(sized, mixing_plan(sized, repeating_weights(sized)))
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))
