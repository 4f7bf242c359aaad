"""From raw documents to training tokens: grade, clean, deduplicate, mix and encode.

``run`` applies ``STAGES`` in order to the table ``documents``. Each stage reads what its
predecessor wrote, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.llm import bpe, line_dedup, mixing, quality, simhash
from replygraph.operators.iteration import materialize
from replygraph.sources.tables import read_table


def keep_sound_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality model finds sound."""
    return docs.where(quality.QualityModel(docs).score(F.col("text")) >= quality.KEEP_FROM)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source, ``n_chars`` counted anew."""
    cleaned = line_dedup.drop_boilerplate(docs, dropped_col="_dropped").drop("_dropped")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    others = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as the mix takes, sources weighing 5, 2 and 1 in turn."""
    sized = mixing.sized_documents(docs)
    mixed = mixing.mix(docs, mixing.mixing_plan(sized, mixing.repeating_weights(sized))).where("mix.copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies")))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id, source, tokens, n_tokens``."""
    encoded = bpe.encode_documents(docs, bpe.byte_bpe_file())
    return encoded.select("doc_id", "source", "tokens", bpe.token_count(F.col("tokens")).alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_sound_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus of all ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
