"""From raw documents to token ids for training: what toxic texts, copies and near copies leave is mixed to
source weights and encoded.

Each stage takes the documents that the one before it left, and its result is written before the next one
reads it. A document is named by its doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.llm import bpe_codec, exact_dedup, mixing, shingle_join, toxicity
from tripflow.llm.tables import read_table, written


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents that `dropped` doesn't list. Written first, a short list is sent to them as it is."""
    return docs.join(written(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    scored = toxicity.with_toxicity(docs, toxicity.learned(spark, base_dir))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return _without(docs, exact_dedup.exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group, the document with the smallest id stays."""
    return _without(docs, shingle_join.ShingleJoin(docs).groups().where("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    mixed = mixing.Mix(docs).texts(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each text, and the text decoded from them."""
    return bpe_codec.coded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in `base_dir`."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name)
    return docs
