"""From raw documents to packed token sequences, in five stages.

Each stage takes the documents that the one before it kept and returns them in
the same columns; the last returns token sequences. ``run`` writes every
stage's result to the shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm import line_dedup, mixing, packing, quality_classifier, simhash
from kpiflow.llm.common import read_table, stored, unused_name
from kpiflow.llm.tokens import tokenizer_json


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier draws; it learns from the ``labels`` table."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    kept = quality_classifier.classify(docs, labels).where("kept").select("id")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["id"]), "left_semi")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that ten documents or more share out of all but the first; every document stays.

    So a text with many copies is still whole in one of them.
    """
    done = line_dedup.drop_common_lines(docs, keep_first=True)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints lie two bits apart or less."""
    return simhash.without_near_duplicates(docs, shingle=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by source weight; one that the mix takes several times is repeated."""
    mixed = mixing.mix(mixing.document_sizes(docs), weights=(1, 2, 3)).where("copies > 0")
    taken = mixed.groupBy("id").agg(F.max("copies").alias("copies"))
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"]))
    return rows.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), taken["copies"])).alias(unused_name(docs, "copy"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, each with the documents' pieces it holds."""
    return packing.packed_sequences(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
