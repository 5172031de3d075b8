"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns documents of
the same columns; the last returns the pieces of the packed sequences.  Stages
are written to the shared checkpoint folder and read again, so a failure repeats
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.joins import join_measured
from starloom.llm.mixing import cyclic_weights, mix_sources, word_count
from starloom.llm.packing import pack_sequences
from starloom.llm.quality_classifier import learn_quality, quality_score
from starloom.llm.repeated_passages import cut_spans, repeated_spans, with_spans
from starloom.llm.simhash import simhash_groups
from starloom.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality_score(model, "text") >= 0.3)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = (simhash_groups(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("kept_id")).distinct())
    return join_measured(docs, first, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds.

    A character that loses some of its bytes goes with them.  Documents stay
    even if nothing of their text does.
    """
    @F.pandas_udf("string")
    def rest(texts, spans):
        cut = [t if s is None or t is None else cut_spans(t.encode(), s).decode(errors="ignore")
               for t, s in zip(texts, spans)]
        return texts.__class__(cut, dtype=object)

    return (with_spans(docs, repeated_spans(docs)).withColumn("text", rest("text", "spans"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix_sources_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their weights' shares of the mix."""
    mixed = mix_sources(docs, cyclic_weights(docs, [3, 1, 2]), word_count(), share=1.5, seed=7)
    return (mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_sequences(docs, (os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources_to_weights),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
