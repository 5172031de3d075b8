"""Quality rules: fixed limits first, then boosted trees over document statistics.

The trees learn where each statistic's limit should lie from labelled
documents.  Shares of symbols, repeated lines and repeated words can only lower
a document's score, so that more junk never makes a document look better.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.boosted_trees import Trees, fit_trees
from starloom.llm.doc_stats import (COUNTS, FEATURES, document_stats, labelled_sample,
                                    take_by_hash)

FALLING = ("symbol_share", "dup_line_share", "repeat_share", "exclaim_share", "stutter_share")


def learn_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", max_rows: int = 20_000) -> Trees:
    """Fit the trees on at most ``max_rows`` labelled documents, picked by a hash of their id.

    Rows with a null id or label are ignored.  Without any labelled document
    every text scores one half.
    """
    known = labels.filter(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    picked = take_by_hash(known.select(F.col(doc_id).alias("id"), F.col(label).alias("target")),
                          "id", max_rows)
    x, y = labelled_sample(docs, picked, doc_id, text)
    return fit_trees(x, y, np.array([-int(f in FALLING) for f in FEATURES]))


def judge(docs: DataFrame, rules: Trees, text: str = "text", threshold: float = 0.3,
          min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Add the counts, ``base_failed``, the trees' ``rule_score`` and ``kept`` to each document.

    A null text has no words and fails the fixed limits, as does any text of
    fewer than ``min_words`` words or with over ``max_repeated_percent`` percent
    of them in repeated windows.  Input columns of the added names are replaced.
    """
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", rule_score double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        stats = [document_stats(t) for t in texts]
        counts = np.array([s[0] for s in stats], np.int64).reshape(-1, len(COUNTS))
        x = np.array([s[1] for s in stats], float).reshape(-1, len(FEATURES))
        return pd.DataFrame(counts, columns=COUNTS).assign(rule_score=rules.score(x))

    added = [*COUNTS, "rule_score", "base_failed", "kept"]
    rest = [c for c in docs.columns if c not in added]
    return (docs.select(*[F.col(f"`{c}`") for c in rest], measure(text).alias("measured"))
            .select(*[F.col(f"`{c}`") for c in rest], "measured.*")
            .withColumn("base_failed", (F.col("n_words") < min_words) |
                        (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule_score") >= threshold)))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure and judge every document, with rules learnt from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    return (judge(docs, learn_rules(docs, labels))
            .select("doc_id", *COUNTS, "rule_score", "base_failed", "kept"))
