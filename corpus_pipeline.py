"""From raw documents to training tokens, in five stages.

Every stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns their tokens. Between stages the documents are
written as Parquet, so a lost executor costs no more than a stage. A run that is given the
folder of an earlier one goes on after the last stage finished there.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import bpe, mixing, neardup, quality, secrets
from pluvio.llm.tables import fold, table
from pluvio.session import checkpoint_root, path_exists


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the labelled ones outside fold 2 of 4."""
    labelled = quality.labelled_documents(docs.where(fold(folds=4) != 2), table(spark, sf_dir, "labels"), "quality", quality.SAMPLE_DOCUMENTS)
    model = quality.train(labelled, "quality")
    if model is None:
        return docs
    return quality.score_quality(docs, model, name="_quality").where(F.col("_quality") >= quality.THRESHOLD).drop("_quality")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return neardup.without_near_duplicates(docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secrets.redacted(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix of sources to train on; one that the mix takes several times has several rows."""
    return mixing.mixed_documents(docs)


def document_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text, and whether they decode to that text."""
    coded = bpe.round_trip_column(F.col("text"), bpe.Vocabulary.read(bpe.vocabulary_path()))
    return (docs.withColumn("_coded", coded).withColumn("intact", F.col("_coded.text") == F.coalesce("text", F.lit("")))
            .withColumn("token_ids", F.col("_coded.ids")).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long")).drop("text", "_coded"))


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("secrets", redacted_documents),
    ("mixing", mixed_documents),
    ("tokens", document_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` under ``sf_dir``.

    Their results stay in ``folder``, by default a new one in the shared checkpoint folder. Stages that are
    finished there are not repeated, so a folder must be used for one state of the input only. What a stopped
    stage left there is neither read nor removed. Null and empty texts pass or fail like other documents,
    repeated rows are near-duplicates of each other, and an empty table gives an empty result.
    """
    folder = folder or f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for k, (name, stage) in enumerate(STAGES, 1):
        tries = (f"{folder}/{k}-{name}-{n}" for n in count(1))
        out = next(t for t in tries if path_exists(spark, f"{t}/_SUCCESS") or not path_exists(spark, t))
        if not path_exists(spark, out):
            stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
