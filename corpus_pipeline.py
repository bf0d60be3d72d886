"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, folder)`` and works on what the one before it
kept; ``folder`` holds the tables it looks things up in.  All but the last
return the columns of ``docs``.  Stages write no NULL, empty or repeated row
away by accident: what each does with them is said in its own line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mentionflow.llm import byte_bpe, decontamination, near_duplicates, secrets
from mentionflow.llm.queries import rule_verdicts, vocabulary
from mentionflow.plans.workspace import checkpoint_root, new_token, remove


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each text: ids may be missing or repeated, so a row is known by both."""
    return docs.withColumn("__text_key", near_duplicates.text_key())


def _matched(keyed: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """Rows of ``keyed`` whose id and text are (``left_semi``) or aren't (``left_anti``) in ``chosen``; NULL is an id like others."""
    rows = chosen.select(F.col("doc_id").alias("__id"), F.col("__text_key").alias("__key")).distinct()
    return keyed.join(rows, keyed["doc_id"].eqNullSafe(rows["__id"]) & (keyed["__text_key"] == rows["__key"]), how)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; those without words go."""
    keyed = _keyed(docs)
    judged = rule_verdicts(keyed, spark.read.parquet(f"{folder}/labels.parquet"), ("doc_id", "__text_key"))
    return _matched(keyed, judged.where(~F.col("kept")), "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near copies, the one with the smallest id; of equal rows one."""
    classes = near_duplicates.duplicate_classes(docs)
    # a missing id comes after all others
    first = classes.groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("missing"), "doc_id", F.col("text_key").alias("__text_key"))).alias("row"))
    kept = _matched(_keyed(docs), first.select("row.*"), "left_semi")
    return kept.dropDuplicates(["doc_id", "__text_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; those without text stay."""
    keyed = _keyed(docs)
    found = decontamination.find_items(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), ("doc_id", "__text_key"))
    return _matched(keyed, found, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark; those without any stay as they are."""
    return secrets.redact(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document (none for one without text)."""
    return byte_bpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one reads it and removed after."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    store = f"{checkpoint_root(spark)}/corpus-{new_token()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        if number:
            remove(spark, f"{store}/{number - 1}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
