"""The operators of this package applied to a folder of document tables.

Each function takes a session and the folder that holds ``documents.parquet``
and its companions, and returns one row per document unless it says otherwise.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mentionflow.llm import (bit_plane_clusters, byte_bpe, curve_packing, decontamination, infill, language_id, near_duplicates,
                             personal_data, quality_classifier, quality_rules, secrets, token_files)
from mentionflow.plans.workspace import checkpoint_root, new_token


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, id: str = "doc_id") -> Column:
    """Fold of a document, the same for every run; fold 0 is held out from training."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % folds, F.lit(0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learnt from four fifths of the good labels."""
    docs = _table(spark, folder, "documents")
    learnt = docs.where(fold(5) != 0)
    labels = _table(spark, folder, "labels").where((F.col("quality") == 1) & (fold(5) != 0)).select("doc_id").distinct()
    # a sample of the labels is enough, and small enough to meet the texts in every task
    chosen = quality_classifier.hash_sample(labels, 15_000, "doc_id")
    good = learnt.join(F.broadcast(chosen), "doc_id", "left_semi")
    model = quality_classifier.fit(good, learnt)
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from four fifths of those with a known one."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify(docs, language_id.fit(docs.where(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies that each document belongs to, named by its smallest document."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents")).select("doc_id", "class_id")


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    coded = byte_bpe.round_trip(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts on each document's shape, and whether it passes rules that are safe for good texts."""
    judged = rule_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "broken_rules")


def rule_verdicts(docs: DataFrame, labels: DataFrame, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Verdicts on ``docs`` by cut-offs from the ``labels`` (doc_id, quality); the counts are taken once and stored."""
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/shapes-{new_token()}"
    quality_rules.measure(docs, columns).write.parquet(path)
    measured = spark.read.parquet(path)
    good = quality_rules.shares(measured).join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    return quality_rules.judge(measured, quality_rules.certify_cutoffs(good))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, as kind:start:end in characters."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *[_count("fixed", kind) for kind in personal_data.KINDS],
                        F.sha2(_listed(F.col("fixed")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Places and checksums of the documents in flat token files, read back from them."""
    files = f"{checkpoint_root(spark)}/tokens-{new_token()}"
    token_files.write_token_files(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), files, end_id=2)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, as kind:start:end in characters."""
    found = secrets.scan(_table(spark, folder, "documents"))
    return found.select("doc_id", *[_count("known", kind) for kind in secrets.FORMS],
                        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding, how far it is from the centroid, and how tight the clusters are."""
    members, centroids = bit_plane_clusters.cluster(_table(spark, folder, "embeddings"))
    total = centroids.agg(F.sum("inertia").alias("inertia"))
    named = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"),
                             F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    # one row per centroid
    return members.join(F.broadcast(named.crossJoin(total)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def infill_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document is cut for filling in its middle, and digests of the example and of the text restored from it."""
    made = infill.rearrange(_table(spark, folder, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restore("output", "form"), 256).alias("restored_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens, neighbours of a space-filling curve together."""
    pieces = curve_packing.pack(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
