"""Table-writing behaviour: no silent overwrites, idempotent merges."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mentionflow.operators import edges as edge_ops, ingest, search
from mentionflow.plans import graph_jobs, ingest_jobs
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.catalog import (
    append_table,
    create_table,
    drop_table,
    insert_values,
    replace_table,
    save_table,
    update_from,
)
from mentionflow.sources.tables import EDGES_SCHEMA, read_recaptures, read_tweets
from tests.conftest import rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_save_refuses_to_overwrite(spark, small):
    ws = Workspace.fresh(spark, "save_test")
    edges = edge_ops.mention_edges(read_tweets(spark, small))
    save_table(edges, ws.name("edges"))
    with pytest.raises(AnalysisException):
        save_table(edges, ws.name("edges"))


def test_preview_saved_once(spark, small):
    ws = Workspace.fresh(spark, "preview_test")
    tweets = read_tweets(spark, small)
    saved = search.preview(tweets, 3, save_as=ws.name("peek"))
    got = rows(saved)
    assert len(got) == 3
    assert set(got) <= set(rows(tweets))
    with pytest.raises(AnalysisException):
        search.preview(tweets, 3, save_as=ws.name("peek"))


def test_table_operations(spark):
    ws = Workspace.fresh(spark, "ops_test")
    name = ws.name("g")
    create_table(spark, name, EDGES_SCHEMA)
    create_table(spark, name, EDGES_SCHEMA)
    insert_values(spark, name, [("a", "b"), ("b", None)])
    append_table(spark.table(name).where(F.col("dst").isNotNull()), name)
    assert rows(spark.table(name)) == [("a", "b"), ("a", "b"), ("b", None)]
    replace_table(spark.createDataFrame([("x", "y")], EDGES_SCHEMA), ws.name("h"))
    assert rows(spark.table(ws.name("h"))) == [("x", "y")]
    drop_table(spark, ws.name("h"))
    assert not ws.exists("h")
    base = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 3.0)], "node string, rank double")
    deltas = spark.createDataFrame([("a", 0.5), (None, 9.0)], "node string, val double")
    assert rows(update_from(base, deltas, "node", "rank", -1)) == [(None, 3.0), ("a", 0.5), ("b", 2.0)]


def test_edge_load_appends(spark, small):
    ws = Workspace.fresh(spark, "load_test")
    first = graph_jobs.graph_edges_load(spark, small, ws).count()
    second = graph_jobs.graph_edges_load(spark, small, ws).count()
    assert second == 2 * first


def test_incremental_edges_rerun_adds_nothing(spark, small):
    ws = Workspace.fresh(spark, "incremental_test")
    table = ws.name("edges")
    save_table(edge_ops.mention_edges(read_tweets(spark, small)), table)
    batch = edge_ops.mention_edges(read_recaptures(spark, small))
    edge_ops.append_new_pairs(spark, table, batch)
    once = rows(spark.table(table))
    edge_ops.append_new_pairs(spark, table, batch)
    assert rows(spark.table(table)) == once
    assert len(once) == len(set(once))


def test_upsert_rerun_leaves_table_unchanged(spark, small):
    ws = Workspace.fresh(spark, "upsert_test")
    table = ingest_jobs.posts_table(spark, small, ws)
    latest = ingest.latest_per_id(read_recaptures(spark, small)).drop("captured_at").withColumn(
        "id_block", ingest.id_block("id"))
    ingest.merge_by_key(spark, table, latest, workspace=ws)
    once = rows(spark.table(table))
    ingest.merge_by_key(spark, table, latest, workspace=ws)
    assert rows(spark.table(table)) == once
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))


def test_ingest_rejects_other_schema(spark, small):
    tweets = read_tweets(spark, small)
    with pytest.raises(ValueError):
        ingest.check_schema(tweets.withColumn("like_num", F.col("like_num").cast("int")),
                            tweets.schema)
    with pytest.raises(ValueError):
        ingest.check_schema(tweets.drop("text"), tweets.schema)


def test_ingest_quarantine_reasons(spark):
    # made-up rows, each broken in one way
    rows_in = [
        (1, "ann", "Tue Mar 05 14:22:07 +0000 2024", 3, "ok"),
        (2, None, "Tue Mar 05 14:22:07 +0000 2024", 3, "no author"),
        (None, "bob", "Tue Mar 05 14:22:07 +0000 2024", 3, "no id"),
        (3, "cat", "2024-03-05T14:22:07.000Z", 3, "iso time"),
        (4, "dan", "Wed Mar 05 14:22:07 +0000 2024", 3, "wrong weekday"),
        (5, "eve", "Fri Feb 30 14:22:07 +0000 2024", 3, "no such day"),
        (6, "fay", "Tue mar 05 14:22:07 +0000 2024", 3, "lower-case month"),
        (7, "gus", None, 3, "no time"),
        (1, "ann", "Tue Mar 05 14:22:07 +0000 2024", 9, "later capture"),
    ]
    df = spark.createDataFrame(rows_in, "id bigint, twitter_username string, create_time string, "
                                        "like_num bigint, text string")
    clean, rejected = ingest.validate_posts(df)
    assert sorted(r["text"] for r in clean.collect()) == ["later capture", "ok"]
    reasons = {r["text"]: r["reason"] for r in rejected.collect()}
    assert reasons == {
        "no author": "missing author", "no id": "missing id", "iso time": "malformed post time",
        "wrong weekday": "impossible post time", "no such day": "impossible post time",
        "lower-case month": "malformed post time", "no time": "missing post time"}
    best = ingest.best_per_id(clean.drop("post_time"))
    assert [r["text"] for r in best.where("id = 1").collect()] == ["later capture"]
