"""Erased accounts leave nothing behind, and everything else stays as it is."""

from __future__ import annotations

import os

import pytest

from mentionflow.operators.erasure import erase_accounts, store_edges, store_posts
from mentionflow.plans.erasure_jobs import ACCOUNT_ERASURE_SQL, account_erasure
from mentionflow.plans.workspace import Workspace
from tests.helpers import duck, same_rows

POST = "id bigint, twitter_username string, create_time string, like_num bigint, text string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_remaining_posts_against_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    want = duck(folder).execute(ACCOUNT_ERASURE_SQL).fetchall()
    assert want and same_rows([tuple(r) for r in account_erasure(spark, folder).collect()], want)


def stored(spark):
    """Made-up posts around an account named Bob."""
    texts = {1: "hi", 2: "x", 3: "(@BOB, bob.+ -bob- bob bob) bobby a.bob @bob@bob é\tbob!", 4: None, 5: "", 6: "by another", 1 << 60: "y"}
    authors = {1: "bOb", 6: None, 1 << 60: "Bob"}
    posts = spark.createDataFrame([(i, authors.get(i, "ann"), "t", 1, t) for i, t in texts.items()] * 2, POST)
    captures = spark.createDataFrame([(2, "bob", "t", 1, "x"), (1, None, "t", 1, "x"), (3, "ann", "t", 2, "to bob")], POST)
    edges = spark.createDataFrame([("a", "Bob."), ("bob", "a"), ("a", "bobby"), (None, "a"), ("a", None), ("a", "b")], "src string, dst string")
    ws = Workspace.fresh(spark, "erasure")
    store_posts(posts, ws.name("posts"))
    store_posts(captures.selectExpr("*", "timestamp_seconds(id) captured_at"), ws.name("captures"))
    store_edges(edges, ws.name("edges"))
    return ws


def contents(ws):
    return {t: sorted(map(repr, ws.spark.table(ws.name(t)).collect())) for t in ("posts", "captures", "edges")}


def test_every_table_and_the_log(spark):
    ws = stored(spark)
    log = {r.table_name: (r.removed, r.changed) for r in erase_accounts(ws, ["bob"], "first").collect()}
    assert log == {"posts": (6, 2), "captures": (2, 1), "edges": (2, 0)}
    left = {r.id: r.text for r in spark.table(ws.name("posts")).collect()}
    assert left == {3: "(@erased, erased.+ -erased- erased erased) bobby a.bob @erased@erased é\terased!", 4: None, 5: "", 6: "by another"}
    assert {tuple(r)[:2] for r in spark.table(ws.name("edges")).collect()} == {("a", "bobby"), (None, "a"), ("a", None), ("a", "b")}
    before = contents(ws)
    again = erase_accounts(ws, ["BOB"], "second").collect()
    assert all(r.removed == r.changed == 0 for r in again) and contents(ws) == before


def test_a_stopped_erasure_is_finished(spark, monkeypatch):
    """Posts are rewritten, then the job dies; captures of post 1 are known by its author in the posts alone."""
    from mentionflow.operators import erasure

    ws, rewrite = stored(spark), erasure._rewrite

    def dies(ws, label, table, marked):
        if table == "captures":
            raise RuntimeError("stopped")
        return rewrite(ws, label, table, marked)

    monkeypatch.setattr(erasure, "_rewrite", dies)
    with pytest.raises(RuntimeError):
        erase_accounts(ws, ["bob"], "r")
    monkeypatch.undo()
    assert {r.table_name: r.removed for r in erase_accounts(ws, ["bob"], "r").collect()} == {"posts": 6, "captures": 2, "edges": 2}
    assert [r.id for r in spark.table(ws.name("captures")).collect()] == [3]
