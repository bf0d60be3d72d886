"""Erasing accounts from stored posts, captures and mention edges.

An erasure runs under the name of its request.  What it is going to do is
saved before anything is overwritten: the ids of the accounts' posts, the
rows touched in each partition, and the rows that stay in those partitions.  A
run that was stopped is finished by starting it again with the same name.
Only partitions that hold an affected row are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import ascii_lower
from mentionflow.operators import ingest
from mentionflow.plans.workspace import Workspace, list_names, new_token, remove
from mentionflow.sources.catalog import create_table, insert_values

_MARKS, _NAME = ".+-", "a-zA-Z0-9_.+-"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
#: Edges that one partition of a stored edge table holds on average.
EDGES_PER_PART = 20_000_000


def name_pattern(handles: Sequence[str]) -> str:
    """Pattern of the names in a text that stand for one of ``handles``, the case of A-Z aside.

    A name is a longest run of handle characters without the marks ``. + -`` at
    its ends.  Group 1 holds the marks before it; those after it aren't matched.
    """
    words = [f"\\Q{h}\\E" for h in handles if h and h == h.strip(_MARKS) and "\\" not in h]
    return rf"(?<![{_NAME}])([{_MARKS}]*+)(?i:{'|'.join(words) or '(?!)'})(?=[{_MARKS}]*+(?![{_NAME}]))"


def store_posts(posts: DataFrame, table: str) -> None:
    """Save all rows of ``posts`` as a table partitioned by ranges of ids."""
    block = F.coalesce(ingest.id_block("id"), F.lit(-1))
    ingest.create_partitioned(posts.withColumn("part", block), table, "part")


def store_edges(edges: DataFrame, table: str) -> None:
    """Save all rows of ``edges`` as a table partitioned by a hash of both ends."""
    parts = edges.count() // EDGES_PER_PART + 1
    ingest.create_partitioned(edges.withColumn("part", F.pmod(F.xxhash64("src", "dst"), F.lit(parts))), table, "part")


def erase_accounts(ws: Workspace, handles: Sequence[str], request: str | None = None) -> DataFrame:
    """Erase ``handles`` from the tables ``posts``, ``captures`` and ``edges`` of a workspace.

    Every id that has a row by one of the accounts loses all its rows.  In
    other texts their names become ``erased``; edges with their names go.  The
    table ``erasures`` gets a row per table with the rows removed and changed,
    and is returned for this request.  The case of A-Z never matters.
    """
    spark, request = ws.spark, request or new_token()
    pattern, lowered = name_pattern(handles), [h.translate(_LOWER) for h in handles]
    log = ws.name("erasures")
    create_table(spark, log, "request string, table_name string, removed bigint, changed bigint")
    written = spark.table(log).where(F.col("request") == request)
    logged = {r.table_name for r in written.collect()}  # three rows at most

    by_account = F.coalesce(ascii_lower("twitter_username").isin(lowered), F.lit(False))
    rows = [spark.table(ws.name(t)).where(by_account).select("id") for t in ("posts", "captures")]
    gone = ws.keep(f"erasure-{request}-ids", rows[0].union(rows[1]).distinct()).withColumn("gone", F.lit(True))
    for table in ("posts", "captures"):
        held = spark.table(ws.name(table))
        text = F.regexp_replace("text", pattern, "$1erased")
        marked = held.join(gone, "id", "left").withColumns({
            "removed": F.coalesce("gone", F.lit(False)) | by_account, "changed": ~text.eqNullSafe(F.col("text")), "text": text})
        if table not in logged:
            insert_values(spark, log, [(request, table, *_rewrite(ws, f"erasure-{request}-{table}", table, marked))])
    if "edges" not in logged:
        named = [F.coalesce(F.col(end).rlike(pattern), F.lit(False)) for end in ("src", "dst")]
        marked = spark.table(ws.name("edges")).withColumns({"removed": named[0] | named[1], "changed": F.lit(False)})
        insert_values(spark, log, [(request, "edges", *_rewrite(ws, f"erasure-{request}-edges", "edges", marked))])
    return spark.table(log).where(F.col("request") == request)


def _rewrite(ws: Workspace, label: str, table: str, marked: DataFrame) -> tuple[int, int]:
    """Take the ``removed`` rows out of ``table`` and store the ``changed`` ones; returns how many there are of each."""
    spark, columns = ws.spark, ws.spark.table(ws.name(table)).columns
    removed, changed = F.col("removed"), F.col("changed") & ~F.col("removed")
    touched = ws.keep(f"{label}-counts", marked.groupBy("part").agg(
        F.count_if(removed).alias("removed"), F.count_if(changed).alias("changed"), F.count_if(~removed).alias("left"))
        .where("removed + changed > 0")).collect()  # at most one row per partition
    if touched:
        made_here = not list_names(spark, ws.path(f"{label}-rest"))
        rest = ws.keep(f"{label}-rest", marked.where(F.col("part").isin([t.part for t in touched]) & ~removed).select(columns))
        rest.write.insertInto(ws.name(table), overwrite=True)
        # an overwrite leaves partitions alone for which it has no rows
        for part in (t.part for t in touched if t.left == 0):
            spark.sql(f"ALTER TABLE {ws.name(table)} DROP IF EXISTS PARTITION (part = {part})")
        if made_here:
            remove(spark, ws.path(f"{label}-rest"))
    return sum(t.removed for t in touched), sum(t.changed for t in touched)
