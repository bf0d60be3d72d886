"""Loading, validating, de-duplicating and merging post deliveries.

* ``check_schema`` fails fast when a delivery's columns or types differ from
  the declared schema.
* ``validate_posts`` splits a delivery into clean rows and rejected rows with
  the reason, using only built-in expressions.
* ``best_per_id`` keeps one current version per post id; ``latest_per_id``
  keeps the newest capture.  Both are a single aggregation keyed by id that
  takes the minimum of a sort-key struct, so whole rows are compared
  in generated code and no window sort is needed.
* ``merge_by_key`` upserts a batch into a partitioned table, rewriting only
  the partitions the batch touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionflow.plans.workspace import Workspace, new_token

# The one accepted post-time form: English weekday and month abbreviations,
# two-digit day and clock fields, UTC offset +0000, four-digit year.
POST_TIME_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"
)

# The ISO form some deliveries use for post times, always in UTC.
ISO_POST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"

# Width of the id ranges that partition a posts table.  Post ids rise with
# post time, so recaptures of recent posts touch only the newest partitions.
DEFAULT_ID_BLOCK = 1 << 52


def check_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if its columns differ."""
    got = [(f.name, f.dataType) for f in df.schema]
    want = [(f.name, f.dataType) for f in schema]
    if got != want:
        raise ValueError(f"delivery schema {got} differs from the declared schema {want}")
    return df


def post_time(create_time: str | Column) -> Column:
    """The instant named by a post time in the accepted form, else NULL.

    NULL also for impossible dates and clock values, and when the weekday
    does not match the date.
    """
    c = F.col(create_time) if isinstance(create_time, str) else create_time
    ts = F.try_to_timestamp(F.substring(c, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
    day = F.try_to_date(F.concat(F.substring(c, 27, 4), F.lit(" "), F.substring(c, 5, 6)),
                        "yyyy MMM dd")
    well_formed = c.rlike(POST_TIME_PATTERN)
    weekday_ok = F.date_format(day, "EEE") == F.substring(c, 1, 3)
    return F.when(well_formed & weekday_ok, ts)


def post_day(create_time: str | Column) -> Column:
    """UTC calendar day of a post time in either accepted form, else NULL.

    The day is read from the text (both forms are UTC), so the session time
    zone plays no part; the text must still name a real time.
    """
    c = F.col(create_time) if isinstance(create_time, str) else create_time
    normal_day = F.try_to_date(F.concat(F.substring(c, 27, 4), F.lit(" "), F.substring(c, 5, 6)),
                               "yyyy MMM dd")
    iso_ok = c.rlike(ISO_POST_TIME_PATTERN) & F.try_to_timestamp(
        F.substring(c, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    return (F.when(post_time(c).isNotNull(), normal_day)
            .when(iso_ok, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")))


def validate_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into ``(clean, rejected)``.

    ``clean`` adds ``post_time``; ``rejected`` keeps the row and adds
    ``reason``.  A row is clean when it has an id, an author and a post time
    in the accepted form naming a real UTC time on its weekday.
    """
    t = post_time("create_time")
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing id"))
        .when(F.col("twitter_username").isNull(), F.lit("missing author"))
        .when(F.col("create_time").isNull(), F.lit("missing post time"))
        .when(~F.col("create_time").rlike(POST_TIME_PATTERN), F.lit("malformed post time"))
        .when(t.isNull(), F.lit("impossible post time"))
    )
    tagged = posts.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select(
        "id", "twitter_username", t.alias("post_time"), "like_num", "text", "create_time")
    rejected = tagged.where(F.col("reason").isNotNull())
    return clean, rejected


def _pick(df: DataFrame, key: str, order: list[Column], cols: list[str]) -> DataFrame:
    """One row per ``key``: the smallest by ``order`` (NULLs sort first)."""
    best = F.min(F.struct(*order, *[F.col(c).alias(f"__{c}") for c in cols]))
    return df.groupBy(key).agg(best.alias("__b")).select(
        key, *[F.col(f"__b.__{c}").alias(c) for c in cols if c != key])


def best_per_id(posts: DataFrame, tie_cols=("text", "twitter_username", "create_time")) -> DataFrame:
    """One row per id: most likes (NULL lowest), then first in ``tie_cols`` order."""
    order = [F.col("like_num").isNull().alias("__o0"), F.bitwise_not("like_num").alias("__o1")]
    order += [F.col(c).alias(f"__t{i}") for i, c in enumerate(tie_cols)]
    return _pick(posts, "id", order, posts.columns).select(*posts.columns)


def latest_per_id(captures: DataFrame, time_col: str = "captured_at") -> DataFrame:
    """One row per id: the capture with the latest ``time_col``."""
    order = [(-F.unix_micros(F.col(time_col))).alias("__o0")]
    return _pick(captures, "id", order, captures.columns).select(*captures.columns)


def upsert(base: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """``base`` rows whose key has no update, plus every update row."""
    u = updates.select(F.col(key).alias("__k"))
    kept = base.join(u, base[key] == u["__k"], "left_anti")
    return kept.unionByName(updates.select(*base.columns))


def id_block(id_col: str | Column = "id", width: int = DEFAULT_ID_BLOCK) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.floor(c / F.lit(width)).cast("long")


def merge_by_key(spark: SparkSession, table: str, updates: DataFrame, key: str = "id",
                 partition_col: str = "id_block", workspace: Workspace | None = None) -> None:
    """Upsert ``updates`` (one row per key) into partitioned table ``table``.

    Only partitions holding an updated key are read and rewritten: the merged
    partitions are first staged as their own table (Spark cannot overwrite
    what the same query reads), then swapped in with a dynamic partition
    overwrite.  ``table`` must have been created by ``create_partitioned``
    (or carry the table option ``partitionOverwriteMode=dynamic``), so that
    the overwrite replaces only those partitions.  Re-applying the same
    batch leaves the table unchanged.
    """
    ws = workspace or Workspace.fresh(spark, "merge")
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]  # at most one per partition
    current = spark.table(table)
    affected = current.where(F.col(partition_col).isin(touched))
    merged = upsert(affected, updates.select(*current.columns), key)
    stage = ws.name(f"merge_stage_{new_token()}")
    merged.write.partitionBy(partition_col).saveAsTable(stage)
    spark.table(stage).select(*current.columns).write.insertInto(table, overwrite=True)
    spark.sql(f"DROP TABLE {stage}")


def create_partitioned(df: DataFrame, table: str, partition_col: str) -> None:
    """Save ``df`` as a table whose overwrites replace only written partitions."""
    (df.write.option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).saveAsTable(table))
