"""Writing query results as tables.

These are the table operations a multi-step analysis needs: save a result,
create an empty typed table, append literal rows or query results, replace a
table, drop it, and apply per-key additive updates.  Parquet tables cannot be
updated in place, so ``update_from`` returns the updated DataFrame and the
caller writes it where it belongs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", **options) -> None:
    """Store ``df`` as table ``name``.

    The default mode fails when the table exists, so a result is never
    silently overwritten.  ``options`` go to the writer (for example
    ``path`` for an external table).
    """
    df.write.mode(mode).options(**options).saveAsTable(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType | str,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an empty Parquet table with ``schema`` unless it exists."""
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema
    )
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{parts}")


def insert_values(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> None:
    """Append literal rows, matched to the table's columns by position."""
    schema = spark.table(name).schema
    spark.createDataFrame(list(rows), schema).write.insertInto(name)


def replace_table(df: DataFrame, name: str) -> None:
    """Create table ``name`` from ``df``, replacing any table of that name.

    Spark cannot overwrite a table the same query reads; checkpoint ``df``
    first in that case.
    """
    df.write.mode("overwrite").saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by position.

    The query may read the table it appends to.
    """
    df.write.insertInto(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop table ``name`` if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def update_from(df: DataFrame, deltas: DataFrame, key: str, column: str,
                sign: int = 1, delta_key: str | None = None,
                delta_value: str = "val") -> DataFrame:
    """Add (``sign=1``) or subtract (``sign=-1``) a per-key value.

    Rows of ``df`` whose ``key`` has no row in ``deltas`` keep their value; a
    NULL key never matches.  ``deltas`` must hold at most one row per key.
    """
    delta_key = delta_key or key
    d = deltas.select(F.col(delta_key).alias("__k"), F.col(delta_value).alias("__v"))
    joined = df.join(d, df[key] == d["__k"], "left")
    updated: Column = F.col(column) + F.lit(sign) * F.coalesce(F.col("__v"), F.lit(0.0))
    out = [updated.alias(column) if c == column else F.col(c) for c in df.columns]
    return joined.select(*out)
