"""Erasing accounts on request from everything that is stored.

``ACCOUNT_ERASURE_SQL`` states the posts that remain in plain SQL over views
named after the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mentionflow.operators import erasure
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.tables import read_edges, read_recaptures, read_tweets

#: Accounts that asked to be erased.
ERASED_HANDLES = ("nightowl_cast", "kestrelhq")

# applied twice, since two neighbouring names share the character between them
_NAMES = r"'(^|[^a-zA-Z0-9_.+-])([.+-]*)(nightowl_cast|kestrelhq)([.+-]*)($|[^a-zA-Z0-9_.+-])', '\1\2erased\4\5', 'gi'"

ACCOUNT_ERASURE_SQL = f"""
WITH gone AS (
  SELECT id FROM tweets WHERE lower(twitter_username) IN {ERASED_HANDLES}
  UNION SELECT id FROM tweet_recaptures WHERE lower(twitter_username) IN {ERASED_HANDLES})
SELECT id, twitter_username, create_time, like_num, regexp_replace(regexp_replace(text, {_NAMES}), {_NAMES}) AS text
FROM tweets ANTI JOIN gone USING (id)
"""


def account_erasure(spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                    handles: Sequence[str] = ERASED_HANDLES, request: str | None = None) -> DataFrame:
    """The stored posts after the accounts were erased from posts, captures and edges.

    A ``workspace`` that holds these tables is worked on as it is; otherwise
    they are stored there first.  ``request`` names the erasure in its log.
    """
    ws = workspace or Workspace.fresh(spark, "erasure")
    if not ws.exists("posts"):
        erasure.store_posts(read_tweets(spark, data_dir), ws.name("posts"))
    if not ws.exists("captures"):
        erasure.store_posts(read_recaptures(spark, data_dir), ws.name("captures"))
    if not ws.exists("edges"):
        erasure.store_edges(read_edges(spark, data_dir), ws.name("edges"))
    erasure.erase_accounts(ws, handles, request)
    return spark.table(ws.name("posts")).select("id", "twitter_username", "create_time", "like_num", "text")
