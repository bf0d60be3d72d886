"""Analyses of what posts say about handles over time.

Each function takes a session and the folder holding the tables.  The ``*_SQL``
constants state the same results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from mentionflow.operators import reactions, spread
from mentionflow.operators.like_model import LikeModel, posts_at
from mentionflow.operators.post_search import PostIndex
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.catalog import replace_table, save_table
from mentionflow.sources.tables import read_recaptures, read_tweets

#: Posts with their time and first mention, to build other statements on.
TIMED_POSTS_SQL = r"""
WITH t AS (
  SELECT *, CASE
      WHEN regexp_full_match(create_time, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
        THEN try_strptime(substr(create_time, 5), '%b %d %H:%M:%S +0000 %Y')
      WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
        THEN try_strptime(create_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS moment,
    nullif(regexp_extract(text, '@([a-zA-Z0-9_.+-]+)', 1), '') AS handle
  FROM tweets)
"""

LIVE_ANNOUNCEMENT_RESPONSE_SQL = TIMED_POSTS_SQL + """,
a AS (SELECT DISTINCT id, twitter_username, moment FROM t
      WHERE moment IS NOT NULL AND twitter_username IS NOT NULL AND strpos(text, 'going live') > 0 AND strpos(text, 'www.twitch') > 0),
m AS (SELECT DISTINCT handle, id, moment FROM t
      WHERE moment IS NOT NULL AND handle IS NOT NULL AND twitter_username IS DISTINCT FROM handle)
SELECT a.id, a.twitter_username, a.moment AS announced_at, count(*) FILTER (WHERE m.moment < a.moment) AS n_before,
       count(*) FILTER (WHERE m.moment > a.moment) AS n_after
FROM a LEFT JOIN m ON handle = twitter_username AND m.moment BETWEEN a.moment - INTERVAL 1 DAY AND a.moment + INTERVAL 1 DAY
GROUP BY ALL
"""

RISING_HANDLES_SQL = TIMED_POSTS_SQL + """,
c AS (SELECT CAST(date_trunc('week', moment) AS DATE) AS week, handle AS node, count(DISTINCT id) AS n_posts
      FROM t WHERE moment IS NOT NULL AND handle IS NOT NULL GROUP BY ALL)
SELECT c.week, c.node, c.n_posts, coalesce(b.n_posts, 0) AS n_before
FROM c LEFT JOIN c b ON b.node = c.node AND b.week = c.week - 7
WHERE c.n_posts > coalesce(b.n_posts, 0)
QUALIFY row_number() OVER (PARTITION BY c.week ORDER BY c.n_posts - coalesce(b.n_posts, 0) DESC, c.node) <= 10
"""

POST_TEXT_HISTORY_SQL = """
WITH x AS (
  SELECT id, text, NULL AS moment FROM tweets
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY like_num DESC NULLS LAST, text NULLS FIRST) = 1
  UNION ALL SELECT DISTINCT id, text, captured_at FROM tweet_recaptures),
v AS (SELECT * FROM x WINDOW w AS (PARTITION BY id ORDER BY moment NULLS FIRST)
      QUALIFY row_number() OVER w = 1 OR lag(text) OVER w IS DISTINCT FROM text)
SELECT id, row_number() OVER w AS version, text, moment AS valid_from, lead(moment) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY id ORDER BY moment NULLS FIRST)
"""

# an '@' after a handle character belongs to an address and is taken out first
MENTION_GRAPH_RESOLVED_SQL = """
WITH m AS (SELECT twitter_username AS src, id,
                  rtrim(unnest(regexp_extract_all(regexp_replace(text, '[a-zA-Z0-9_.+-]@', ' ', 'g'), '@([a-zA-Z0-9_.+-]+)', 1)), '.+-') AS name
           FROM tweets WHERE twitter_username IS NOT NULL),
a AS (SELECT DISTINCT twitter_username AS author FROM tweets WHERE twitter_username IS NOT NULL),
l AS (SELECT lower(author) AS plain, min(author) AS author FROM a GROUP BY 1)
SELECT src, coalesce(a.author, l.author, lower(name)) AS dst, count(DISTINCT id) AS n_posts
FROM m LEFT JOIN a ON name = a.author LEFT JOIN l ON lower(name) = plain WHERE name <> '' GROUP BY ALL
"""

POST_SEARCH_RANKED_SQL = r"""
WITH d AS (SELECT DISTINCT id, text, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                        '[\p{L}\p{M}\p{N}]+') AS words FROM tweets WHERE text IS NOT NULL),
s AS (SELECT count(*) AS n_posts, avg(len(words)) AS mean_length FROM d),
f AS (SELECT id, text, len(words) AS length, word, len(list_filter(words, lambda w: w = word)) AS n
      FROM d, (SELECT unnest(['going', 'live', 'www', 'twitch']) AS word) WHERE list_contains(words, word)),
h AS (SELECT word, count(*) AS holders FROM f GROUP BY word)
SELECT id, text, round(sum(ln(1 + (n_posts - holders + 0.5) / (holders + 0.5)) * 2.2 * n
                           / (n + 1.2 * (0.25 + 0.75 * length / mean_length))), 9) AS score
FROM f JOIN h USING (word), s GROUP BY id, text ORDER BY score DESC, id, text LIMIT 100
"""


def live_announcement_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of the streamer in the day before and the day after each announcement."""
    return reactions.announcement_response(read_tweets(spark, data_dir))


def rising_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten handles of each week whose mentions rose most over the week before."""
    return reactions.rising_handles(read_tweets(spark, data_dir))


def post_text_history(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Every wording of each post with the time it was valid, saved as a table."""
    ws = workspace or Workspace.fresh(spark, "history")
    save_table(reactions.text_history(read_tweets(spark, data_dir), read_recaptures(spark, data_dir)), ws.name("post_texts"))
    return spark.table(ws.name("post_texts"))


def mention_graph_resolved(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Who mentions which account in how many posts, saved as a table.

    In a ``workspace`` that holds the table of an earlier run, the new one takes its place.
    """
    ws = workspace or Workspace.fresh(spark, "resolved")
    replace_table(reactions.resolved_mentions(read_tweets(spark, data_dir)), ws.name("mention_graph"))
    return spark.table(ws.name("mention_graph"))


def news_spread_times(spark: SparkSession, data_dir: str, start: str = "streamhub_live") -> DataFrame:
    """When each handle could first have heard the news of ``start``, and from whom."""
    return spread.spread_times(read_tweets(spark, data_dir), start)


def post_search_ranked(spark: SparkSession, data_dir: str, query: str = "going live www.twitch", k: int = 100,
                       workspace: Workspace | None = None) -> DataFrame:
    """The ``k`` posts most relevant to ``query``.

    The index stays in ``workspace``: with one of an earlier run only the search is left to do.
    """
    return PostIndex(workspace or Workspace.fresh(spark, "search"), read_tweets(spark, data_dir)).search(query, k)


def like_forecast(spark: SparkSession, data_dir: str, since: str = "2025-07-01", workspace: Workspace | None = None) -> DataFrame:
    """Likes to expect for every post from ``since`` (UTC) on, learnt from those before; the model stays in ``workspace``."""
    ws = workspace or Workspace.fresh(spark, "likes")
    posts = ws.keep("posts", posts_at(read_tweets(spark, data_dir)))
    start = int(datetime.fromisoformat(since).replace(tzinfo=timezone.utc).timestamp() * 1000)
    return LikeModel(ws, posts.where(posts["at"] < start)).forecast(posts.where(posts["at"] >= start))
