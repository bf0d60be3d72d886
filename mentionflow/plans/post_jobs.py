"""Analyses of the posts table, one function per named analysis.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.operators import engagement, search
from mentionflow.sources.tables import read_tweets

TWEET_KEYWORD_SEARCH_SQL = """
SELECT id, text FROM tweets
WHERE strpos(text, 'going live') > 0 AND strpos(text, 'www.twitch') > 0
"""

BEST_WEEKDAY_LIKES_SQL = """
SELECT substr(create_time, 1, 3) AS day, avg(like_num) AS avg_likes
FROM tweets GROUP BY 1
ORDER BY avg_likes DESC NULLS LAST, day ASC NULLS FIRST LIMIT 1
"""

BEST_WEEKDAY_ALL_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_likes DESC NULLS LAST, day ASC NULLS FIRST) AS BIGINT)
         AS rank, day, avg_likes
FROM (SELECT substr(create_time, 1, 3) AS day, avg(like_num) AS avg_likes FROM tweets GROUP BY 1)
ORDER BY rank LIMIT 7
"""

USER_AVG_LIKES_SQL = """
SELECT twitter_username, avg(like_num) AS avg_likes FROM tweets GROUP BY twitter_username
"""

LIVE_TWEETS_BY_WEEKDAY_SQL = """
SELECT substr(create_time, 1, 3) AS day, count(*) AS n_tweets, avg(like_num) AS avg_likes
FROM tweets
WHERE strpos(text, 'going live') > 0 AND strpos(text, 'www.twitch') > 0
GROUP BY 1
"""


DAILY_MENTION_VOLUME_SQL = r"""
WITH t AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(create_time,
             '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
           AND try_strptime(create_time, '%a %b %d %H:%M:%S +0000 %Y') IS NOT NULL
           AND strftime(try_strptime(create_time, '%a %b %d %H:%M:%S +0000 %Y'), '%a') = substr(create_time, 1, 3)
        THEN CAST(try_strptime(create_time, '%a %b %d %H:%M:%S +0000 %Y') AS DATE)
      WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
           AND try_strptime(substr(create_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
        THEN CAST(try_strptime(substr(create_time, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE)
    END AS day
  FROM tweets)
SELECT day, count(*) AS n_posts,
       count(*) FILTER (WHERE strpos(text, '@') > 0
                        AND regexp_extract(text, '@([a-zA-Z0-9_.+-]+)', 1) <> '') AS n_mention_posts,
       count(*) FILTER (WHERE strpos(text, 'going live') > 0
                        AND strpos(text, 'www.twitch') > 0) AS n_live_posts
FROM t GROUP BY day
"""


def daily_mention_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day with mention and live-announcement counts."""
    return search.daily_volume(read_tweets(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three arbitrary posts, to check that the table reads."""
    return search.preview(read_tweets(spark, data_dir), 3)


def tweet_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts announcing a live stream."""
    return search.keyword_search(read_tweets(spark, data_dir))


def best_weekday_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday group with the highest mean likes."""
    return engagement.best_weekday(read_tweets(spark, data_dir), 1)


def best_weekday_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven best weekday groups by mean likes, numbered."""
    return engagement.best_weekday(read_tweets(spark, data_dir), 7, with_rank=True)


def user_avg_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean likes per author."""
    return engagement.user_avg_likes(read_tweets(spark, data_dir))


def live_tweets_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live-stream announcements per weekday group with their mean likes."""
    return search.live_tweets_by_weekday(read_tweets(spark, data_dir))
