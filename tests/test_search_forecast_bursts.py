"""Ranked search, like forecasts and mention bursts."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from statistics import median

import pytest

from mentionflow.operators.bursts import bursts, timed_mentions
from mentionflow.operators.like_model import LikeModel, posts_at
from mentionflow.operators.post_search import PostIndex
from mentionflow.plans import reaction_jobs
from mentionflow.plans.workspace import Workspace
from mentionflow.streaming import jobs as stream_jobs
from tests.helpers import duck, same_rows

POST = "id bigint, twitter_username string, create_time string, like_num bigint, text string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    for job, sql in ((reaction_jobs.post_search_ranked, reaction_jobs.POST_SEARCH_RANKED_SQL),
                     (stream_jobs.stream_mention_bursts, stream_jobs.STREAM_MENTION_BURSTS_SQL)):
        assert same_rows([tuple(r) for r in job(spark, folder).collect()], duck(folder).execute(sql).fetchall()), job.__name__


def test_long_pauses_against_sql(spark, data_root):
    """The given posts hold hardly a burst within half an hour, but many with pauses of up to two days."""
    folder = os.path.join(data_root, "sf0.01")
    sql = stream_jobs.STREAM_MENTION_BURSTS_SQL.replace("30 MINUTE", "2880 MINUTE").replace(">= 5", ">= 3")
    want = duck(folder).execute(sql).fetchall()
    got = bursts(timed_mentions(spark.read.parquet(f"{folder}/tweets.parquet")), pause_minutes=2880, min_authors=3).collect()
    assert len(want) > 20 and same_rows([tuple(r) for r in got], want)


def test_search_answers_from_the_saved_index(spark):
    posts = [(1, "b red"), (1, "a red"), (1, "a red"), (0, "Blue blue"), (2, ""), (3, None), (4, "Ärger-red99 ärger")]
    ws = Workspace.fresh(spark, "search")
    PostIndex(ws, spark.createDataFrame([(i, None, None, None, t) for i, t in posts], POST))
    index = PostIndex(ws, spark.createDataFrame([], POST))  # reads what is saved
    assert [(r.id, r.text) for r in index.search("RED", 1).collect()] == [(1, "a red")]
    assert [(r.id, r.text) for r in index.search("red!").collect()] == [(1, "a red"), (1, "b red")]
    assert [r.id for r in index.search("ärger BLUE blue").collect()] == [0, 4]
    assert index.search("green").count() == index.search("...").count() == 0


def test_forecasts_beat_simple_guesses(spark, data_root):
    folder, start = os.path.join(data_root, "sf0.01"), 1_751_328_000_000
    posts = [r for r in posts_at(spark.read.parquet(f"{folder}/tweets.parquet")).collect()]
    got = {r.id: r.forecast for r in reaction_jobs.like_forecast(spark, folder).collect()}
    assert got.keys() == {r.id for r in posts if r["at"] >= start} and min(got.values()) >= 0
    own = defaultdict(list)
    for r in posts:
        if r["at"] < start and r.likes is not None:
            own[r.author].append(r.likes)
    common = median(x for likes in own.values() for x in likes)
    typical = {a: median(likes) for a, likes in own.items()}
    late = [r for r in posts if r["at"] >= start and r.likes is not None]

    def error(guess):
        return sum(abs(math.log1p(guess(r)) - math.log1p(r.likes)) for r in late) / len(late)

    assert error(lambda r: got[r.id]) <= min(error(lambda r: common), error(lambda r: typical.get(r.author, common))) + 0.005


def test_forecast_without_earlier_posts(spark):
    later = posts_at(spark.createDataFrame([(1, None, "2025-08-01T00:00:00.000Z", 5, None), (2, "a", None, 5, "x")], POST))
    model = LikeModel(Workspace.fresh(spark, "likes"), later.where("false"))
    assert [tuple(r) for r in model.forecast(later).collect()] == [(1, 0.0)]


def test_bursts_span_days_and_join_late(spark):
    minute, day = 60_000, 86_400_000
    times = [day - 20 * minute, day + 10 * minute, day + 40 * minute, day + 71 * minute]  # 30, 30 and 31 minutes apart
    rows = [("n", t, f"a{i}", i) for i, t in enumerate(times)]
    rows += [("n", t * minute, f"b{t}", t) for t in range(3 * day // minute, 5 * day // minute, 30)]  # one over two days

    def found(extra=()):
        table = spark.createDataFrame([*rows, *rows[:2], *extra], "node string, at bigint, author string, id bigint")
        got = bursts(table, min_authors=1).selectExpr("unix_millis(started_at)", "unix_millis(ended_at)", "n_authors", "n_posts")
        return sorted(map(tuple, got.collect()))

    long = (3 * day, 5 * day - 30 * minute, 96, 96)
    assert found() == [(times[0], times[2], 3, 3), (times[3], times[3], 1, 1), long]
    assert found([("n", times[2] + minute, "a0", 9)]) == [(times[0], times[3], 4, 5), long]


def test_bursts_do_not_depend_on_batches(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    posts = spark.read.parquet(f"{folder}/tweets.parquet")
    posts.orderBy("text").repartition(4).write.parquet(f"{tmp_path}/tweets.parquet")
    got = stream_jobs.mention_bursts(spark, str(tmp_path), Workspace.fresh(spark, "bursts"), max_files_per_trigger=1, folder=True)
    assert same_rows([tuple(r) for r in got.collect()], duck(folder).execute(stream_jobs.STREAM_MENTION_BURSTS_SQL).fetchall())
