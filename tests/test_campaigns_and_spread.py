"""Campaign partners and spreading news agree with plain loops over the same rows."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from datetime import datetime, timezone
from itertools import groupby

import pytest

from mentionflow.operators.campaigns import campaign_partners
from mentionflow.operators.spread import spread_times
from mentionflow.sources.tables import read_edges, read_tweets
from tests.helpers import edges_df

POST = "id bigint, twitter_username string, create_time string, like_num bigint, text string"


def partners(pairs, k):
    audience = defaultdict(set)
    for src, dst in pairs:
        if src is not None and dst is not None and src != dst:
            audience[dst].add(src)
    reached, places = set(), []
    while len(places) < k and audience:
        node = min(audience, key=lambda h: (-len(audience[h] - reached), h.encode()))
        added = len(audience.pop(node) - reached)
        if not added:
            break
        reached |= {s for s, d in pairs if d == node and s is not None and s != node}
        places.append((len(places) + 1, node, added, len(reached)))
    return places


@pytest.mark.parametrize("seed", [1, 2])
def test_partners_of_random_graphs(spark, seed):
    rng = random.Random(seed)
    names = [None, "é", "Z", *map(str, range(30))]
    pairs = [(rng.choice(names), names[min(int(rng.expovariate(0.15)), 32)]) for _ in range(150)]
    assert [tuple(r) for r in campaign_partners(edges_df(spark, pairs), 12).collect()] == partners(pairs, 12)


def test_partners_of_the_delivered_edges(spark, data_root):
    for scale in ("sf0.001", "odd"):
        if os.path.isdir(folder := os.path.join(data_root, scale)):
            edges = read_edges(spark, folder)
            assert [tuple(r) for r in campaign_partners(edges).collect()] == partners([tuple(r) for r in edges.collect()], 20)


def test_no_partners_without_edges(spark):
    assert campaign_partners(edges_df(spark, [("a", "a"), (None, "b")])).collect() == []


def moment(text):
    for form, shape in (("%b %d %H:%M:%S +0000 %Y", r"[A-Z][a-z]{2} ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d \+0000 \d{4})"),
                        ("%Y-%m-%dT%H:%M:%S.%fZ", r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z)")):
        if found := re.fullmatch(shape, text or ""):
            return datetime.strptime(found[1], form).replace(tzinfo=timezone.utc).timestamp()
    return None


def heard(posts, start):
    rows = []
    for post in posts:
        named = re.search(r"@([a-zA-Z0-9_.+-]+)", post.text or "")
        at = moment(post.create_time)
        if named and at is not None and post.twitter_username is not None:
            rows.append((at, post.twitter_username, named[1]))
    known = {start: (None, None)}
    for at, group in groupby(sorted(rows), key=lambda r: r[0]):
        new = {}
        for _, author, node in group:  # in order of the author
            if author in known and node not in known:
                new.setdefault(node, (at, author))
        known.update(new)
    return known


def times(spread):
    return {r.node: (r.ms and r.ms / 1000, r.heard_from) for r in spread.selectExpr("node", "unix_millis(heard_at) ms", "heard_from").collect()}


def test_news_in_the_delivered_posts(spark, data_root):
    for scale in ("sf0.001", "odd"):
        if os.path.isdir(folder := os.path.join(data_root, scale)):
            posts = read_tweets(spark, folder)
            want = heard(posts.collect(), "streamhub_live")
            assert len(want) > 2 and times(spread_times(posts, "streamhub_live")) == want


def test_news_of_random_posts(spark):
    """Made-up posts with many equal times, and few rows to a salt."""
    rng = random.Random(5)
    rows = [(i, rng.choice([None, *"abcdefghij"]), f"2024-01-01T00:00:{rng.randrange(20):02d}.000Z", 0, f"hey @{rng.choice('abcdefghijkl')}")
            for i in range(60)]
    posts = spark.createDataFrame(rows, POST)
    assert times(spread_times(posts, "a", split_rows=2)) == heard(posts.collect(), "a")
    assert times(spread_times(posts.limit(0), "a")) == {"a": (None, None)}
