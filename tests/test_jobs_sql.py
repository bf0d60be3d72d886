"""Every analysis with a SQL statement gives the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet tables.  Analyses are found by
convention: a function ``name`` next to a constant ``NAME_SQL``.
"""

from __future__ import annotations

import os

import pytest

from mentionflow.plans import (
    extracted_jobs,
    graph_jobs,
    hop_jobs,
    ingest_jobs,
    popularity_jobs,
    post_jobs,
    rank_jobs,
)
from mentionflow.streaming import jobs as stream_jobs
from tests.helpers import duck, same_rows

MODULES = [post_jobs, graph_jobs, popularity_jobs, extracted_jobs, rank_jobs, hop_jobs,
           ingest_jobs, stream_jobs]

CASES = [
    (m, name) for m in MODULES for name in sorted(dir(m))
    if callable(getattr(m, name)) and hasattr(m, name.upper() + "_SQL")
    and not name.startswith("_")
]

# Slow iterative analyses are checked on the small tables only.
ITERATIVE = {"pagerank_all_ranks", "pagerank_top100", "top_ranked_with_rank",
             "pagerank_fixed_start", "rank_leakage_audit", "pagerank_round_trace",
             "pagerank_resume", "live_streamer_ranks", "tweets_pagerank_top100",
             "stream_recapture_upsert", "tweets_upsert_recaptures"}


def _check(spark, data_dir, module, name):
    got = getattr(module, name)(spark, data_dir).collect()
    want = duck(data_dir).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert same_rows(got, want), f"{name}: {len(got)} rows vs {len(want)} from SQL"


def test_cases_found():
    assert len(CASES) >= 60


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_small_tables(spark, data_root, module, name):
    _check(spark, os.path.join(data_root, "sf0.001"), module, name)


@pytest.mark.parametrize("module,name", [c for c in CASES if c[1] not in ITERATIVE],
                         ids=[n for _, n in CASES if n not in ITERATIVE])
def test_odd_tables(spark, data_root, module, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    _check(spark, odd, module, name)
