"""Rank passing written out as plain SQL, one materialised step per round.

Used as an independent statement of what the rank jobs compute: the rounds
are unrolled into a chain of common table expressions over an edge relation.
"""

from __future__ import annotations


def unrolled_rank_sql(edges_from: str = "graph_edges", rounds: int = 20,
                      start: float | None = None) -> str:
    """A ``WITH`` clause ending in CTE ``ranks(node, rank)`` after ``rounds``.

    Also defines ``v`` (vertices), ``d`` (rows leaving each source), ``w``
    (weighted distinct edges) and ``r0`` .. ``r<rounds>``.
    """
    start_expr = "1 / (SELECT count(*) FROM v)" if start is None else repr(float(start))
    ctes = [
        f"g AS (SELECT src, dst FROM {edges_from})",
        "v AS (SELECT src AS node FROM g UNION SELECT dst FROM g)",
        "d AS (SELECT src AS node, count(*) AS d FROM g WHERE src IS NOT NULL GROUP BY src)",
        "w AS (SELECT g.src, g.dst, count(*) / max(d.d) AS w FROM g JOIN d ON g.src = d.node"
        " WHERE g.dst IS NOT NULL GROUP BY g.src, g.dst)",
        f"r0 AS MATERIALIZED (SELECT v.node, coalesce(d.d, 0) AS d, CAST({start_expr} AS DOUBLE) AS rank"
        " FROM v LEFT JOIN d ON v.node = d.node WHERE v.node IS NOT NULL)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS MATERIALIZED (SELECT x.node, x.d,"
            f" coalesce(i.inflow, 0) + CASE WHEN x.d = 0 THEN x.rank ELSE 0 END AS rank"
            f" FROM r{k - 1} x LEFT JOIN (SELECT w.dst AS node, sum(w.w * r.rank) AS inflow"
            f" FROM w JOIN r{k - 1} r ON w.src = r.node GROUP BY w.dst) i ON x.node = i.node)")
    ctes.append(
        f"ranks AS (SELECT node, rank FROM r{rounds} UNION ALL"
        f" SELECT NULL, CAST({start_expr} AS DOUBLE) FROM v WHERE node IS NULL)")
    return "WITH " + ",\n".join(ctes) + "\n"


def rank_trace_sql(edges_from: str = "graph_edges", rounds: int = 20) -> str:
    """``round, rank_sum, l1_change`` for rounds 0..``rounds``."""
    null_part = "(SELECT count(*) FROM v WHERE node IS NULL) * (1 / (SELECT count(*) FROM v))"
    parts = [f"SELECT CAST(0 AS BIGINT) AS round, (SELECT sum(rank) FROM r0) + {null_part} AS rank_sum,"
             " CAST(NULL AS DOUBLE) AS l1_change"]
    for k in range(1, rounds + 1):
        parts.append(
            f"SELECT CAST({k} AS BIGINT), (SELECT sum(rank) FROM r{k}) + {null_part},"
            f" (SELECT sum(abs(a.rank - b.rank)) FROM r{k} a JOIN r{k - 1} b ON a.node = b.node)")
    return unrolled_rank_sql(edges_from, rounds) + "SELECT * FROM (" + "\nUNION ALL ".join(parts) + \
        ") WHERE (SELECT count(*) FROM v) > 0"
