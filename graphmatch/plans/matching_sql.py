"""Cross-check SQL (DuckDB dialect) for the matching reports.

Each constant restates, as a recursive query over the ``edges`` table, what a
matching report returns, so the distributed loop can be checked against an
independent formulation.  ``row_number`` numbers candidates in the round's
order; a pair is accepted when its number is the smallest at both endpoints.
"""

# Candidates of the edge table with the greedy priority (smaller endpoint degree).
_SCORED_CANDIDATES = """
e AS (SELECT graph_id, src, dst FROM edges),
deg AS (
  SELECT graph_id, id, count(*) AS d
  FROM (SELECT graph_id, src AS id FROM e UNION ALL SELECT graph_id, dst FROM e)
  GROUP BY graph_id, id),
base AS (
  SELECT DISTINCT e.graph_id AS g, least(src, dst) AS u, greatest(src, dst) AS v,
         least(a.d, b.d) AS p
  FROM e JOIN deg a ON a.graph_id = e.graph_id AND a.id = e.src
         JOIN deg b ON b.graph_id = e.graph_id AND b.id = e.dst
  WHERE src <> dst)
"""

_ROUNDS = """
s(g, r, u, v, p, won) AS (
  SELECT g, 0, u, v, p, false FROM base
  UNION ALL (
    WITH live AS (
      SELECT g, r, u, v, p,
             row_number() OVER (PARTITION BY g ORDER BY {order}) AS k
      FROM s WHERE NOT won AND {cap}),
    best AS (
      SELECT g, id, min(k) AS k
      FROM (SELECT g, u AS id, k FROM live UNION ALL SELECT g, v AS id, k FROM live)
      GROUP BY g, id),
    win AS (SELECT g, k FROM best GROUP BY g, k HAVING count(*) = 2),
    gone AS (SELECT b.g, b.id FROM best b JOIN win w ON w.g = b.g AND w.k = b.k)
    SELECT l.g, l.r + 1, l.u, l.v, l.p, w.k IS NOT NULL
    FROM live l
    LEFT JOIN win w ON w.g = l.g AND w.k = l.k
    LEFT JOIN gone gu ON gu.g = l.g AND gu.id = l.u
    LEFT JOIN gone gv ON gv.g = l.g AND gv.id = l.v
    WHERE w.k IS NOT NULL OR (gu.id IS NULL AND gv.id IS NULL)))
"""

_GREEDY_ORDER = "p, md5(concat_ws(':', 42, u, v)), u, v"
_BUCKETED_ORDER = "floor(log2(p)), md5(concat_ws(':', 42, u, v)), u, v"
_LUBY_ORDER = "md5(concat_ws(':', 42, r, u, v)) DESC, u DESC, v DESC"

# Greedy matching rounds over the edge table: one row per candidate per round it was live.
GREEDY_ROUNDS_CTE = "WITH RECURSIVE " + _SCORED_CANDIDATES + "," + _ROUNDS.format(
    order=_GREEDY_ORDER, cap="true"
)
# Bucketed greedy: the first key is floor(log2(priority)).
BUCKETED_ROUNDS_CTE = "WITH RECURSIVE " + _SCORED_CANDIDATES + "," + _ROUNDS.format(
    order=_BUCKETED_ORDER, cap="true"
)
# Luby rounds with seed 42 and a 50-round cap.
LUBY_ROUNDS_CTE = "WITH RECURSIVE " + _SCORED_CANDIDATES + "," + _ROUNDS.format(
    order=_LUBY_ORDER, cap="r < 50"
)

GREEDY_MATCHING_SQL = GREEDY_ROUNDS_CTE + """
SELECT g AS graph_id, u, v, CAST(r AS INTEGER) AS round_no FROM s WHERE won
"""

BUCKETED_GREEDY_MATCHING_SQL = BUCKETED_ROUNDS_CTE + """
SELECT g AS graph_id, u, v, CAST(r AS INTEGER) AS round_no FROM s WHERE won
"""

LUBY_MATCHING_SQL = LUBY_ROUNDS_CTE + """
SELECT g AS graph_id, u, v, CAST(r AS INTEGER) AS round_no FROM s WHERE won
"""

# Per-round progress: pairs accepted and candidates left after the round.
GREEDY_ROUND_PROGRESS_SQL = GREEDY_ROUNDS_CTE + """
SELECT g AS graph_id, CAST(r AS INTEGER) AS round_no,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE NOT won) AS BIGINT) AS remaining
FROM s WHERE r > 0 GROUP BY g, r HAVING count(*) FILTER (WHERE won) > 0
"""

LUBY_ROUND_PROGRESS_SQL = LUBY_ROUNDS_CTE + """
SELECT g AS graph_id, CAST(r AS INTEGER) AS round_no,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE NOT won) AS BIGINT) AS remaining
FROM s WHERE r > 0 GROUP BY g, r HAVING count(*) FILTER (WHERE won) > 0
"""

# Luby under seeds 1..5: each (graph, seed) is its own graph, keyed by a struct.
_SEEDED_CANDIDATES = """
base AS (
  SELECT DISTINCT {'graph_id': e.graph_id, 'seed': sd.seed} AS g,
         least(src, dst) AS u, greatest(src, dst) AS v, 0 AS p
  FROM edges e CROSS JOIN (SELECT range AS seed FROM range(1, 6)) sd
  WHERE src <> dst)
"""

LUBY_SEED_SWEEP_SQL = "WITH RECURSIVE " + _SEEDED_CANDIDATES + "," + _ROUNDS.format(
    order="md5(concat_ws(':', g.seed, r, u, v)) DESC, u DESC, v DESC", cap="r < 50"
) + """,
won_pairs AS (SELECT g.graph_id AS graph_id, g.seed AS seed, r FROM s WHERE won),
grid AS (SELECT DISTINCT graph_id, seed FROM edges CROSS JOIN (SELECT range AS seed FROM range(1, 6)))
SELECT grid.graph_id, CAST(grid.seed AS INTEGER) AS seed, count(w.r) AS size,
       CAST(coalesce(max(w.r), 0) AS INTEGER) AS rounds
FROM grid LEFT JOIN won_pairs w ON w.graph_id = grid.graph_id AND w.seed = grid.seed
GROUP BY grid.graph_id, grid.seed
"""
