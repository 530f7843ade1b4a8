"""DuckDB statements of the set audit, conflict, swap and constraint queries.

They restate what ``operators.repair`` and ``operators.constraints`` compute,
over the same stored tables, and serve as independent tests of them.
"""

from panelsift.operators.edges import VALID_EDGES_CTE
from panelsift.operators.sets import APPLY_SET_EDITS_CTE

_BASE = f"""{VALID_EDGES_CTE},
{APPLY_SET_EDITS_CTE},
audit AS (
  SELECT a.set_id, e.panel_id, e.target_a, e.direction_a, e.pair_rank_a, e.target_b, e.direction_b, e.pair_rank_b, e.dg
  FROM current_energies e
  JOIN finished_sets a ON a.panel_id = e.panel_id AND a.target = e.target_a AND a.direction = e.direction_a AND a.pair_rank = e.pair_rank_a
  JOIN finished_sets b ON b.set_id = a.set_id AND b.panel_id = e.panel_id AND b.target = e.target_b
       AND b.direction = e.direction_b AND b.pair_rank = e.pair_rank_b),
conflicts AS (SELECT * FROM audit WHERE dg < -8),
in_conflict AS (
  SELECT DISTINCT set_id, panel_id, target_a AS target, direction_a AS direction, pair_rank_a AS pair_rank FROM conflicts
  UNION
  SELECT DISTINCT set_id, panel_id, target_b, direction_b, pair_rank_b FROM conflicts),
options AS (
  SELECT DISTINCT m.set_id, m.panel_id, m.target, m.direction, m.pair_rank, v.pair_rank AS alt_rank
  FROM in_conflict m JOIN valid_primers v ON v.panel_id = m.panel_id AND v.target = m.target
       AND v.direction = m.direction AND v.pair_rank <> m.pair_rank)"""

AUDIT_SET_SQL = f"WITH {_BASE} SELECT * FROM audit"
SET_CONFLICTS_SQL = f"WITH {_BASE} SELECT * FROM conflicts"
SWAP_OPTIONS_SQL = f"WITH {_BASE} SELECT * FROM options"

EVALUATE_SWAPS_SQL = f"""WITH {_BASE},
probe AS (
  SELECT o.*, 'cur' AS which, o.pair_rank AS probe_rank FROM options o
  UNION ALL
  SELECT o.*, 'alt', o.alt_rank FROM options o),
hits AS (
  SELECT p.set_id, p.panel_id, p.target, p.direction, p.pair_rank, p.alt_rank, p.which, e.dg
  FROM probe p
  JOIN edges e ON e.panel_id = p.panel_id AND e.target_a = p.target AND e.direction_a = p.direction AND e.pair_rank_a = p.probe_rank
  JOIN finished_sets m ON m.set_id = p.set_id AND m.panel_id = p.panel_id AND m.target = e.target_b
       AND m.direction = e.direction_b AND m.pair_rank = e.pair_rank_b
  WHERE NOT (m.target = p.target AND m.direction = p.direction))
SELECT o.set_id, o.panel_id, o.target, o.direction, o.pair_rank, o.alt_rank,
  (SELECT count(*) FROM hits h WHERE h.which = 'cur' AND h.set_id = o.set_id AND h.target = o.target AND h.direction = o.direction AND h.alt_rank = o.alt_rank AND h.dg < -8) AS cur_conflicts,
  coalesce((SELECT sum(-8 - dg) FROM hits h WHERE h.which = 'cur' AND h.set_id = o.set_id AND h.target = o.target AND h.direction = o.direction AND h.alt_rank = o.alt_rank AND h.dg < -8), 0) AS cur_cost,
  (SELECT count(*) FROM hits h WHERE h.which = 'alt' AND h.set_id = o.set_id AND h.target = o.target AND h.direction = o.direction AND h.alt_rank = o.alt_rank AND h.dg < -8) AS alt_conflicts,
  coalesce((SELECT sum(-8 - dg) FROM hits h WHERE h.which = 'alt' AND h.set_id = o.set_id AND h.target = o.target AND h.direction = o.direction AND h.alt_rank = o.alt_rank AND h.dg < -8), 0) AS alt_cost,
  (SELECT min(dg) FROM hits h WHERE h.which = 'alt' AND h.set_id = o.set_id AND h.target = o.target AND h.direction = o.direction AND h.alt_rank = o.alt_rank) AS alt_min_dg
FROM options o"""

_CHECKS = f"""{_BASE},
self_e AS (
  SELECT panel_id, target, direction, pair_rank, self_dg FROM (
    SELECT v.panel_id, v.target_a AS target, v.direction_a AS direction, v.pair_rank_a AS pair_rank, v.dg AS self_dg,
           row_number() OVER (PARTITION BY v.panel_id, v.target_a, v.direction_a, v.pair_rank_a ORDER BY v.scored_at DESC, v.dg) AS rn
    FROM valid_score_rows v
    WHERE (v.target_a, v.direction_a, v.pair_rank_a) = (v.target_b, v.direction_b, v.pair_rank_b))
  WHERE rn = 1),
cross_e AS (
  SELECT m.set_id, m.panel_id, m.target, m.direction, m.pair_rank, min(e.dg) AS cross_dg
  FROM finished_sets m
  JOIN edges e ON e.panel_id = m.panel_id AND e.target_a = m.target AND e.direction_a = m.direction AND e.pair_rank_a = m.pair_rank
  JOIN finished_sets o ON o.set_id = m.set_id AND o.panel_id = m.panel_id AND o.target = e.target_b
       AND o.direction = e.direction_b AND o.pair_rank = e.pair_rank_b
  GROUP BY ALL),
bounds AS (
  SELECT p.panel_id,
    max(CASE WHEN b.constraint_name = 'self' THEN b.min_dg END) AS self_min, max(CASE WHEN b.constraint_name = 'self' THEN b.max_dg END) AS self_max,
    max(CASE WHEN b.constraint_name = 'cross' THEN b.min_dg END) AS cross_min, max(CASE WHEN b.constraint_name = 'cross' THEN b.max_dg END) AS cross_max
  FROM panels p LEFT JOIN bound_profiles b ON b.profile = p.profile GROUP BY ALL),
checks AS (
  SELECT m.set_id, m.panel_id, m.target, m.direction, m.pair_rank, s.self_dg, c.cross_dg,
         s.self_dg BETWEEN b.self_min AND b.self_max AS self_ok,
         c.cross_dg BETWEEN b.cross_min AND b.cross_max AS cross_ok,
         coalesce((s.self_dg BETWEEN b.self_min AND b.self_max) AND (c.cross_dg BETWEEN b.cross_min AND b.cross_max), false) AS passed
  FROM finished_sets m
  LEFT JOIN self_e s ON s.panel_id = m.panel_id AND s.target = m.target AND s.direction = m.direction AND s.pair_rank = m.pair_rank
  LEFT JOIN cross_e c ON c.set_id = m.set_id AND c.panel_id = m.panel_id AND c.target = m.target AND c.direction = m.direction AND c.pair_rank = m.pair_rank
  LEFT JOIN bounds b ON b.panel_id = m.panel_id)"""

CHECK_CONSTRAINTS_SQL = f"WITH {_CHECKS} SELECT * FROM checks"

ENERGY_SUMMARY_SQL = f"""WITH {_CHECKS},
long AS (
  SELECT set_id, panel_id, 'self' AS constraint_name, self_dg AS dg, self_ok AS ok FROM checks
  UNION ALL
  SELECT set_id, panel_id, 'cross', cross_dg, cross_ok FROM checks)
SELECT set_id, panel_id, constraint_name, count(dg) AS n, min(dg) AS min_dg,
       quantile_cont(CAST(dg AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dg AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(dg AS DOUBLE), 0.75) AS q3, max(dg) AS max_dg,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_failed,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) = 0 AS passed
FROM long GROUP BY ALL"""

EVALUATE_SETS_SQL = f"""WITH {_CHECKS},
slots AS (SELECT DISTINCT panel_id, target, direction FROM current_candidates),
per_set AS (
  SELECT f.set_id, f.panel_id, count(*) AS n_members,
    (SELECT count(*) FROM slots s WHERE s.panel_id = f.panel_id) AS n_slots,
    NOT EXISTS (SELECT 1 FROM slots s WHERE s.panel_id = f.panel_id AND NOT EXISTS (
      SELECT 1 FROM finished_sets x WHERE x.set_id = f.set_id AND x.panel_id = f.panel_id
      AND x.target = s.target AND x.direction = s.direction)) AS complete,
    (SELECT count(*) FROM conflicts c WHERE c.set_id = f.set_id AND c.panel_id = f.panel_id) AS n_conflicts,
    (SELECT min(dg) FROM audit a WHERE a.set_id = f.set_id AND a.panel_id = f.panel_id) AS worst_dg,
    (SELECT count(*) FROM checks k WHERE k.set_id = f.set_id AND k.panel_id = f.panel_id AND NOT k.passed) AS n_failed
  FROM finished_sets f GROUP BY f.set_id, f.panel_id)
SELECT *, complete AND n_failed = 0 AS passed,
  row_number() OVER (PARTITION BY panel_id ORDER BY (complete AND n_failed = 0) DESC, n_conflicts, worst_dg DESC NULLS LAST, set_id) AS set_rank
FROM per_set"""

ATTACH_SEQUENCES_SQL = f"""WITH {_BASE}
SELECT f.set_id, f.panel_id, f.target, f.direction, f.pair_rank, f.n, c.start, c.len, c.tm, c.gc_pct, c.seq
FROM finished_sets f JOIN current_candidates c USING (panel_id, target, direction, pair_rank)"""
