"""Reference SQL (DuckDB dialect) for stage scores, their profiles and the dyad rankings."""

from duet.operators.curation_sql import VALID_CARDS_CTE


def _mean(cols):
    if not cols:
        return "CAST(NULL AS DOUBLE)"
    num = " + ".join(f'coalesce("{c}", 0)' for c in cols)
    den = " + ".join(f'CAST("{c}" IS NOT NULL AS INTEGER)' for c in cols)
    return f"({num}) / nullif({den}, 0)"


# Input columns of each stage score, as the naming rule assigns them for the scorecard layout.
STAGE_INPUTS = {
    "attr": (["attr1_1", "attr2_1", "attr3_1", "attr1_s", "attr1_2"], ["attr_o", "attr3_s", "attr3_2"], ["attr"]),
    "fun": (["fun1_1", "fun2_1", "fun3_1", "fun1_s", "fun1_2"], ["fun_o", "fun3_s", "fun3_2"], ["fun"]),
    "intel": (["intel1_1", "intel2_1", "intel3_1", "intel1_s", "intel1_2"], ["intel_o", "intel3_s", "intel3_2"], ["intel"]),
    "like": ([], ["like_o"], ["like"]),
    "sinc": (["sinc1_1", "sinc2_1", "sinc3_1", "sinc1_s", "sinc1_2"], ["sinc_o", "sinc3_s", "sinc3_2"], ["sinc"]),
    "amb": (["amb1_1", "amb2_1", "amb3_1", "amb1_s", "amb1_2"], ["amb_o", "amb3_s", "amb3_2"], ["amb"]),
}
BASES = ["attr", "fun", "intel", "like", "sinc", "amb"]
STAGES = ["Stage1", "Stage2", "Final"]
SCORES = [f"{b}_{s}" for b in BASES for s in STAGES]

STAGE_SCORES_CTE = VALID_CARDS_CTE + """,
scores AS (
  SELECT card_id, iid, pid, "match", """ + ",\n    ".join(
    f'{_mean(cols)} AS {b}_{s}' for b in BASES for s, cols in zip(STAGES, STAGE_INPUTS[b])) + """
  FROM valid)"""

STAGE_SCORES_SQL = "WITH " + STAGE_SCORES_CTE + " SELECT * FROM scores"

MISSING_RATE_MATRIX_SQL = "WITH " + STAGE_SCORES_CTE + "\n" + "\nUNION ALL ".join(
    (f"SELECT '{b}' AS attribute, '{s}' AS stage, avg(CAST({b}_{s} IS NULL AS DOUBLE)) AS missing_rate FROM scores"
     if s != "Stage3" else f"SELECT '{b}', '{s}', 1.0")
    for b in BASES for s in ["Stage1", "Stage2", "Stage3", "Final"])

STAGE_MEANS_SQL = "WITH " + STAGE_SCORES_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{b}' AS attribute, '{s}' AS stage, avg({b}_{s}) AS mean FROM scores"
    for b in BASES for s in STAGES)

STAGE_MEANS_BY_OUTCOME_SQL = "WITH " + STAGE_SCORES_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT {m} AS \"match\", '{b}' AS attribute, '{s}' AS stage, "
    f"avg(CASE WHEN \"match\" = {m} THEN {b}_{s} END) AS mean FROM scores"
    for m in (0, 1) for b in BASES for s in STAGES)

ATTACH_GENDER_CTE = STAGE_SCORES_CTE + """,
lookup AS (SELECT DISTINCT iid, gender FROM valid),
gendered AS (SELECT s.*, l.gender FROM scores s LEFT JOIN lookup l ON s.iid IS NOT DISTINCT FROM l.iid)"""

ATTACH_GENDER_SQL = "WITH " + ATTACH_GENDER_CTE + " SELECT * FROM gendered"

_SHIFTS = [("d12", "Stage2", "Stage1"), ("df2", "Final", "Stage2")]
_COHORTS = [("all", "true"), ("match", '"match" = 1'), ("no_match", '"match" = 0')]
GROUP_SHIFT_GAP_SQL = "WITH " + ATTACH_GENDER_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS cohort, '{b}' AS attribute, '{n}' AS shift, "
    f"avg(CASE WHEN {cond} AND gender = 0 THEN {b}_{hi} - {b}_{lo} END) - "
    f"avg(CASE WHEN {cond} AND gender = 1 THEN {b}_{hi} - {b}_{lo} END) AS gap FROM gendered"
    for c, cond in _COHORTS for b in BASES for n, hi, lo in _SHIFTS)

STAGE_CORRELATION_SQL = "WITH " + STAGE_SCORES_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{s}' AS stage, '{a}' AS attr_a, '{b}' AS attr_b, "
    f"count(*) FILTER (WHERE {a}_{s} IS NOT NULL AND {b}_{s} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a}_{s} IS NOT NULL AND {b}_{s} IS NOT NULL) >= 2 "
    f"AND var_pop({a}_{s}) FILTER (WHERE {b}_{s} IS NOT NULL) > 0 "
    f"AND var_pop({b}_{s}) FILTER (WHERE {a}_{s} IS NOT NULL) > 0 "
    f"THEN corr({a}_{s}, {b}_{s}) END AS r FROM scores"
    for s in STAGES for i, a in enumerate(BASES) for b in BASES[i + 1:])

RECIPROCAL_CTE = STAGE_SCORES_CTE + """,
keyed AS (SELECT *, least(iid, pid) AS lo, greatest(iid, pid) AS hi FROM scores WHERE pid IS NOT NULL),
pairs AS (
  SELECT lo, hi, min(card_id) AS first_row,
         arg_min(iid, card_id) AS a, arg_min(pid, card_id) AS b,
         bool_or(iid = lo) AS has_lo, bool_or(iid = hi) AS has_hi
  FROM keyed GROUP BY lo, hi),
recip AS (SELECT a, b, first_row FROM pairs WHERE has_lo AND has_hi)"""

RECIPROCAL_PAIRS_SQL = "WITH " + RECIPROCAL_CTE + " SELECT * FROM recip"

DYAD_ROWS_CTE = RECIPROCAL_CTE + """,
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY iid, pid ORDER BY card_id) AS rn FROM keyed)
  WHERE rn = 1),
dyad AS (
  SELECT r.a, r.b, r.first_row, """ + ", ".join(f"x.{c} AS {c}_a" for c in SCORES) + ", " + ", ".join(
    f"y.{c} AS {c}_b" for c in SCORES) + """
  FROM recip r JOIN firsts x ON x.iid = r.a AND x.pid = r.b JOIN firsts y ON y.iid = r.b AND y.pid = r.a)"""

DYAD_ROWS_SQL = "WITH " + DYAD_ROWS_CTE + " SELECT * FROM dyad"

DYAD_SCORES_CTE = DYAD_ROWS_CTE + """,
dscore AS (
  SELECT a, b, first_row, (""" + " + ".join(
    f"CAST({c}_{side} IS NOT NULL AS INTEGER)" for side in ("a", "b") for c in SCORES) + """) / 48.0 AS completeness,
    abs(attr_Final_a - attr_Final_b) AS final_delta
  FROM dyad)"""

DYAD_SCORES_SQL = "WITH " + DYAD_SCORES_CTE + " SELECT * FROM dscore"

RANK_DYADS_SQL = "WITH " + DYAD_SCORES_CTE + """
SELECT row_number() OVER (ORDER BY completeness DESC, final_delta ASC, first_row ASC) AS rank, *
FROM dscore WHERE final_delta IS NOT NULL"""

TOP_CONVERGENT_SQL = "SELECT * FROM (" + RANK_DYADS_SQL + ") WHERE rank <= 5"

TOP_DIVERGENT_SQL = "WITH " + DYAD_SCORES_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY final_delta DESC, completeness DESC, first_row ASC) AS rank, *
  FROM dscore WHERE final_delta IS NOT NULL)
WHERE rank <= 5"""

STAGE_MEANS_BY_GENDER_SQL = "WITH " + ATTACH_GENDER_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT {g} AS gender, '{b}' AS attribute, '{s}' AS stage, "
    f"avg(CASE WHEN gender = {g} THEN {b}_{s} END) AS mean FROM gendered"
    for g in (0, 1) for b in BASES for s in STAGES)

WAVE_DYAD_AGREEMENT_SQL = "WITH " + VALID_CARDS_CTE + """
SELECT x.wave, count(*) AS pairs,
       100.0 * count(*) FILTER (WHERE x."dec" = y."dec") / nullif(count(x."dec" + y."dec"), 0) AS agree_rate,
       avg(abs(x.attr - y.attr)) AS mean_final_gap
FROM valid x JOIN valid y ON x.wave = y.wave AND x.iid = y.pid AND x.pid = y.iid AND x.iid <= x.pid
GROUP BY x.wave"""
