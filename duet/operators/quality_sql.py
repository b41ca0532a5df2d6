"""Reference SQL (DuckDB dialect) for triangle, trajectory, survey and audit results."""

from duet.operators.curation_sql import (CLEAN_ENCOUNTERS_CTE, CURRENT_WAVES_CTE, LATEST_FOLLOWUPS_CTE,
                                         VALID_CARDS_CTE)

_R = ["attr", "sinc", "intel", "fun", "amb", "shar", '"like"']
_ISUM = " + ".join(f"coalesce({c}, 0)" for c in _R)
_ICNT = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _R)

TRIANGLE_CTE = VALID_CARDS_CTE + """,
base AS (SELECT card_id, attr1_1 AS pre_attraction, (""" + _ISUM + ") / nullif(" + _ICNT + """, 0) AS interaction_score,
                "dec" AS decision FROM valid),
kept AS (SELECT * FROM base WHERE pre_attraction IS NOT NULL AND interaction_score IS NOT NULL AND decision IS NOT NULL),
rng AS (SELECT min(pre_attraction) AS p0, max(pre_attraction) AS p1, min(interaction_score) AS i0,
               max(interaction_score) AS i1 FROM kept),
normed AS (SELECT kept.*, CASE WHEN p1 > p0 THEN (pre_attraction - p0) / (p1 - p0) END AS pre_norm,
                  CASE WHEN i1 > i0 THEN (interaction_score - i0) / (i1 - i0) END AS int_norm FROM kept, rng),
w AS (SELECT *, 0.8 * pre_norm + 0.1 AS pu, 0.8 * int_norm + 0.1 AS pv, 0.8 * decision + 0.1 AS pw FROM normed),
abc AS (SELECT * EXCLUDE (pu, pv, pw), pu / (pu + pv + pw) AS a, pv / (pu + pv + pw) AS b, pw / (pu + pv + pw) AS c FROM w),
pts AS (
  SELECT card_id, pre_attraction, interaction_score, decision, pre_norm, int_norm, a, b, c,
    CASE WHEN b + c / 2 < 0 THEN 0.0 WHEN b + c / 2 > 1 THEN 1.0 ELSE b + c / 2 END AS x,
    CASE WHEN c * sqrt(3) / 2 < 0 THEN 0.0 WHEN c * sqrt(3) / 2 > sqrt(3) / 2 THEN sqrt(3) / 2 ELSE c * sqrt(3) / 2 END AS y,
    CASE WHEN ((a - (a + b + c) / 3) ^ 2 + (b - (a + b + c) / 3) ^ 2 + (c - (a + b + c) / 3) ^ 2) / 3 / 0.25 > 1 THEN 1.0
         ELSE ((a - (a + b + c) / 3) ^ 2 + (b - (a + b + c) / 3) ^ 2 + (c - (a + b + c) / 3) ^ 2) / 3 / 0.25 END
      AS interaction_effect
  FROM abc)"""

TRIANGLE_POINTS_SQL = "WITH " + TRIANGLE_CTE + " SELECT * FROM pts"

TRIANGLE_SUMMARY_SQL = "WITH " + TRIANGLE_CTE + """
SELECT count(*) AS n, avg(pre_attraction) AS mean_pre_attraction, avg(interaction_score) AS mean_interaction_score,
       avg(decision) AS mean_decision, avg(interaction_effect) FILTER (WHERE decision = 1) AS effect_yes,
       avg(interaction_effect) FILTER (WHERE decision = 0) AS effect_no
FROM pts"""

_NINE = ["attr1_1", "intel1_1", "fun1_1", "attr2_1", "intel2_1", "fun2_1", "attr3_1", "intel3_1", "fun3_1"]


def _log30(c):
    return (f"CASE WHEN hi_{c} = lo_{c} THEN 15.0 ELSE 30 * (ln({c} - lo_{c} + 2) - ln(2)) "
            f"/ (ln(hi_{c} - lo_{c} + 2) - ln(2)) END")


TRAJECTORY_CTE = VALID_CARDS_CTE + """,
tk AS (SELECT * FROM valid WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _NINE) + """),
tr AS (SELECT """ + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _NINE) + """ FROM tk),
traj AS (
  SELECT card_id, "dec", """ + ",\n    ".join(
    "(" + " + ".join(_log30(c) for c in _NINE[i:i + 3]) + f") / 3 AS stage{i // 3 + 1}_avg" for i in (0, 3, 6)) + """
  FROM tk, tr)"""

TRAJECTORY_SCORES_SQL = "WITH " + TRAJECTORY_CTE + " SELECT * FROM traj"

TRAJECTORY_COLUMN_SUMMARY_SQL = "WITH " + TRAJECTORY_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT 'stage{i}_avg' AS name, min(stage{i}_avg) AS min, max(stage{i}_avg) AS max, avg(stage{i}_avg) AS mean FROM traj"
    for i in (1, 2, 3))

FOLLOWUP_CONTACT_RATES_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + ", " + LATEST_FOLLOWUPS_CTE + """,
m AS (SELECT iid, max("match") AS mm FROM clean GROUP BY iid)
SELECT fu.wave, CAST(coalesce(m.mm, 0) AS INTEGER) AS matched, count(*) AS respondents,
       count(*) FILTER (WHERE you_call > 0) AS called, count(*) FILTER (WHERE date_3 = 1) AS dated,
       100.0 * count(*) FILTER (WHERE date_3 = 1) / nullif(count(date_3), 0) AS date_rate
FROM fu LEFT JOIN m USING (iid)
GROUP BY 1, 2"""

_T6 = ["attr", "sinc", "intel", "fun", "amb", "shar"]
PREFERENCE_DRIFT_SQL = "WITH " + VALID_CARDS_CTE + ", " + LATEST_FOLLOWUPS_CTE + """,
p AS (SELECT iid, """ + ", ".join(
    f"arg_min({a}1_1, card_id) FILTER (WHERE {a}1_1 IS NOT NULL) AS w1_{a}, "
    f"arg_min({a}1_2, card_id) FILTER (WHERE {a}1_2 IS NOT NULL) AS w2_{a}" for a in _T6) + """
      FROM valid GROUP BY iid)
""" + "\nUNION ALL ".join(
    f"SELECT p.iid, '{a}' AS attribute, w1_{a} AS weight_1, w2_{a} AS weight_2, fu.{a}1_3 AS weight_3 "
    f"FROM p LEFT JOIN fu USING (iid)" for a in _T6)

_T5 = ["attr", "sinc", "intel", "fun", "amb"]
SELF_VS_RECEIVED_RATINGS_SQL = "WITH " + VALID_CARDS_CTE + """,
own AS (SELECT iid, """ + ", ".join(
    f"arg_min({a}3_1, card_id) FILTER (WHERE {a}3_1 IS NOT NULL) AS s_{a}" for a in _T5) + """ FROM valid GROUP BY iid),
got AS (SELECT pid AS iid, """ + ", ".join(f"avg({a}) AS r_{a}, count({a}) AS n_{a}" for a in _T5) + """
        FROM valid WHERE pid IS NOT NULL GROUP BY pid),
everyone AS (SELECT iid FROM own UNION SELECT iid FROM got)
""" + "\nUNION ALL ".join(
    f"SELECT e.iid, '{a}' AS attribute, s_{a} AS self_rating, r_{a} AS received_mean, coalesce(n_{a}, 0) AS n_ratings, "
    f"s_{a} - r_{a} AS gap FROM everyone e LEFT JOIN own USING (iid) LEFT JOIN got USING (iid)" for a in _T5)

_GROUPS = [("trajectory_stage1", ["attr1_1", "intel1_1", "fun1_1"]),
           ("trajectory_stage2", ["attr2_1", "intel2_1", "fun2_1"]),
           ("trajectory_stage3", ["attr3_1", "intel3_1", "fun3_1"]),
           ("triangle", ["attr1_1", "attr", "sinc", "intel", "fun", "amb", "shar", '"like"', '"dec"']),
           ("funnel", ["iid", "pid", "wave", "gender", '"dec"', "dec_o"])]
TABLE_AUDIT_SQL = "\nUNION ALL ".join(
    f"SELECT '{g}' AS \"group\", {len(cols)} AS n_expected, {len(cols)} AS n_available, count(*) AS n_rows, "
    f"90 AS n_columns, count(*) FILTER (WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)}) AS n_complete "
    f"FROM scorecards" for g, cols in _GROUPS)

MATCH_FLAG_AUDIT_SQL = "WITH " + VALID_CARDS_CTE + """
SELECT card_id, wave, iid, pid, "dec", dec_o, "match" AS stored_match,
       CASE WHEN "dec" = 1 AND dec_o = 1 THEN 1 ELSE 0 END AS derived_match
FROM valid
WHERE "match" IS NULL OR "match" <> CASE WHEN "dec" = 1 AND dec_o = 1 THEN 1 ELSE 0 END"""

MIRROR_AUDIT_SQL = "WITH " + VALID_CARDS_CTE + """,
v AS (SELECT * FROM valid WHERE pid IS NOT NULL)
SELECT x.card_id, x.wave, x.iid, x.pid,
       CASE WHEN y.card_id IS NULL THEN 'no_mirror' ELSE 'decision_mismatch' END AS status
FROM v x LEFT JOIN v y ON y.wave = x.wave AND y.iid = x.pid AND y.pid = x.iid
WHERE y.card_id IS NULL OR x.dec_o IS DISTINCT FROM y."dec\""""

LATE_SCORECARDS_SQL = "WITH " + CURRENT_WAVES_CTE + """,
d AS (SELECT DISTINCT card_id, wave, keyed_at FROM scorecards),
l AS (SELECT d.card_id, d.wave, w.event_date, d.keyed_at,
             CAST(floor((epoch_us(d.keyed_at) - epoch_us(CAST(w.event_date AS TIMESTAMP))) / 86400000000.0) AS INTEGER)
               AS days_late
      FROM d JOIN waves_current w USING (wave))
SELECT * FROM l WHERE days_late > 14"""
