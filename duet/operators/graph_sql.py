"""Reference SQL (DuckDB dialect) for the meeting graph, over the stored tables as views."""

from duet.operators.curation_sql import CLEAN_ENCOUNTERS_CTE

YES_EDGES_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """
SELECT card_id, uid AS source, uid_partner AS target, gender AS source_gender, wave
FROM clean WHERE "dec" = 1"""

MATCH_EDGES_CTE = CLEAN_ENCOUNTERS_CTE + """,
medges AS (SELECT card_id, uid AS source, uid_partner AS target, wave FROM clean WHERE "match" = 1),
nb AS (
  SELECT uid, other, min(card_id) AS first_card FROM (
    SELECT source AS uid, target AS other, card_id FROM medges
    UNION ALL SELECT target, source, card_id FROM medges)
  GROUP BY uid, other)"""

MATCH_EDGES_SQL = "WITH " + MATCH_EDGES_CTE + " SELECT * FROM medges"

MATCH_ADJACENCY_SQL = "WITH " + MATCH_EDGES_CTE + """
SELECT uid, list(other ORDER BY first_card, other) AS matches FROM nb GROUP BY uid"""

DECISION_ADJACENCY_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """
SELECT uid,
  coalesce(list(uid_partner ORDER BY card_id) FILTER (WHERE "dec" = 1), []) AS said_yes,
  coalesce(list(uid_partner ORDER BY card_id) FILTER (WHERE dec_o = 1), []) AS received_yes
FROM clean GROUP BY uid"""

NODES_CTE = CLEAN_ENCOUNTERS_CTE + """,
nodes AS (
  SELECT uid,
    arg_min(gender, card_id) FILTER (WHERE gender IS NOT NULL) AS gender,
    arg_min(age, card_id) FILTER (WHERE age IS NOT NULL) AS age,
    arg_min(attr3_1, card_id) FILTER (WHERE attr3_1 IS NOT NULL) AS attr,
    arg_min(sinc3_1, card_id) FILTER (WHERE sinc3_1 IS NOT NULL) AS sinc,
    arg_min(intel3_1, card_id) FILTER (WHERE intel3_1 IS NOT NULL) AS intel,
    arg_min(fun3_1, card_id) FILTER (WHERE fun3_1 IS NOT NULL) AS fun,
    arg_min(amb3_1, card_id) FILTER (WHERE amb3_1 IS NOT NULL) AS amb
  FROM clean GROUP BY uid)"""

_T = ["attr", "sinc", "intel", "fun", "amb"]
NODE_PROFILES_CTE = NODES_CTE + """,
med AS (SELECT """ + ", ".join(f"median({t}) AS m_{t}" for t in _T) + """ FROM nodes),
filled AS (SELECT uid, gender, age, """ + ", ".join(f"coalesce({t}, m_{t}) AS {t}" for t in _T) + """
           FROM nodes, med),
rng AS (SELECT """ + ", ".join(f"min({t}) AS lo_{t}, max({t}) AS hi_{t}" for t in _T) + """ FROM filled),
profiles AS (SELECT uid, gender, age, """ + ", ".join(
    f"CASE WHEN hi_{t} = lo_{t} THEN 0.0 ELSE ({t} - lo_{t}) / (hi_{t} - lo_{t}) END AS {t}" for t in _T) + """
             FROM filled, rng)"""

NODE_PROFILES_SQL = "WITH " + NODE_PROFILES_CTE + " SELECT * FROM profiles"

NODE_ORDINAL_SQL = "WITH " + NODES_CTE + """
SELECT uid, row_number() OVER (ORDER BY uid) - 1 AS idx, count(*) OVER () AS n FROM nodes"""

NODE_DEGREES_SQL = "WITH " + MATCH_EDGES_CTE + """
SELECT n.uid, coalesce(m.k, 0) AS n_matches, coalesce(d.s, 0) AS n_said_yes, coalesce(d.r, 0) AS n_received_yes
FROM (SELECT DISTINCT uid FROM clean) n
LEFT JOIN (SELECT uid, count(*) AS k FROM nb GROUP BY uid) m USING (uid)
LEFT JOIN (SELECT uid, count(*) FILTER (WHERE "dec" = 1) AS s, count(*) FILTER (WHERE dec_o = 1) AS r
           FROM clean GROUP BY uid) d USING (uid)"""

NODE_PANELS_SQL = "WITH d AS (" + NODE_DEGREES_SQL + "), p AS (" + NODE_PROFILES_SQL + """)
SELECT p.uid, p.uid || ' (' || CASE WHEN gender = 1 THEN 'M' ELSE 'F' END || ', '
         || CASE WHEN coalesce(trunc(age), 0) = 0 THEN 'N/A' ELSE CAST(CAST(trunc(age) AS INTEGER) AS VARCHAR) END
         || ')' AS title,
       [""" + ", ".join(f"CAST(floor(coalesce({t}, 0.5) * 100 + 0.5) AS INTEGER)" for t in _T) + """] AS dims_pct,
       n_matches, n_said_yes, n_received_yes
FROM p JOIN d USING (uid)"""

EGO_EDGES_CTE = MATCH_EDGES_CTE + """,
node_ids AS (SELECT DISTINCT uid FROM clean),
m AS (SELECT DISTINCT uid AS ego, other FROM nb),
s AS (SELECT DISTINCT uid AS ego, uid_partner AS other FROM clean WHERE "dec" = 1),
r AS (SELECT DISTINCT uid AS ego, uid_partner AS other FROM clean WHERE dec_o = 1),
ego_all AS (
  SELECT ego, other, 'match' AS kind FROM m
  UNION ALL SELECT ego, other, 'said_yes' FROM (SELECT * FROM s EXCEPT SELECT * FROM m)
  UNION ALL SELECT ego, other, 'received_yes' FROM (SELECT * FROM r EXCEPT SELECT * FROM m EXCEPT SELECT * FROM s)),
ego_kept AS (
  SELECT * FROM ego_all
  WHERE ego IN (SELECT uid FROM node_ids) AND other IN (SELECT uid FROM node_ids))"""

EGO_EDGES_SQL = "WITH " + EGO_EDGES_CTE + " SELECT * FROM ego_kept"

EGO_RELATIONS_SQL = "WITH " + EGO_EDGES_CTE + """,
egos AS (SELECT uid AS ego FROM node_ids ORDER BY uid LIMIT 3)
SELECT e.ego, n.uid,
  CASE WHEN e.ego = n.uid THEN 'self' ELSE coalesce(k.kind, 'unrelated') END AS relation
FROM egos e CROSS JOIN node_ids n LEFT JOIN ego_kept k ON k.ego = e.ego AND k.other = n.uid"""

TOP_RECEIVED_YES_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, uid_partner) AS INTEGER) AS rank,
         uid_partner AS uid, count(*) AS received
  FROM clean WHERE "dec" = 1 GROUP BY uid_partner)
WHERE rank <= 10"""
