"""Reference SQL (DuckDB dialect) for the person table and persona axes."""

from duet.operators.curation_sql import VALID_CARDS_CTE

_PEOPLE = [("wave", "wave"), ("gender", "gender"), ("age", "age"), ("attr_self", "attr3_1"),
           ("sinc_self", "sinc3_1"), ("intel_self", "intel3_1"), ("fun_self", "fun3_1"),
           ("amb_self", "amb3_1"), ("go_out", "go_out"), ("date_freq", '"date"')]
_FILLED = ["age", "attr_self", "sinc_self", "intel_self", "fun_self", "amb_self", "go_out", "date_freq"]

PERSON_TABLE_CTE = VALID_CARDS_CTE + """,
people AS (
  SELECT iid, """ + ",\n    ".join(
    f"arg_min({src}, card_id) FILTER (WHERE {src} IS NOT NULL) AS {dst}" for dst, src in _PEOPLE) + """
  FROM valid WHERE wave IS NOT NULL GROUP BY iid),
med AS (SELECT """ + ", ".join(f"median({c}) AS m_{c}" for c in _FILLED) + """ FROM people),
persons AS (
  SELECT iid, wave, gender, """ + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in _FILLED) + """,
         8 - coalesce(go_out, m_go_out) AS go_out_reversed
  FROM people, med)"""

PERSONA_TABLE_SQL = "WITH " + PERSON_TABLE_CTE + " SELECT * FROM persons"

_Z = ["fun_self", "go_out_reversed", "date_freq", "intel_self", "amb_self", "sinc_self"]


def _z(c, src):
    return (f"CASE WHEN n_{c} = 0 THEN 0.0 WHEN n_{c} = 1 THEN NULL WHEN lo_{c} = hi_{c} THEN 0.0 "
            f"ELSE ({src} - mu_{c}) / sd_{c} END")


PERSONA_AXES_SQL = "WITH " + PERSON_TABLE_CTE + """,
s1 AS (SELECT """ + ", ".join(
    f"count({c}) AS n_{c}, avg({c}) AS mu_{c}, stddev_samp({c}) AS sd_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}"
    for c in _Z) + """ FROM persons),
raw AS (
  SELECT iid,
    (""" + _z("fun_self", "fun_self") + ") + (" + _z("go_out_reversed", "go_out_reversed") + ") + (" + _z(
    "date_freq", "date_freq") + """) AS extraversion_raw,
    (""" + _z("intel_self", "intel_self") + ") + (" + _z("amb_self", "amb_self") + ") - (" + _z(
    "sinc_self", "sinc_self") + """) AS rationality_raw
  FROM persons, s1),
s2 AS (SELECT """ + ", ".join(
    f"count({c}) AS n_{c}, avg({c}) AS mu_{c}, stddev_samp({c}) AS sd_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}"
    for c in ["extraversion_raw", "rationality_raw"]) + """ FROM raw)
SELECT iid, extraversion_raw, rationality_raw,
  greatest(-3.0, least(3.0, """ + _z("extraversion_raw", "extraversion_raw") + """)) AS extraversion,
  greatest(-3.0, least(3.0, """ + _z("rationality_raw", "rationality_raw") + """)) AS rationality
FROM raw, s2"""
