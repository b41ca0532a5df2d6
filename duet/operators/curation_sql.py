"""Reference SQL (DuckDB dialect) for curation, over views named after the stored tables.

Used by the test suite to check the Spark operators against an independent
statement of the same rules.  The ``*_CTE`` pieces are common table
expressions that the other reference statements build on.
"""

VALID_CARDS_CTE = """
valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY wave, iid, pid, CASE WHEN pid IS NULL THEN card_id END
      ORDER BY keyed_at DESC, card_id DESC) AS rn
    FROM scorecards)
  WHERE rn = 1)"""

CLEAN_ENCOUNTERS_CTE = VALID_CARDS_CTE + """,
clean AS (
  SELECT card_id, iid, pid, wave, gender, "dec", dec_o,
         CASE WHEN "dec" = 1 AND dec_o = 1 THEN 1 ELSE 0 END AS "match",
         age, attr3_1, sinc3_1, intel3_1, fun3_1, amb3_1,
         CAST(wave AS VARCHAR) || '_' || CAST(iid AS VARCHAR) AS uid,
         CAST(wave AS VARCHAR) || '_' || CAST(pid AS VARCHAR) AS uid_partner,
         least(iid, pid) AS lo, greatest(iid, pid) AS hi,
         CAST(wave AS VARCHAR) || '_(' || CAST(least(iid, pid) AS VARCHAR) || ', '
           || CAST(greatest(iid, pid) AS VARCHAR) || ')' AS pair_key_wave,
         condtn, field_cd
  FROM valid
  WHERE "dec" IS NOT NULL AND dec_o IS NOT NULL AND iid IS NOT NULL AND pid IS NOT NULL)"""

CURRENT_WAVES_CTE = """
waves_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY wave
      ORDER BY updated_at DESC, n_signed_up DESC NULLS LAST, venue DESC NULLS LAST,
               city DESC NULLS LAST, event_date DESC NULLS LAST, condtn DESC NULLS LAST,
               max_dates DESC NULLS LAST, notes DESC NULLS LAST) AS rn
    FROM waves)
  WHERE rn = 1)"""

LATEST_FOLLOWUPS_CTE = """
fu AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY iid ORDER BY submitted_at DESC, response_id DESC) AS rn
    FROM followups)
  WHERE rn = 1)"""

CURATED_CARDS_SQL = "WITH " + VALID_CARDS_CTE + """
SELECT card_id, keyed_at, wave, iid, pid, "dec", dec_o, "match", attr,
  coalesce("dec" NOT IN (0, 1), false) OR coalesce(dec_o NOT IN (0, 1), false)
  OR coalesce("match" NOT IN (0, 1), false)
  OR coalesce(attr < 0 OR attr > 10, false) OR coalesce(sinc < 0 OR sinc > 10, false)
  OR coalesce(intel < 0 OR intel > 10, false) OR coalesce(fun < 0 OR fun > 10, false)
  OR coalesce(amb < 0 OR amb > 10, false) OR coalesce(shar < 0 OR shar > 10, false)
  OR coalesce("like" < 0 OR "like" > 10, false) OR coalesce(prob < 0 OR prob > 10, false)
  OR coalesce(attr_o < 0 OR attr_o > 10, false) OR coalesce(sinc_o < 0 OR sinc_o > 10, false)
  OR coalesce(intel_o < 0 OR intel_o > 10, false) OR coalesce(fun_o < 0 OR fun_o > 10, false)
  OR coalesce(amb_o < 0 OR amb_o > 10, false) OR coalesce(shar_o < 0 OR shar_o > 10, false)
  OR coalesce(like_o < 0 OR like_o > 10, false) OR coalesce(prob_o < 0 OR prob_o > 10, false)
  OR coalesce(pid = iid, false) AS in_quarantine
FROM valid"""

CLEAN_ENCOUNTERS_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """
SELECT * EXCLUDE (condtn, field_cd) FROM clean"""

CURRENT_WAVES_SQL = "WITH " + CURRENT_WAVES_CTE + " SELECT * FROM waves_current"

LATEST_FOLLOWUPS_SQL = "WITH " + LATEST_FOLLOWUPS_CTE + """
SELECT iid, response_id, wave, submitted_at, you_call, them_cal, date_3, numdate3, num_in_3,
       attr1_3, sinc1_3, intel1_3, fun1_3, amb1_3, shar1_3, attr3_3, sinc3_3, intel3_3, fun3_3,
       amb3_3, comments
FROM fu"""

COMPLETED_CARDS_SQL = "WITH " + VALID_CARDS_CTE + """,
named AS (
  SELECT v.* REPLACE (CASE WHEN v.pid <> v.iid THEN v.pid ELSE (
      SELECT CASE WHEN count(DISTINCT o.iid) = 1 THEN min(o.iid) END FROM valid o
      WHERE o.wave = v.wave AND o.iid <> v.iid AND o.pid = v.iid AND o.id = v.partner AND o.partner = v.id) END AS pid)
  FROM valid v),
kept AS (
  SELECT * FROM named WHERE pid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY wave, iid, pid ORDER BY keyed_at DESC, card_id DESC) = 1)
SELECT wave, iid, pid, card_id, false AS rebuilt, "dec", dec_o, attr, sinc, intel, fun, amb, shar, "like", prob, met FROM kept
UNION ALL
SELECT wave, pid, iid, card_id, true, dec_o, "dec", attr_o, sinc_o, intel_o, fun_o, amb_o, shar_o, like_o, prob_o, met_o
FROM kept k WHERE NOT EXISTS (SELECT 1 FROM kept m WHERE m.wave = k.wave AND m.iid = k.pid AND m.pid = k.iid)"""
