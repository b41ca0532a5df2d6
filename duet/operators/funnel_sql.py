"""Reference SQL (DuckDB dialect) for the funnel metrics, over the stored tables as views."""

from duet.operators.curation_sql import CLEAN_ENCOUNTERS_CTE, CURRENT_WAVES_CTE, VALID_CARDS_CTE

MATCH_KPIS_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """,
pairs AS (SELECT wave, lo, hi, max("match") AS m FROM clean GROUP BY wave, lo, hi)
SELECT count(*) AS interactions, count(*) FILTER (WHERE m = 1) AS matches,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE m = 1) / count(*) ELSE 0.0 END
         AS match_rate
FROM pairs"""

YES_RATE_BY_GENDER_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """
SELECT g.gender, coalesce(100.0 * avg(c."dec"), 0.0) AS yes_rate
FROM (VALUES (0), (1)) AS g(gender) LEFT JOIN clean c ON c.gender = g.gender
GROUP BY g.gender"""

DECISION_BREAKDOWN_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """,
cells(outcome, d, o) AS (VALUES ('both_yes', 1, 1), ('male_yes_female_no', 1, 0),
                                ('female_yes_male_no', 0, 1), ('both_no', 0, 0)),
counted AS (
  SELECT cells.outcome, count(c.card_id) AS pairs
  FROM cells LEFT JOIN clean c ON c.gender = 1 AND c."dec" = cells.d AND c.dec_o = cells.o
  GROUP BY cells.outcome)
SELECT outcome, pairs, 100.0 * pairs / nullif(sum(pairs) OVER (), 0) AS pct FROM counted"""

DECISION_FLOW_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """,
m AS (
  SELECT count(*) FILTER (WHERE "dec" = 1 AND dec_o = 1) AS yy,
         count(*) FILTER (WHERE "dec" = 1 AND dec_o = 0) AS yn,
         count(*) FILTER (WHERE "dec" = 0 AND dec_o = 1) AS ny,
         count(*) FILTER (WHERE "dec" = 0 AND dec_o = 0) AS nn
  FROM clean WHERE gender = 1)
SELECT 'All Interactions' AS source, 'Male Yes' AS target, yy + yn AS value FROM m
UNION ALL SELECT 'All Interactions', 'Male No', ny + nn FROM m
UNION ALL SELECT 'Male Yes', 'Mutual Match', yy FROM m
UNION ALL SELECT 'Male Yes', 'M Yes, F No', yn FROM m
UNION ALL SELECT 'Male No', 'F Yes, M No', ny FROM m
UNION ALL SELECT 'Male No', 'Both No', nn FROM m"""

LABEL_COUNTS_SQL = "WITH " + VALID_CARDS_CTE + """
SELECT 1 AS label, count(*) FILTER (WHERE "dec" = 1) AS n FROM valid
UNION ALL SELECT 0, count(*) FILTER (WHERE "dec" = 0) FROM valid"""

WAVE_FUNNEL_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + ", " + CURRENT_WAVES_CTE + """,
pairs AS (SELECT wave, lo, hi, max("match") AS m FROM clean GROUP BY wave, lo, hi),
pw AS (SELECT wave, count(*) AS interactions, count(*) FILTER (WHERE m = 1) AS matches
       FROM pairs GROUP BY wave),
rw AS (SELECT wave, count(DISTINCT iid) AS participants,
              100.0 * avg(CASE WHEN gender = 0 THEN "dec" END) AS female_yes_rate,
              100.0 * avg(CASE WHEN gender = 1 THEN "dec" END) AS male_yes_rate
       FROM clean GROUP BY wave)
SELECT pw.wave, w.event_date, w.condtn, rw.participants, pw.interactions, pw.matches,
       CASE WHEN pw.interactions > 0 THEN 100.0 * pw.matches / pw.interactions ELSE 0.0 END AS match_rate,
       rw.female_yes_rate, rw.male_yes_rate
FROM pw JOIN rw USING (wave) LEFT JOIN waves_current w USING (wave)"""

CONDITION_FUNNEL_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """,
pairs AS (SELECT condtn, wave, lo, hi, max("match") AS m FROM clean GROUP BY condtn, wave, lo, hi),
pc AS (SELECT condtn, count(*) AS interactions, count(*) FILTER (WHERE m = 1) AS matches
       FROM pairs GROUP BY condtn),
rc AS (SELECT condtn, 100.0 * avg("dec") AS yes_rate FROM clean GROUP BY condtn)
SELECT condtn, interactions, matches,
       CASE WHEN interactions > 0 THEN 100.0 * matches / interactions ELSE 0.0 END AS match_rate, yes_rate
FROM pc JOIN rc USING (condtn)"""

MONTHLY_MATCH_TREND_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + ", " + CURRENT_WAVES_CTE + """,
pairs AS (SELECT wave, lo, hi, max("match") AS m FROM clean GROUP BY wave, lo, hi)
SELECT strftime(w.event_date, '%Y-%m') AS month, count(DISTINCT p.wave) AS waves,
       count(*) AS interactions, count(*) FILTER (WHERE m = 1) AS matches,
       100.0 * count(*) FILTER (WHERE m = 1) / count(*) AS match_rate
FROM pairs p JOIN waves_current w USING (wave)
GROUP BY 1"""

FIELD_YES_RATES_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + """,
labels AS (SELECT code, min(label) AS label FROM codebook WHERE code_set = 'field_cd' GROUP BY code)
SELECT coalesce(l.label, 'unknown') AS label, count(DISTINCT c.iid) AS raters, count(*) AS "rows",
       100.0 * avg(c."dec") AS yes_rate, 100.0 * avg(c."match") AS match_rate
FROM clean c LEFT JOIN labels l ON c.field_cd = l.code
GROUP BY 1"""

# The cutoff is 14 days after the event began.
EARLY_VS_FINAL_FUNNEL_SQL = "WITH " + CURRENT_WAVES_CTE + """,
cards AS (SELECT s.wave, iid, pid, "dec", dec_o, keyed_at, card_id,
                 keyed_at < CAST(CAST(w.event_date AS TIMESTAMP) AS TIMESTAMPTZ) + INTERVAL 336 HOUR AS early
          FROM scorecards s JOIN waves_current w USING (wave) WHERE w.event_date IS NOT NULL AND pid IS NOT NULL),
sides AS (SELECT *, 'final' AS side FROM cards UNION ALL SELECT *, 'early' AS side FROM cards WHERE early),
latest AS (SELECT * FROM sides
           QUALIFY row_number() OVER (PARTITION BY side, wave, iid, pid ORDER BY keyed_at DESC, card_id DESC) = 1),
pairs AS (SELECT side, wave, max(CAST("dec" = 1 AND dec_o = 1 AS INT)) AS m FROM latest
          WHERE "dec" IS NOT NULL AND dec_o IS NOT NULL AND iid IS NOT NULL
          GROUP BY side, wave, least(iid, pid), greatest(iid, pid)),
counted AS (SELECT wave, count(*) FILTER (WHERE side = 'early') AS ei, count(*) FILTER (WHERE side = 'early' AND m = 1) AS em,
                   count(*) FILTER (WHERE side = 'final') AS fi, count(*) FILTER (WHERE side = 'final' AND m = 1) AS fm
            FROM pairs GROUP BY wave)
SELECT wave, ei AS early_interactions, em AS early_matches, CASE WHEN ei > 0 THEN 100.0 * em / ei ELSE 0.0 END AS early_rate,
       fi AS final_interactions, fm AS final_matches, CASE WHEN fi > 0 THEN 100.0 * fm / fi ELSE 0.0 END AS final_rate
FROM counted"""

# Exact counts; the job itself estimates them.
FUNNEL_CUBE_SQL = "WITH " + CLEAN_ENCOUNTERS_CTE + ", " + CURRENT_WAVES_CTE + """,
rows AS (SELECT coalesce(strftime(w.event_date, '%Y-%m'), 'unknown') AS month, CAST(c.condtn AS VARCHAR) AS condtn,
                CAST(gender AS VARCHAR) AS gender, iid, (c.wave, lo, hi) AS pair, "match" AS m
         FROM clean c LEFT JOIN waves_current w USING (wave))
SELECT coalesce(month, 'all') AS month, coalesce(condtn, 'all') AS condtn, coalesce(gender, 'all') AS gender,
       count(DISTINCT iid) AS participants, count(DISTINCT pair) AS interactions,
       count(DISTINCT pair) FILTER (WHERE m = 1) AS matches
FROM rows GROUP BY CUBE (month, condtn, gender)"""
