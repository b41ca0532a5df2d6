"""Reference SQL (DuckDB) for event records in force and keying sessions."""

CARDS_WITH_EVENT_RECORD_SQL = """
WITH cards AS (SELECT DISTINCT card_id, wave, keyed_at FROM scorecards),
ranked AS (
  SELECT c.card_id, v.updated_at, v.venue, v.n_signed_up,
         row_number() OVER (PARTITION BY c.card_id ORDER BY v.updated_at DESC, v.n_signed_up DESC NULLS LAST, v.venue DESC NULLS LAST) AS rn
  FROM cards c JOIN waves v ON v.wave = c.wave AND v.updated_at <= c.keyed_at)
SELECT c.card_id, c.wave, c.keyed_at, r.updated_at AS record_updated_at, r.venue, r.n_signed_up,
       EXISTS (SELECT 1 FROM waves v WHERE v.wave = c.wave AND v.updated_at > c.keyed_at) AS changed_later
FROM cards c LEFT JOIN ranked r ON r.card_id = c.card_id AND r.rn = 1"""

KEYING_SESSIONS_SQL = """
WITH cards AS (SELECT DISTINCT card_id, wave, keyed_at, "match", "dec", dec_o FROM scorecards),
flagged AS (
  SELECT *, CASE WHEN keyed_at - lag(keyed_at) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first_of_session
  FROM cards WINDOW w AS (PARTITION BY wave ORDER BY keyed_at)),
numbered AS (
  SELECT *, sum(first_of_session) OVER (PARTITION BY wave ORDER BY keyed_at, first_of_session DESC, card_id ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged)
SELECT wave, min(keyed_at) AS started_at, max(keyed_at) AS ended_at, count(*) AS cards,
       count(*) FILTER ("match" IS DISTINCT FROM CASE WHEN "dec" = 1 AND dec_o = 1 THEN 1 ELSE 0 END) AS wrong_flags
FROM numbered GROUP BY wave, session"""
