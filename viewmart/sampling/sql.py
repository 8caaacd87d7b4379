"""DuckDB reference queries used to test the non-random weights."""

RANK_WEIGHTS_SQL = """
SELECT user_id, position,
       (CASE plan WHEN 'free' THEN 0.6 WHEN 'basico' THEN 1.0 WHEN 'premium' THEN 1.5 END)::DOUBLE / position AS weight
FROM (SELECT *, row_number() OVER (ORDER BY user_id) AS position FROM dim_user)
"""

CALENDAR_WEIGHTS_SQL = """
SELECT date_id, full_date,
       (0.6::DOUBLE + 1.2::DOUBLE * (row_number() OVER (ORDER BY date_id) - 1) / count(*) OVER ())
       * (CASE is_weekend WHEN 1 THEN 1.8 ELSE 1 END)::DOUBLE AS weight
FROM dim_date
"""

RAKED_WEIGHTS_SQL = r"""
WITH RECURSIVE accounts AS (
    SELECT user_id, plan, floor(age / 10) AS decade, user_id IN (SELECT user_id FROM fact_view) AS is_viewer,
        nfc_normalize(lower(regexp_replace(country, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))) AS land
    FROM dim_user
),
viewers AS (FROM accounts WHERE is_viewer),
steps AS (
    SELECT 0 AS step, user_id, [plan, decade::VARCHAR, land] AS traits, is_viewer::INT::DOUBLE AS weight
    FROM accounts
    WHERE plan IN (SELECT plan FROM viewers) AND decade IN (SELECT decade FROM viewers)
        AND land IN (SELECT land FROM viewers)
    UNION ALL
    SELECT step + 1, user_id, traits, weight * count(*) OVER alike / sum(weight) OVER alike
    FROM steps WHERE step < 60 WINDOW alike AS (PARTITION BY traits[step % 3 + 1])
)
SELECT user_id, weight FROM steps WHERE step = 60 AND weight > 0
"""
