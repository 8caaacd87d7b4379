"""What the live jobs hold once they have seen their whole feed, stated in DuckDB SQL for the tests."""

from viewmart.ingest.sql import ADMITTED_FORMS_CTES, CHECKED_FORMS_CTES
from viewmart.reports.sql import COMPLETION_PCT, DAY_KIND

_DISTINCT_REPORTS = "(SELECT DISTINCT * FROM watch_progress)"

INGEST_STREAM_SQL = f"""
WITH {ADMITTED_FORMS_CTES}
SELECT full_date, count(*) AS view_count, sum(minutes_watched)::BIGINT AS total_minutes,
       count(*) FILTER (is_signup) AS new_users
FROM admitted GROUP BY full_date
"""

DASHBOARD_TOTALS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{breakdown}' AS breakdown, label, count(*) AS view_count, sum(minutes_watched)::BIGINT AS total_minutes,
               {COMPLETION_PCT} AS completion_pct
        FROM (SELECT *, {label} AS label FROM fact_view {join}) GROUP BY label"""
    for breakdown, label, join in (
        ("total", "'all'", ""),
        ("genre", "genre", "JOIN dim_title USING (title_id)"),
        ("device", "device_type", "JOIN dim_device USING (device_id)"),
        ("month", "printf('%04d-%02d', year, month)", "JOIN dim_date USING (date_id)"),
        ("weekend", DAY_KIND, "JOIN dim_date USING (date_id)"),
    )
)

HOURLY_AUDIENCE_SQL = f"""
SELECT date_trunc('hour', reported_at) AS hour_start, device_type, count(*) AS report_count,
       count(DISTINCT user_id) AS viewers,
       count(*) FILTER (watched_fraction > 0.9::DOUBLE AND watched_fraction <= 1) AS completed_count
FROM {_DISTINCT_REPORTS} JOIN dim_device USING (device_id) GROUP BY ALL
"""

TRENDING_TITLES_SQL = f"""
SELECT last_day, (row_number() OVER (PARTITION BY last_day ORDER BY count(*) DESC, title_id))::INT AS position,
       title_id, count(*) AS report_count
FROM (SELECT title_id, reported_at::DATE + unnest(range(7))::INT AS last_day FROM {_DISTINCT_REPORTS})
SEMI JOIN dim_title USING (title_id)
GROUP BY last_day, title_id QUALIFY position <= 8
"""

CONTINUE_WATCHING_SQL = """
SELECT user_id, title_id, progress_id, reported_at, watched_fraction
FROM watch_progress
WHERE user_id IS NOT NULL AND title_id IS NOT NULL AND watched_fraction BETWEEN 0 AND 1 AND NOT isnan(watched_fraction)
QUALIFY row_number() OVER (PARTITION BY user_id, title_id ORDER BY reported_at DESC, progress_id DESC) = 1
    AND watched_fraction <= 0.9::DOUBLE
"""

VIEWING_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *,
        reported_at > lag(reported_at) OVER (PARTITION BY user_id ORDER BY reported_at) + INTERVAL 60 MINUTE AS opens
    FROM {_DISTINCT_REPORTS} WHERE user_id IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY reported_at) AS sitting FROM gaps)
SELECT user_id, min(reported_at) AS session_start, max(reported_at) AS session_end, count(*) AS report_count,
       count(DISTINCT title_id) AS title_count
FROM numbered GROUP BY user_id, sitting
"""

REJECT_MONITOR_SQL = f"""
WITH {CHECKED_FORMS_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY full_date) AS all_forms FROM forms)
SELECT full_date, field_name, count(*) AS failures, count(*) / all_forms AS failure_share
FROM (SELECT full_date, all_forms, unnest(bad_answers || bad_ids) AS field_name FROM counted)
GROUP BY full_date, field_name, all_forms
"""
