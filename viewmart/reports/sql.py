"""DuckDB reference queries used to test the reports, dashboard datasets and listings."""


def round_half_up_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for the exact ratio of two non-negative integers, rounded half up."""
    scale = 10**decimals
    return f"CAST((({numerator}) * {10 * scale} // nullif({denominator}, 0) + 5) // 10 AS DOUBLE) / {scale}"


COMPLETION_PCT = round_half_up_sql("100 * sum(completed)", "count(completed)", 1)
AVG_RATING = round_half_up_sql("sum(rating)", "count(rating)", 2)
WHOLE_HOURS = "CAST(round_even(sum(minutes_watched) / 60, 0) AS BIGINT)"
DAY_KIND = "CASE is_weekend WHEN 1 THEN 'Fim de semana' ELSE 'Dia de semana' END"

_TITLES_BY_VIEWS = """
SELECT title_id, title, genre, count(*) AS view_count
FROM fact_view JOIN dim_title USING (title_id)
GROUP BY ALL ORDER BY view_count DESC, title_id
"""

_USER_MINUTES = """
SELECT user_id, user_name, plan, sum(minutes_watched)::BIGINT AS total_minutes
FROM fact_view JOIN dim_user USING (user_id) GROUP BY ALL
"""

TOP_TITLES_SQL = f"{_TITLES_BY_VIEWS} LIMIT 5"

USER_RANKING_SQL = f"""
SELECT *, (rank() OVER (ORDER BY total_minutes DESC))::INT AS user_rank
FROM ({_USER_MINUTES}) ORDER BY total_minutes DESC, user_id LIMIT 10
"""

DEVICE_COMPLETION_SQL = f"""
SELECT device_type, count(*) AS view_count, {COMPLETION_PCT} AS completion_pct
FROM fact_view JOIN dim_device USING (device_id)
GROUP BY ALL ORDER BY completion_pct DESC, device_type
"""

MONTHLY_AUDIENCE_SQL = """
SELECT year, month, count(*) AS view_count, sum(minutes_watched)::BIGINT AS total_minutes
FROM fact_view JOIN dim_date USING (date_id) GROUP BY ALL ORDER BY year, month
"""

GENRE_BY_PLAN_SQL = """
SELECT plan, genre, count(*) AS view_count
FROM fact_view JOIN dim_user USING (user_id) JOIN dim_title USING (title_id)
GROUP BY ALL ORDER BY plan, view_count DESC, genre
"""

TOP_USER_PER_PLAN_SQL = f"""
SELECT DISTINCT ON (plan) plan, user_id, user_name, total_minutes
FROM ({_USER_MINUTES}) ORDER BY plan, total_minutes DESC, user_id
"""

BEST_RATED_TABLE_SQL = f"""
SELECT title_id, title, genre, count(rating) AS rating_count, {AVG_RATING} AS avg_rating
FROM fact_view JOIN dim_title USING (title_id)
GROUP BY ALL HAVING rating_count >= 10 ORDER BY avg_rating DESC, title_id LIMIT 5
"""

BEST_RATED_TITLES_SQL = f"SELECT * EXCLUDE (genre) FROM ({BEST_RATED_TABLE_SQL}) ORDER BY avg_rating DESC, title_id"

WEEKEND_SPLIT_SQL = f"""
SELECT {DAY_KIND} AS period, count(*) AS view_count, {round_half_up_sql("sum(minutes_watched)", "count(*)", 1)} AS avg_minutes
FROM fact_view JOIN dim_date USING (date_id) GROUP BY ALL
"""

ABOVE_AVERAGE_USERS_SQL = f"""
SELECT user_id, user_name, total_minutes FROM ({_USER_MINUTES})
WHERE total_minutes::HUGEINT * (SELECT count(DISTINCT user_id) FROM fact_view)
    > (SELECT sum(minutes_watched) FROM fact_view)
ORDER BY total_minutes DESC, user_id
"""

CONTENT_MIX_SQL = """
SELECT content_type, age_rating, count(*) AS view_count
FROM fact_view JOIN dim_title USING (title_id)
GROUP BY ALL ORDER BY content_type, view_count DESC, age_rating
"""

KPI_TOTALS_SQL = f"""
SELECT count(*) AS view_count, {WHOLE_HOURS} AS total_hours, {COMPLETION_PCT} AS completion_pct FROM fact_view
"""

KPI_TOP_TITLE_SQL = f"SELECT * EXCLUDE (genre) FROM ({_TITLES_BY_VIEWS} LIMIT 1)"

KPI_TOP_USER_SQL = f"""
SELECT user_id, user_name, printf('%.1f', total_minutes / 60)::DOUBLE AS total_hours
FROM ({_USER_MINUTES}) ORDER BY total_minutes DESC, user_id LIMIT 1
"""

TOP_TITLES_SERIES_SQL = f"""
SELECT * EXCLUDE (genre) FROM ({_TITLES_BY_VIEWS} LIMIT 8) ORDER BY view_count DESC, title_id
"""

MONTHLY_MINUTES_SERIES_SQL = f"""
SELECT printf('%04d-%02d', year, month) AS period, total_minutes FROM ({MONTHLY_AUDIENCE_SQL}) ORDER BY period
"""

DEVICE_VIEWS_SQL = f"""
SELECT device_type, view_count FROM ({DEVICE_COMPLETION_SQL}) ORDER BY view_count DESC, device_type
"""

DEVICE_COMPLETION_SERIES_SQL = f"""
SELECT device_type, completion_pct FROM ({DEVICE_COMPLETION_SQL}) ORDER BY completion_pct DESC, device_type
"""

GENRE_VIEWS_SQL = """
SELECT genre, count(*) AS view_count FROM fact_view JOIN dim_title USING (title_id)
GROUP BY ALL ORDER BY view_count DESC, genre
"""

WEEKEND_VIEWS_SQL = f"SELECT period, view_count FROM ({WEEKEND_SPLIT_SQL})"

LIST_GENRES_SQL = """
SELECT (row_number() OVER (ORDER BY genre))::INT AS position, genre FROM (SELECT DISTINCT genre FROM dim_title)
"""

TITLES_IN_GENRE_SQL = """
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY title, title_id))::INT AS position,
       title_id, title, duration_min
FROM dim_title
"""

LIST_USERS_SQL = "SELECT row_number() OVER (ORDER BY user_id) AS position, user_id, user_name, plan FROM dim_user"

LIST_DEVICES_SQL = "SELECT (row_number() OVER (ORDER BY device_id))::INT AS position, * FROM dim_device"

TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_device', count(*) FROM dim_device
UNION ALL SELECT 'dim_title', count(*) FROM dim_title
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'fact_view', count(*) FROM fact_view
ORDER BY table_name
"""

VIEWING_HISTORY_SQL = """
SELECT view_id, full_date, user_id, user_name, plan, title_id, title, genre, device_type,
       minutes_watched, completed, rating
FROM fact_view JOIN dim_user USING (user_id) JOIN dim_title USING (title_id)
JOIN dim_device USING (device_id) JOIN dim_date USING (date_id)
"""
