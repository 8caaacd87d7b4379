"""DuckDB reference queries that give the expected output of the write jobs in tests."""

from viewmart.ingest.sql import ADMITTED_FORMS_CTES
from viewmart.quality.sql import VALIDATED_EXPORT_CTES, STORED_TABLE_NAMES
from viewmart.reports import sql as reports

CREATE_STAR_SQL = """
SELECT table_name, ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       0::BIGINT AS row_count
FROM information_schema.columns WHERE table_name IN ('dim_user', 'dim_title', 'dim_device', 'dim_date', 'fact_view')
"""

LOAD_STAR_SQL = f"WITH {VALIDATED_EXPORT_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS input_rows, count(*) FILTER (failed = []) AS loaded_rows,
        count(*) FILTER (failed <> []) AS rejected_rows FROM screened_{entity}"""
    for entity, table in STORED_TABLE_NAMES.items()
)

QUARANTINE_ROWS_SQL = f"WITH {VALIDATED_EXPORT_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT 'raw_{entity}' AS table_name, line_id, array_to_string(failed, ',') AS failed_rules
        FROM screened_{entity} WHERE failed <> []"""
    for entity in STORED_TABLE_NAMES
)

LOAD_TABLE_SQL = """
SELECT * FROM dim_title
UNION ALL
SELECT (SELECT coalesce(max(title_id), 0) FROM dim_title) + row_number() OVER (ORDER BY line_id),
       title, content_type, genre, release_year, duration_min, age_rating
FROM raw_title
WHERE title IS NOT NULL AND genre IS NOT NULL AND release_year IS NOT NULL AND duration_min > 0
  AND content_type IN ('filme', 'serie') AND age_rating IN ('L', '10', '12', '14', '16', '18')
"""

_DAYS_CTE = """
days AS (
    SELECT min(date_id) AS date_id, full_date FROM dim_date GROUP BY full_date
    UNION ALL
    SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY full_date), full_date
    FROM (SELECT full_date FROM accepted EXCEPT SELECT full_date FROM dim_date)
)
"""


def _next_id_sql(entity: str, order_by: str) -> str:
    return f"(SELECT coalesce(max({entity}_id), 0) FROM {STORED_TABLE_NAMES[entity]}) + row_number() OVER (ORDER BY {order_by})"


def _id_map_sql(entity: str, join_clause: str = "") -> str:
    return f"SELECT {entity}_id, {_next_id_sql(entity, 'line_id')} AS id FROM screened_{entity} {join_clause} WHERE failed = []"


APPEND_PLAYBACK_SQL = f"""
WITH accepted AS (
    SELECT DISTINCT watch_progress.*, reported_at::DATE AS full_date, duration_min
    FROM watch_progress JOIN dim_title USING (title_id) SEMI JOIN dim_user USING (user_id)
    SEMI JOIN dim_device USING (device_id) WHERE watched_fraction BETWEEN 0 AND 1
), {_DAYS_CTE}
SELECT progress_id, {_next_id_sql("view", "progress_id")} AS view_id, user_id, title_id, device_id, date_id,
    greatest(floor(duration_min * watched_fraction), 1)::INT AS minutes_watched,
    (watched_fraction > 0.9::DOUBLE)::INT AS completed, NULL::INT AS rating
FROM accepted JOIN days USING (full_date)
"""

BACKFILL_HISTORY_SQL = f"""
WITH {VALIDATED_EXPORT_CTES},
days AS (
    {_id_map_sql("date", "ANTI JOIN dim_date USING (full_date)")}
    UNION ALL
    SELECT screened_date.date_id, min(dim_date.date_id) FROM screened_date JOIN dim_date USING (full_date)
    WHERE failed = [] GROUP BY 1
)
SELECT line_id, {_next_id_sql("view", "line_id")} AS view_id, users.id AS user_id, titles.id AS title_id,
    devices.id AS device_id, days.id AS date_id, minutes_watched, completed, rating
FROM screened_view JOIN ({_id_map_sql("user")}) AS users USING (user_id)
JOIN ({_id_map_sql("title")}) AS titles USING (title_id) JOIN ({_id_map_sql("device")}) AS devices USING (device_id)
JOIN days USING (date_id) WHERE failed = []
"""

COMPACT_STAR_SQL = f"""
WITH {ADMITTED_FORMS_CTES}
SELECT view_id, user_id, title_id, device_id, full_date, minutes_watched, completed, rating
FROM fact_view LEFT JOIN dim_date USING (date_id)
UNION ALL
SELECT {_next_id_sql("view", "submission_id")}, user_id, title_id, device_id, full_date, minutes_watched, completed, rating
FROM admitted
"""

APPEND_VIEWS_SQL = f"""
WITH {ADMITTED_FORMS_CTES}, {_DAYS_CTE.replace("accepted", "admitted")}
SELECT submission_id, {_next_id_sql("view", "submission_id")} AS view_id,
    user_id, title_id, device_id, date_id, minutes_watched, completed, rating
FROM admitted JOIN days USING (full_date)
"""

RESUME_APPEND_SQL = f"""
WITH {ADMITTED_FORMS_CTES}
SELECT table_name, row_count AS rows_before,
    row_count + CASE table_name
        WHEN 'fact_view' THEN (SELECT count(*) FROM admitted)
        WHEN 'dim_user' THEN (SELECT count(*) FROM admitted WHERE is_signup)
        WHEN 'dim_date' THEN (SELECT count(DISTINCT full_date) FROM admitted ANTI JOIN dim_date USING (full_date))
        ELSE 0
    END AS rows_after
FROM ({reports.TABLE_ROW_COUNTS_SQL})
"""

APPEND_AND_REFRESH_SQL = f"""
WITH {ADMITTED_FORMS_CTES},
views AS (
    SELECT 'before' AS stage, title_id, minutes_watched, completed FROM fact_view
    UNION ALL SELECT 'after', title_id, minutes_watched, completed FROM fact_view
    UNION ALL SELECT 'after', title_id, minutes_watched, completed FROM admitted
),
totals AS (
    SELECT stage, count(title_id) AS view_count, {reports.WHOLE_HOURS} AS total_hours,
           {reports.COMPLETION_PCT} AS completion_pct
    FROM (VALUES ('before'), ('after')) AS stages(stage) LEFT JOIN views USING (stage) GROUP BY stage
),
leaders AS (
    SELECT stage, title AS top_title, count(*) AS top_title_views
    FROM views JOIN dim_title USING (title_id) GROUP BY stage, title_id, title
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, title_id) = 1
)
SELECT * FROM totals LEFT JOIN leaders USING (stage)
"""

_REPORTS = {
    "top_titles": reports.TOP_TITLES_SQL,
    "user_ranking": reports.USER_RANKING_SQL,
    "device_completion": reports.DEVICE_COMPLETION_SQL,
    "monthly_audience": reports.MONTHLY_AUDIENCE_SQL,
    "genre_by_plan": reports.GENRE_BY_PLAN_SQL,
    "top_user_per_plan": reports.TOP_USER_PER_PLAN_SQL,
    "best_rated_titles": reports.BEST_RATED_TITLES_SQL,
    "weekend_split": reports.WEEKEND_SPLIT_SQL,
    "above_average_users": reports.ABOVE_AVERAGE_USERS_SQL,
    "content_mix": reports.CONTENT_MIX_SQL,
}

PUBLISH_REPORTS_SQL = "\nUNION ALL ".join(
    f"SELECT {position} AS position, '{name}' AS report, count(*) AS row_count FROM ({query})"
    for position, (name, query) in enumerate(_REPORTS.items(), 1)
)


def _panel_sql(
    name: str,
    query: str,
    label_col: str,
    value_col: str,
    order_by: str,
    extra_cols: str = "NULL, NULL",
) -> str:
    return f"SELECT '{name}', (row_number() OVER (ORDER BY {order_by}))::INT, {label_col}, {value_col}, {extra_cols} FROM ({query})"


DASHBOARD_SNAPSHOT_SQL = "\nUNION ALL ".join(
    [
        f"""SELECT 'kpi_totals' AS panel, unnest([1, 2, 3]) AS position,
                unnest(['view_count', 'total_hours', 'completion_pct']) AS label,
                unnest([view_count, total_hours, completion_pct]) AS value,
                NULL::VARCHAR AS genre, NULL::BIGINT AS rating_count
            FROM ({reports.KPI_TOTALS_SQL})""",
        _panel_sql(
            "kpi_top_title",
            reports.KPI_TOP_TITLE_SQL,
            "title",
            "view_count",
            "title_id",
        ),
        _panel_sql(
            "kpi_top_user",
            reports.KPI_TOP_USER_SQL,
            "user_name",
            "total_hours",
            "user_id",
        ),
        _panel_sql(
            "top_titles_series",
            reports.TOP_TITLES_SERIES_SQL,
            "title",
            "view_count",
            "view_count DESC, title_id",
        ),
        _panel_sql(
            "monthly_minutes_series",
            reports.MONTHLY_MINUTES_SERIES_SQL,
            "period",
            "total_minutes",
            "period",
        ),
        _panel_sql(
            "device_views",
            reports.DEVICE_VIEWS_SQL,
            "device_type",
            "view_count",
            "view_count DESC, device_type",
        ),
        _panel_sql(
            "device_completion_series",
            reports.DEVICE_COMPLETION_SERIES_SQL,
            "device_type",
            "completion_pct",
            "completion_pct DESC, device_type",
        ),
        _panel_sql(
            "genre_views",
            reports.GENRE_VIEWS_SQL,
            "genre",
            "view_count",
            "view_count DESC, genre",
        ),
        _panel_sql(
            "weekend_views", reports.WEEKEND_VIEWS_SQL, "period", "view_count", "period"
        ),
        _panel_sql(
            "best_rated_table",
            reports.BEST_RATED_TABLE_SQL,
            "title",
            "avg_rating",
            "avg_rating DESC, title_id",
            "genre, rating_count",
        ),
    ]
)

REBUILD_AND_PUBLISH_SQL = f"""
WITH {VALIDATED_EXPORT_CTES}
SELECT year, month, count(*) AS view_count, sum(minutes_watched)::BIGINT AS total_minutes
FROM loaded_view JOIN loaded_date USING (date_id) GROUP BY ALL
"""

TITLE_MONTH_TOTALS_SQL = """
SELECT title_id, year, month, count(*) AS view_count, sum(minutes_watched)::BIGINT AS total_minutes,
       count(*) FILTER (completed = 1) AS completed_views, count(rating) AS rating_count,
       coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM fact_view JOIN dim_date USING (date_id) GROUP BY ALL
"""
