"""DuckDB reference queries that define the expected output of each ingest step in tests."""


def _trim(column: str) -> str:
    return rf"regexp_replace(coalesce({column}, ''), '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g') AS {column}"


def _parse_int_in_range(column: str, low: int, high: int) -> str:
    value = f"try_cast(typed_in.{column} AS DOUBLE)"
    return f"CASE WHEN typed_in.{column} SIMILAR TO '[0-9]+' AND {value} BETWEEN {low} AND {high} THEN {value}::INT END"


_CALENDAR_FIELDS = """
['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(full_date)] AS weekday_name,
month(full_date)::INT AS month, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
(isodow(full_date) > 5)::INT AS is_weekend
"""

_TEXT_COLUMNS = (
    "user_name",
    "age",
    "country",
    "plan",
    "minutes_watched",
    "completed",
    "rating",
)

# Defines the CTEs ``forms`` (one typed row per submission, with lists of invalid answers and ids) and ``accepted``.
CHECKED_FORMS_CTES = f"""
typed_in AS (SELECT DISTINCT * REPLACE ({", ".join(map(_trim, _TEXT_COLUMNS))}) FROM submissions),
parsed AS (
    SELECT submission_id, submitted_at::DATE AS full_date, user_id, title_id, device_id, user_name, country,
        user_id IS NULL AS is_signup, typed_in.rating = '' AS unrated,
        CASE WHEN user_id IS NULL THEN {_parse_int_in_range("age", 0, 120)} END AS age,
        CASE WHEN user_id IS NULL AND typed_in.plan IN ('free', 'basico', 'premium') THEN typed_in.plan END AS plan,
        {_parse_int_in_range("minutes_watched", 1, 2147483647)} AS minutes_watched,
        CASE WHEN lower(typed_in.completed) IN ('s', 'sim') THEN 1
             WHEN lower(typed_in.completed) IN ('n', 'nao', 'não') THEN 0 END AS completed,
        {_parse_int_in_range("rating", 1, 5)} AS rating
    FROM typed_in
),
forms AS (
    SELECT *,
        list_sort(list_distinct([
            CASE WHEN is_signup AND age IS NULL THEN 'age' END,
            CASE WHEN is_signup AND plan IS NULL THEN 'plan' END,
            CASE WHEN minutes_watched IS NULL THEN 'minutes_watched' END,
            CASE WHEN completed IS NULL THEN 'completed' END,
            CASE WHEN rating IS NULL AND NOT unrated THEN 'rating' END
        ])) AS bad_answers,
        list_sort(list_distinct([
            CASE WHEN NOT is_signup AND user_id NOT IN (SELECT user_id FROM dim_user) THEN 'user_id' END,
            CASE WHEN title_id IS NULL OR title_id NOT IN (SELECT title_id FROM dim_title) THEN 'title_id' END,
            CASE WHEN device_id IS NULL OR device_id NOT IN (SELECT device_id FROM dim_device) THEN 'device_id' END
        ])) AS bad_ids
    FROM parsed
),
accepted AS (SELECT * FROM forms WHERE bad_answers = [] AND bad_ids = [])
"""

# Adds the ``admitted`` CTE: accepted forms, plus forms that fail only on a user_id registered by an earlier form.
ADMITTED_FORMS_CTES = f"""
{CHECKED_FORMS_CTES},
accounts AS (
    SELECT submission_id AS registered_by,
        (SELECT coalesce(max(user_id), 0) FROM dim_user) + row_number() OVER (ORDER BY submission_id) AS account_id
    FROM accepted WHERE is_signup
),
admitted AS (
    SELECT accepted.* REPLACE (coalesce(user_id, account_id) AS user_id)
    FROM accepted LEFT JOIN accounts ON submission_id = registered_by
    UNION ALL
    SELECT forms.* FROM forms JOIN accounts ON user_id = account_id
    WHERE registered_by < submission_id AND bad_answers = [] AND bad_ids = ['user_id']
)
"""

BUILD_CALENDAR_SQL = f"""
SELECT *, {_CALENDAR_FIELDS} FROM (
    SELECT n AS date_id, coalesce((SELECT max(full_date) FROM dim_date), DATE '2025-12-31') + n::INT AS full_date
    FROM generate_series(1, 197) AS days(n)
)
"""

EXTEND_CALENDAR_SQL = f"""
SELECT * FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY full_date),
       full_date, {_CALENDAR_FIELDS}
FROM (SELECT submitted_at::DATE AS full_date FROM submissions EXCEPT SELECT full_date FROM dim_date)
"""

ASSIGN_KEYS_SQL = """
SELECT line_id,
    (SELECT coalesce(max(view_id), 0) FROM fact_view)
    + row_number() OVER (ORDER BY date_id NULLS LAST, line_id) AS view_id
FROM raw_view
"""

REGISTER_USERS_SQL = f"""
WITH {CHECKED_FORMS_CTES}
SELECT submission_id,
    (SELECT coalesce(max(user_id), 0) FROM dim_user) + row_number() OVER (ORDER BY submission_id) AS user_id,
    user_name, age, country, plan, full_date AS signup_date
FROM parsed WHERE is_signup AND age IS NOT NULL AND plan IS NOT NULL
"""

CLEAN_SUBMISSIONS_SQL = f"""
WITH {CHECKED_FORMS_CTES}
SELECT submission_id, is_signup, age, plan, minutes_watched, completed, rating,
       coalesce(array_to_string(bad_answers, ','), '') AS failed_rules
FROM forms
"""

RESOLVE_REFERENCES_SQL = f"""
WITH {CHECKED_FORMS_CTES}
SELECT submission_id, user_id, title_id, device_id, duration_min,
       coalesce(array_to_string(bad_ids, ','), '') AS failed_rules
FROM forms LEFT JOIN dim_title USING (title_id)
"""

DERIVE_WATCH_MEASURES_SQL = """
SELECT DISTINCT progress_id, title_id, greatest(1, floor(duration_min * watched_fraction))::INT AS minutes_watched,
       (watched_fraction > 0.9::DOUBLE)::INT AS completed
FROM watch_progress JOIN dim_title USING (title_id)
WHERE watched_fraction >= 0 AND watched_fraction <= 1 AND NOT isnan(watched_fraction)
"""

FORMS_WITH_PLAYBACK_SQL = """
SELECT submission_id, progress_id, reported_at, watched_fraction,
    (epoch_us(submitted_at) - epoch_us(reported_at)) // 1000000 AS lag_seconds
FROM (SELECT DISTINCT submission_id, submitted_at, user_id, title_id FROM submissions) AS forms
LEFT JOIN watch_progress AS reports
    ON forms.user_id = reports.user_id AND forms.title_id = reports.title_id AND reported_at <= submitted_at
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY reported_at DESC, progress_id DESC) = 1
"""
