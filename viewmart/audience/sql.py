"""DuckDB reference queries that give the tests expected results for the exact audience analyses."""

from viewmart.reports.sql import AVG_RATING, COMPLETION_PCT

_MONTH = "date_trunc('month', full_date)::DATE"
_MONTH_SERIES = "generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)"

_ACCOUNTS = """
SELECT dim_user.*, count(view_id) AS view_count, coalesce(sum(minutes_watched), 0)::BIGINT AS total_minutes
FROM dim_user LEFT JOIN fact_view USING (user_id) GROUP BY ALL
"""

AUDIENCE_CUBE_SQL = """
SELECT plan, genre, device_type, year || '-Q' || quarter AS period, count(*) AS view_count,
       count(DISTINCT user_id) AS viewers, sum(minutes_watched)::BIGINT AS total_minutes,
       count(*) FILTER (completed = 1) AS completed_views
FROM fact_view JOIN dim_user USING (user_id) JOIN dim_title USING (title_id)
JOIN dim_device USING (device_id) JOIN dim_date USING (date_id)
GROUP BY CUBE (plan, genre, device_type, period) HAVING count(*) > 0
"""

MONTHLY_GROWTH_SQL = f"""
WITH views AS (
    SELECT genre, {_MONTH} AS month_start, minutes_watched
    FROM fact_view JOIN dim_title USING (title_id) JOIN dim_date USING (date_id)
),
grid AS (
    SELECT genre, unnest((SELECT {_MONTH_SERIES} FROM views))::DATE AS month_start
    FROM (SELECT DISTINCT genre FROM views)
),
months AS (
    SELECT genre, month_start, coalesce(sum(minutes_watched), 0)::BIGINT AS total_minutes
    FROM grid LEFT JOIN views USING (genre, month_start) GROUP BY ALL
)
SELECT *, (sum(total_minutes) OVER w)::BIGINT AS running_minutes,
       100 * (total_minutes - lag(total_minutes) OVER w) / nullif(lag(total_minutes) OVER w, 0) AS growth_pct
FROM months WINDOW w AS (PARTITION BY genre ORDER BY month_start)
"""

DAILY_ACTIVE_USERS_SQL = """
WITH views AS (SELECT user_id, full_date AS viewed_on FROM fact_view JOIN dim_date USING (date_id)),
days AS (SELECT unnest(generate_series(min(viewed_on), max(viewed_on), INTERVAL 1 DAY))::DATE AS full_date FROM views)
SELECT full_date, count(*) FILTER (viewed_on = full_date) AS view_count,
       count(DISTINCT user_id) FILTER (viewed_on = full_date) AS users_1d,
       count(DISTINCT user_id) FILTER (viewed_on > full_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM days LEFT JOIN views ON viewed_on BETWEEN full_date - 29 AND full_date GROUP BY full_date
"""

VIEWER_LIFECYCLE_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, {_MONTH} AS month_start FROM fact_view JOIN dim_date USING (date_id)),
months AS (SELECT unnest({_MONTH_SERIES})::DATE AS month_start FROM active),
now AS (SELECT *, month_start = min(month_start) OVER (PARTITION BY user_id) AS is_new FROM active),
carried AS (SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM active)
SELECT month_start, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_users,
       count(*) FILTER (was_active AND is_new IS NULL) AS lapsed_users
FROM months LEFT JOIN (SELECT * FROM now FULL JOIN carried USING (user_id, month_start)) USING (month_start)
GROUP BY month_start
"""

COHORT_RETENTION_SQL = """
WITH cohorts AS (
    SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_user
)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS month_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM fact_view JOIN cohorts USING (user_id) JOIN dim_date USING (date_id)
WHERE month_offset >= 0 GROUP BY cohort_month, month_offset, cohort_size
"""

VIEWING_STREAKS_SQL = """
WITH visits AS (SELECT DISTINCT user_id, full_date FROM fact_view JOIN dim_date USING (date_id)),
starts AS (SELECT user_id, full_date AS began FROM visits EXCEPT SELECT user_id, full_date + 1 FROM visits),
streaks AS (
    SELECT visits.user_id, began, count(*) AS days
    FROM visits ASOF JOIN starts ON visits.user_id = starts.user_id AND full_date >= began GROUP BY ALL
)
SELECT user_id, sum(days)::INT AS active_days, count(*)::INT AS streak_count, max(days)::INT AS longest_days,
       first(began ORDER BY days DESC, began) AS longest_start
FROM streaks GROUP BY user_id
"""

USER_PROFILES_SQL = """
WITH views AS (
    SELECT * FROM fact_view JOIN dim_user USING (user_id) JOIN dim_title USING (title_id)
    JOIN dim_device USING (device_id) JOIN dim_date USING (date_id)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, genre) AS in_genre,
           count(*) OVER (PARTITION BY user_id, device_type) AS on_type
    FROM views
),
viewers AS (
    SELECT user_id, count(*) AS views, sum(minutes_watched) AS minutes, count(DISTINCT title_id) AS titles,
           min(full_date) AS first_view, max(full_date) AS last_view,
           first(genre ORDER BY in_genre DESC, genre) AS top_genre,
           first(device_type ORDER BY on_type DESC, device_type) AS top_device_type,
           rank() OVER (ORDER BY sum(minutes_watched) DESC) AS user_rank
    FROM counted GROUP BY user_id
)
SELECT user_id, coalesce(views, 0) AS view_count, coalesce(minutes, 0)::BIGINT AS total_minutes,
       coalesce(titles, 0) AS title_count, first_view, last_view, top_genre, top_device_type, user_rank
FROM dim_user LEFT JOIN viewers USING (user_id)
"""

PLAN_ENGAGEMENT_SQL = f"""
SELECT plan, accounts, viewers, avg_minutes, totals[(50 * accounts + 99) // 100] AS p50_minutes,
       totals[(90 * accounts + 99) // 100] AS p90_minutes, totals[(99 * accounts + 99) // 100] AS p99_minutes
FROM (
    SELECT plan, count(*) AS accounts, count(*) FILTER (view_count > 0) AS viewers, avg(total_minutes) AS avg_minutes,
           list(total_minutes ORDER BY total_minutes) AS totals
    FROM ({_ACCOUNTS}) GROUP BY plan
)
"""

FREE_HEAVY_VIEWERS_SQL = f"""
WITH viewers AS (SELECT * FROM ({_ACCOUNTS}) WHERE view_count > 0),
premium AS (SELECT total_minutes AS premium_minutes FROM viewers WHERE plan = 'premium')
SELECT user_id, user_name, total_minutes, count(*) AS premium_below,
       count(*) / (SELECT count(*) FROM premium) AS premium_share
FROM viewers JOIN premium ON premium_minutes < total_minutes
WHERE plan = 'free' GROUP BY user_id, user_name, total_minutes HAVING premium_share > 0.5
"""

COUNTRY_AGE_AUDIENCE_SQL = rf"""
SELECT nfc_normalize(lower(regexp_replace(country, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g'))) AS country,
       (floor(age / 10) * 10)::INT AS age_decade, count(*) AS accounts, count(*) FILTER (view_count > 0) AS viewers,
       sum(view_count)::BIGINT AS view_count, sum(total_minutes)::BIGINT AS total_minutes
FROM ({_ACCOUNTS}) GROUP BY 1, 2
"""

UNDERAGE_VIEWING_SQL = """
SELECT age_rating, count(*) AS view_count, count(*) FILTER (too_young) AS underage_views,
       count(DISTINCT user_id) FILTER (too_young) AS underage_users,
       coalesce(sum(minutes_watched) FILTER (too_young), 0)::BIGINT AS underage_minutes
FROM (
    SELECT *, age_rating IN ('10', '12', '14', '16', '18') AND age < try_cast(age_rating AS INT) AS too_young
    FROM fact_view JOIN dim_user USING (user_id) JOIN dim_title USING (title_id)
) GROUP BY age_rating
"""

TITLE_SCORECARD_SQL = f"""
SELECT title_id, title, count(view_id) AS view_count, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (visits > 1) AS repeat_viewers,
       coalesce(sum(minutes_watched), 0)::BIGINT AS total_minutes, count(rating) AS rating_count,
       median(minutes_watched::DOUBLE) AS median_minutes, {COMPLETION_PCT} AS completion_pct, {AVG_RATING} AS avg_rating
FROM dim_title
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY title_id, user_id) AS visits FROM fact_view) USING (title_id)
GROUP BY title_id, title
"""

TITLE_LONG_TAIL_SQL = """
WITH titles AS (
    SELECT title_id, count(view_id) AS view_count FROM dim_title LEFT JOIN fact_view USING (title_id) GROUP BY title_id
)
SELECT *, row_number() OVER w AS position,
       sum(view_count) OVER w / nullif(sum(view_count) OVER (), 0) AS cumulative_share
FROM titles WINDOW w AS (ORDER BY view_count DESC, title_id)
"""

MONTHLY_GENRE_CHARTS_SQL = f"""
WITH ranked AS (
    SELECT {_MONTH} AS month_start, genre,
           (row_number() OVER (PARTITION BY month_start, genre ORDER BY count(*) DESC, title_id))::INT AS position,
           title_id, title, count(*) AS view_count
    FROM fact_view JOIN dim_title USING (title_id) JOIN dim_date USING (date_id)
    GROUP BY month_start, genre, title_id, title
)
SELECT chart.*, earlier.position AS previous_position
FROM ranked AS chart
LEFT JOIN ranked AS earlier
    ON earlier.title_id = chart.title_id AND earlier.month_start = chart.month_start - INTERVAL 1 MONTH
WHERE chart.position <= 5
"""

WATCH_DEPTH_SQL = """
SELECT content_type, device_type, depth_pct, count(*) FILTER (reached) AS reached_views,
       count(*) FILTER (reached) / count(*) AS reached_share
FROM (
    SELECT *, 100 * minutes_watched::BIGINT >= depth_pct * duration_min::BIGINT AS reached
    FROM (
        SELECT content_type, device_type, minutes_watched, duration_min, unnest(range(10, 101, 10))::INT AS depth_pct
        FROM fact_view JOIN dim_title USING (title_id) JOIN dim_device USING (device_id) WHERE duration_min > 0
    )
) GROUP BY ALL
"""

CO_VIEWED_TITLES_SQL = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY title_id) AS size FROM (SELECT DISTINCT user_id, title_id FROM fact_view)
),
pairs AS (
    SELECT own.title_id, other.title_id AS other_title_id, count(*) AS shared_viewers,
           count(*) / (own.size + other.size - count(*)) AS similarity
    FROM audiences AS own JOIN audiences AS other ON own.user_id = other.user_id AND own.title_id <> other.title_id
    GROUP BY own.title_id, other.title_id, own.size, other.size HAVING count(*) >= 2
)
SELECT title_id, (row_number() OVER (PARTITION BY title_id ORDER BY similarity DESC, other_title_id))::INT AS position,
       other_title_id, shared_viewers, similarity
FROM pairs QUALIFY position <= 5
"""

DEVICE_SWITCHING_SQL = """
WITH moves AS (
    SELECT device_type AS from_type, lead(device_type) OVER w AS to_type, title_id = lead(title_id) OVER w AS same_title
    FROM fact_view JOIN dim_device USING (device_id) JOIN dim_date USING (date_id)
    WINDOW w AS (PARTITION BY user_id ORDER BY full_date, view_id)
)
SELECT from_type, to_type, count(*) AS move_count, count(*) FILTER (same_title) AS same_title_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS move_share
FROM moves WHERE to_type IS NOT NULL GROUP BY from_type, to_type
"""

PEAK_CONCURRENCY_SQL = """
WITH playbacks AS (
    SELECT reported_at - to_minutes(greatest(floor(duration_min * watched_fraction), 1)::BIGINT) AS began, reported_at
    FROM (SELECT DISTINCT * FROM watch_progress WHERE watched_fraction BETWEEN 0 AND 1) JOIN dim_title USING (title_id)
),
instants AS (
    SELECT began AS instant FROM playbacks
    UNION SELECT unnest(generate_series(began::DATE, reported_at::DATE, INTERVAL 1 DAY)) FROM playbacks
)
SELECT instant::DATE AS full_date, count(*) AS peak_playbacks, instant AS peak_at
FROM instants JOIN playbacks ON began <= instant AND instant < reported_at GROUP BY instant
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY count(*) DESC, instant) = 1
"""

_GREEDY_PICK_CTES = ",".join(f"""
pick_{position} AS MATERIALIZED (
    SELECT {position} AS position, title_id, count(*) AS new_viewers FROM unreached_{position - 1}
    GROUP BY title_id ORDER BY new_viewers DESC, title_id LIMIT 1
),
unreached_{position} AS MATERIALIZED (
    FROM unreached_{position - 1} ANTI JOIN (FROM unreached_0 JOIN pick_{position} USING (title_id)) USING (user_id)
)""" for position in range(1, 21))

WIDEST_REACH_TITLES_SQL = f"""
WITH unreached_0 AS MATERIALIZED (SELECT DISTINCT title_id, user_id FROM fact_view JOIN dim_title USING (title_id)),
{_GREEDY_PICK_CTES}
SELECT position, title_id, title, viewers, new_viewers,
    sum(new_viewers) OVER (ORDER BY position)::BIGINT AS reached_viewers
FROM ({" UNION ALL ".join(f"FROM pick_{position}" for position in range(1, 21))})
JOIN (SELECT title_id, count(*) AS viewers FROM unreached_0 GROUP BY title_id) USING (title_id)
JOIN dim_title USING (title_id) ORDER BY position
"""
