-- An analyst's script to start from; run it with `python -m viewmart sql`.
-- Most queries aggregate the views by id before they join a dimension, which keeps the joins small and even.

-- name: weekday_rhythm
WITH days AS (SELECT date_id, count(*) AS views, sum(minutes_watched) AS minutes FROM fact_view GROUP BY date_id)
SELECT weekday_name, sum(views) AS view_count, sum(minutes) AS total_minutes
FROM days JOIN dim_date USING (date_id)
GROUP BY weekday_name
ORDER BY view_count DESC, weekday_name;

-- name: audience_by_release_year
WITH titles AS (SELECT title_id, count(*) AS views, sum(completed) AS finished FROM fact_view GROUP BY title_id)
SELECT release_year, count(*) AS viewed_titles, sum(views) AS view_count, sum(finished) AS completed_views
FROM titles JOIN dim_title USING (title_id)
GROUP BY release_year
ORDER BY release_year;

-- name: systems_by_device_type
WITH devices AS (SELECT device_id, count(*) AS views FROM fact_view GROUP BY device_id)
SELECT device_type, os, sum(views) AS view_count,
       rank() OVER (PARTITION BY device_type ORDER BY sum(views) DESC) AS place
FROM devices JOIN dim_device USING (device_id)
GROUP BY device_type, os;

-- name: paying_without_watching
SELECT user_id, plan, signup_date
FROM dim_user ANTI JOIN (SELECT DISTINCT user_id FROM fact_view) AS viewers USING (user_id)
WHERE plan <> 'free';

-- name: most_viewed_titles
-- Some databases let a query group by an id and select that row's name. Spark wants the name in GROUP BY as well.
-- Keep the id there too, because different titles may share a name.
SELECT title, genre, count(*) AS view_count
FROM fact_view JOIN dim_title USING (title_id)
GROUP BY title_id, title, genre
ORDER BY view_count DESC, title_id
LIMIT 5;
