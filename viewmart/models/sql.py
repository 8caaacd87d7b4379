"""DuckDB reference queries used to test the models that have an exact expected result."""

_SWEEP_CTES = ",".join(f"""
titles_{iteration} AS MATERIALIZED (
    SELECT title_id, sum(residual - effect) / (count(*) + 10) AS effect
    FROM ratings JOIN users_{iteration - 1} USING (user_id) GROUP BY title_id
),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(residual - effect) / (count(*) + 10) AS effect
    FROM ratings JOIN titles_{iteration} USING (title_id) GROUP BY user_id
)""" for iteration in range(1, 11))

ADJUSTED_TITLE_RATINGS_SQL = f"""
WITH ratings AS MATERIALIZED (
    SELECT user_id, title_id, rating, avg(rating) OVER () AS overall, rating - overall AS residual
    FROM fact_view WHERE rating IS NOT NULL
),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS effect FROM ratings),
{_SWEEP_CTES}
SELECT title_id, count(*) AS rating_count, avg(rating) AS mean_rating, any_value(overall + effect) AS adjusted_rating
FROM ratings JOIN titles_10 USING (title_id) GROUP BY title_id
"""

POPULARITY_CURVE_FIT_SQL = """
WITH points AS (
    SELECT genre, ln(count(*)) AS y, ln(row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC)) AS x
    FROM fact_view JOIN dim_title USING (title_id) GROUP BY genre, title_id
)
SELECT genre, count(*) AS title_count, exp(regr_intercept(y, x)) AS top_views, -regr_slope(y, x) AS exponent,
       pow(corr(y, x), 2) AS r_squared
FROM points GROUP BY genre HAVING count(DISTINCT y) > 1
"""

COMPLETION_BY_DEVICE_SQL = """
SELECT device_type, count(DISTINCT user_id) AS viewers, count(*) AS view_count, 100 * avg(completed) AS completion_pct
FROM fact_view JOIN dim_device USING (device_id) GROUP BY device_type
"""

VIEWER_SURVIVAL_SQL = """
WITH viewers AS (
    SELECT plan, (max(full_date) - min(full_date))::INT AS tenure,
        max(max(full_date)) OVER () - max(full_date) >= 90 AS has_lapsed
    FROM fact_view JOIN dim_user USING (user_id) JOIN dim_date USING (date_id) GROUP BY user_id, plan
),
risk_sets AS (
    SELECT plans.plan, days.tenure AS tenure_days, count(*) AS everyone,
        count(*) FILTER (viewers.tenure = days.tenure AND has_lapsed) AS all_lapsed,
        count(*) FILTER (viewers.plan = plans.plan) AS at_risk,
        count(*) FILTER (viewers.plan = plans.plan AND viewers.tenure = days.tenure AND has_lapsed) AS lapsed,
        count(*) FILTER (viewers.plan = plans.plan AND viewers.tenure = days.tenure AND NOT has_lapsed) AS censored
    FROM (SELECT DISTINCT plan FROM viewers) AS plans, (SELECT DISTINCT tenure FROM viewers) AS days, viewers
    WHERE viewers.tenure >= days.tenure GROUP BY ALL
)
SELECT plan, tenure_days, at_risk, lapsed, censored,
    product(1 - lapsed / at_risk) OVER (own ORDER BY tenure_days) AS survival,
    sum(lapsed - all_lapsed * at_risk / everyone) OVER own ** 2 / nullif(sum(
        all_lapsed * at_risk / everyone * (1 - at_risk / everyone) * (everyone - all_lapsed) / greatest(everyone - 1, 1)
    ) OVER own, 0) AS logrank_chi2
FROM risk_sets WHERE at_risk > 0 WINDOW own AS (PARTITION BY plan) QUALIFY lapsed + censored > 0
"""

BEST_RATED_MEANS_SQL = """
SELECT title_id, title, count(DISTINCT user_id) + max((user_id IS NULL)::INT) AS raters, count(*) AS rating_count,
    avg(rating) AS avg_rating
FROM fact_view JOIN dim_title USING (title_id) WHERE rating IS NOT NULL
GROUP BY title_id, title HAVING count(*) >= 10
ORDER BY (200 * sum(rating) + count(*)) // (2 * count(*)) DESC, title_id LIMIT 5
"""
