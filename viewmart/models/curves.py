"""Curve fitting for audience trend, weekly seasonality and long-tail title popularity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import literal, named_columns
from viewmart.model import DIM_DATE, DIM_TITLE
from viewmart.operators.ordering import running_totals
from viewmart.star import Star


def forecast_daily_views(
    star: Star, horizon: int = 28, half_life: float = 120
) -> DataFrame:
    """Return actual and forecast views for the last ``horizon`` days, training on all earlier days.

    The forecast is a linear trend fitted to seasonally adjusted views, multiplied by the day-of-week seasonal index.
    Observation weights halve every ``half_life`` days. The fit runs in a single task over one row per calendar day.
    """

    def weighted_mean(expr: str) -> str:
        return f"try_divide(sum(weight * {expr}) OVER (), sum(weight) OVER ())"

    daily_totals = star.dim_date.join(star.totals(DIM_DATE), "date_id", "left")
    view_date = "if(actual_views > 0, full_date, NULL)"
    is_training_day = f"full_date >= first_viewed AND age >= {horizon}"
    weekday_mean = "avg(known) OVER (PARTITION BY weekday(full_date))"
    variance = weighted_mean("pow(from_middle, 2)")
    slope = (
        f"if({variance} > 1e-9, {weighted_mean('from_middle * level')} / {variance}, 0)"
    )
    trend = f"coalesce({weighted_mean('level')} + from_middle * {slope}, 0)"
    return (
        daily_totals.groupBy("full_date")
        .agg(*named_columns(actual_views="coalesce(sum(view_count), 0)"))
        .selectExpr(
            "*",
            f"min({view_date}) OVER () AS first_viewed",
            f"max({view_date}) OVER () AS last_viewed",
        )
        .selectExpr(
            "*",
            "datediff(last_viewed, full_date) AS age",
            f"if({is_training_day}, actual_views, NULL) AS known",
        )
        .selectExpr(
            "*",
            f"coalesce(try_divide({weekday_mean}, avg(known) OVER ()), 1) AS rhythm",
        )
        .selectExpr("*", "try_divide(known, rhythm) AS level")
        .selectExpr(
            "*", f"if(level IS NULL, NULL, pow(0.5, age / {half_life})) AS weight"
        )
        .selectExpr("*", f"age - {weighted_mean('age')} AS from_middle")
        .selectExpr("*", f"round(greatest({trend} * rhythm, 0), 6) AS forecast_views")
        .filter(f"age BETWEEN 0 AND {horizon - 1}")
        .select("full_date", "actual_views", "forecast_views")
    )


def audience_trend_fit(star: Star) -> DataFrame:
    """Fit daily views y = base_views + daily_growth * t + weekend_lift * w by least squares for each plan.

    Each dim_date row is an observation, where t is days since the first date and w is the weekend flag. Days with no
    views contribute nothing to a plan's sums, so they need no zero-filling. The sums use exact arithmetic so that a
    singular system is detected and yields nulls. ``s_ab`` is n times the centred sum of a * b.
    """
    first_day = literal(star.dim_date.selectExpr("min(full_date)").first()[0])
    days = star.dim_date.selectExpr(
        "date_id",
        f"CAST(datediff(full_date, {first_day}) AS DECIMAL(8)) AS t",
        "if(is_weekend = 1, 1, 0) AS w",
    )
    moments = days.selectExpr(
        "count(*)", "sum(t)", "sum(w)", "sum(t * t)", "sum(t * w)"
    ).first()
    n, sum_t, sum_w, sum_tt, sum_tw = (int(moment or 0) for moment in moments)
    s_tt = n * sum_tt - sum_t**2
    s_ww = n * sum_w - sum_w**2
    s_tw = n * sum_tw - sum_t * sum_w
    determinant = s_tt * s_ww - s_tw**2

    daily_views = star.summarize("plan", "date_id").selectExpr(
        "plan", "date_id", "CAST(view_count AS DECIMAL(14)) AS y"
    )
    sums = named_columns(
        views="CAST(sum(y) AS DOUBLE)",
        s_ty=f"CAST({n} * sum(t * y) - {sum_t} * sum(y) AS DOUBLE)",
        s_wy=f"CAST({n} * sum(w * y) - {sum_w} * sum(y) AS DOUBLE)",
        s_yy=f"CAST({n} * sum(y * y) - sum(y) * sum(y) AS DOUBLE)",
    )
    solution = named_columns(
        daily_growth=f"try_divide({s_ww}D * s_ty - {s_tw}D * s_wy, {determinant}D)",
        weekend_lift=f"try_divide({s_tt}D * s_wy - {s_tw}D * s_ty, {determinant}D)",
        base_views=f"try_divide(views - {sum_t} * daily_growth - {sum_w} * weekend_lift, {n})",
        r_squared="try_divide(daily_growth * s_ty + weekend_lift * s_wy, s_yy)",
    )
    fits = (
        daily_views.join(days, "date_id")
        .groupBy("plan")
        .agg(*sums)
        .select("plan", *solution)
    )
    return fits.select(
        "plan", "base_views", "daily_growth", "weekend_lift", "r_squared"
    )


def popularity_curve_fit(star: Star) -> DataFrame:
    """Fit the power law views = top_views / position ^ exponent by log-log regression for each genre.

    Genres whose viewed titles all have the same view count have no curve to fit and are excluded.
    """
    titles = star.viewed(DIM_TITLE).select("genre", "title_id", "view_count")
    ranked = running_totals(
        titles, [F.desc("view_count"), "title_id"], {"position": "1"}, within=["genre"]
    )
    regression_args = "ln(view_count), ln(position)"
    fits = ranked.groupBy("genre").agg(
        *named_columns(
            title_count="count(*)",
            top_views=f"exp(regr_intercept({regression_args}))",
            exponent=f"-regr_slope({regression_args})",
            r_squared=f"regr_r2({regression_args})",
            varies="min(view_count) < max(view_count)",
        )
    )
    return fits.filter("varies").drop("varies")
