"""Test exact audience queries against SQL or brute force, and approximate queries against exact results."""

import random
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations, pairwise

import pytest

from tests.brute_force import components, page_rank_scores
from tests.comparing import (
    make_sql_check,
    assert_same_rows,
    fetch_rows,
    query_name,
    rows_of,
)
from tests.tables import create_df, generate_dirty_rows, write_input_tables
from viewmart.audience import concurrency, queries, sketches, sql
from viewmart.functions.text import WHITE_SPACE
from viewmart.model import DIM_TITLE, DIM_USER, WATCH_PROGRESS

EXACT_CASES = [
    (queries.audience_cube, sql.AUDIENCE_CUBE_SQL),
    (queries.monthly_growth, sql.MONTHLY_GROWTH_SQL),
    (queries.daily_active_users, sql.DAILY_ACTIVE_USERS_SQL),
    (queries.viewer_lifecycle, sql.VIEWER_LIFECYCLE_SQL),
    (queries.cohort_retention, sql.COHORT_RETENTION_SQL),
    (queries.viewing_streaks, sql.VIEWING_STREAKS_SQL),
    (queries.user_profiles, sql.USER_PROFILES_SQL),
    (queries.plan_engagement, sql.PLAN_ENGAGEMENT_SQL),
    (queries.free_heavy_viewers, sql.FREE_HEAVY_VIEWERS_SQL),
    (queries.country_age_audience, sql.COUNTRY_AGE_AUDIENCE_SQL),
    (queries.underage_viewing, sql.UNDERAGE_VIEWING_SQL),
    (queries.title_scorecard, sql.TITLE_SCORECARD_SQL),
    (queries.title_long_tail, sql.TITLE_LONG_TAIL_SQL),
    (queries.monthly_genre_charts, sql.MONTHLY_GENRE_CHARTS_SQL),
    (queries.watch_depth, sql.WATCH_DEPTH_SQL),
    (queries.co_viewed_titles, sql.CO_VIEWED_TITLES_SQL),
    (queries.device_switching, sql.DEVICE_SWITCHING_SQL),
]


def build_title_graph(folder: str) -> tuple[Counter, Counter]:
    """Count views per title and transitions per ordered pair of distinct titles."""
    paths_sql = """
        SELECT list(title_id ORDER BY full_date, view_id)
        FROM fact_view JOIN dim_date USING (date_id) GROUP BY user_id"""
    paths = [path for (path,) in fetch_rows(folder, paths_sql)]
    transitions = Counter(
        pair for path in paths for pair in pairwise(path) if pair[0] != pair[1]
    )
    return Counter(title for path in paths for title in path), transitions


@pytest.mark.parametrize(("query", "statement"), EXACT_CASES, ids=query_name)
def test_matches_sql(on_every_input, query, statement):
    on_every_input(make_sql_check(query, statement))


def test_flow_rank_matches_reference_page_rank(on_every_input):
    def check(spark, folder):
        assert_same_rows(
            rows_of(queries.title_flow_rank(spark, folder)),
            page_rank_scores(*build_title_graph(folder), 20),
        )

    on_every_input(check)


def test_title_families_match_reference_connected_components(on_every_input):
    def check(spark, folder):
        views, transitions = build_title_graph(folder)
        edges = [
            (a, b)
            for a, b in transitions
            if 10 * (transitions[a, b] + transitions[b, a])
            >= max(20, views[a], views[b])
        ]
        assert_same_rows(
            rows_of(queries.title_families(spark, folder)), components(views, edges)
        )

    on_every_input(check)


def test_approx_reach_is_close_to_exact_count(on_every_input):
    exact_sql = """
        SELECT genre, date_trunc('month', full_date)::DATE AS month_start, count(*), count(DISTINCT user_id)
        FROM fact_view JOIN dim_title USING (title_id) JOIN dim_date USING (date_id)
        GROUP BY CUBE (genre, month_start) HAVING count(*) > 0"""

    def check(spark, folder):
        exact = {row[:3]: row[3] for row in fetch_rows(folder, exact_sql)}
        estimated = {
            row[:3]: row[3]
            for row in rows_of(queries.approx_genre_reach(spark, folder))
        }
        assert estimated == pytest.approx(exact, rel=0.03, abs=1)

    on_every_input(check)


def test_approx_overlap_is_within_tolerance_for_all_genre_pairs(on_every_input):
    viewers_sql = "SELECT genre, list(user_id) FROM fact_view JOIN dim_title USING (title_id) GROUP BY 1 ORDER BY 1"

    def check(spark, folder):
        audiences = {
            genre: set(users) for genre, users in fetch_rows(folder, viewers_sql)
        }
        estimates = sorted(rows_of(queries.approx_genre_overlap(spark, folder)))
        assert [row[:2] for row in estimates] == list(combinations(audiences, 2))
        for a, b, union_size, intersection_size in estimates:
            exact = (len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
            assert 0 <= intersection_size <= union_size
            assert (union_size, intersection_size) == pytest.approx(
                exact, abs=max(1, 0.03 * exact[0])
            )

    on_every_input(check)


def test_approx_quantiles_have_bounded_rank_error(on_every_input):
    durations_sql = """
        SELECT (content_type, device_type), list(minutes_watched ORDER BY minutes_watched)
        FROM fact_view JOIN dim_title USING (title_id) JOIN dim_device USING (device_id) GROUP BY 1"""

    def check(spark, folder):
        durations = dict(fetch_rows(folder, durations_sql))
        actual = rows_of(queries.approx_minutes_quantiles(spark, folder))
        expected_keys = [
            (*pair, percentile)
            for pair in sorted(durations)
            for percentile in (25, 50, 75, 90, 99)
        ]
        assert sorted(row[:3] for row in actual) == expected_keys
        for content_type, device_type, percentile, n, minutes in actual:
            sorted_minutes = durations[content_type, device_type]
            assert n == len(sorted_minutes) and minutes in sorted_minutes
            assert (
                bisect_left(sorted_minutes, minutes)
                <= (percentile / 100 + 0.002) * n + 1
            )
            assert (
                bisect_right(sorted_minutes, minutes)
                >= (percentile / 100 - 0.002) * n - 1
            )

    on_every_input(check)


def test_finds_all_heavy_hitters_with_bounded_count_error(on_every_input):
    def check(spark, folder):
        exact = dict(
            fetch_rows(folder, "SELECT title_id, count(*) FROM fact_view GROUP BY 1")
        )
        total = sum(exact.values())
        estimates = dict(rows_of(queries.approx_hit_titles(spark, folder)))
        assert {
            title for title, views in exact.items() if views >= 0.005 * total
        } <= set(estimates)
        for title, estimate in estimates.items():
            assert (
                exact[title] >= 0.004 * total
                and abs(estimate - exact[title]) <= 0.001 * total
            )

    on_every_input(check)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, hand_star):
    title_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 256 = 1 THEN -2 ELSE id END AS title_id"
    actual = rows_of(
        sketches.hit_titles(
            hand_star.with_views(spark.range(1_000_000).selectExpr(title_expr))
        )
    )
    assert actual == [(-1, pytest.approx(5000, abs=250))]


def test_peak_concurrency_matches_sql(
    spark, cluster_like, small_folder, empty_folder, tmp_path
):
    # Cap durations: the dirty data has a 4,000-year title whose start time would precede Python's minimum date.
    titles = [
        (*title[:5], min(title[5], 100_000), title[6])
        for title in generate_dirty_rows()[DIM_TITLE]
    ]
    dirty_folder = write_input_tables(
        tmp_path, generate_dirty_rows() | {DIM_TITLE: titles}
    )
    for session, folder in [
        (spark, small_folder),
        (cluster_like, dirty_folder),
        (spark, empty_folder),
    ]:
        make_sql_check(queries.peak_concurrency, sql.PEAK_CONCURRENCY_SQL)(
            session, folder
        )


def test_adjacent_playbacks_do_not_overlap_and_multi_day_playbacks_count_each_day(
    spark,
):
    titles_df = create_df(
        spark, "title_id bigint, duration_min int", [(1, 60), (2, 3000)]
    )
    end_times = [
        (1, "2026-01-01 23:00"),
        (1, "2026-01-02 00:00"),
        (2, "2026-01-06 01:00"),
        (1, "2026-01-06 01:59:59"),
    ]
    reports = [
        (n, datetime.fromisoformat(end), None, title, None, 1.0)
        for n, (title, end) in enumerate(end_times)
    ]
    peaks_df = concurrency.peak_concurrency(
        create_df(spark, WATCH_PROGRESS, reports * 2), titles_df
    )
    assert [
        (peak, str(peak_time)) for _, peak, peak_time in sorted(rows_of(peaks_df))
    ] == [
        (1, "2026-01-01 22:00:00"),
        (1, "2026-01-03 23:00:00"),
        (1, "2026-01-04 00:00:00"),
        (1, "2026-01-05 00:00:00"),
        (2, "2026-01-06 00:59:59"),
    ]


def within_one_edit(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    prefix_len = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def test_duplicate_accounts_match_all_pairs_comparison(
    on_every_input, cluster_like, tmp_path
):
    def check(spark, folder):
        blocks, groups = defaultdict(list), {}
        for user, age, *texts in fetch_rows(
            folder, "SELECT user_id, age, country, user_name FROM dim_user"
        ):
            country, name = (
                unicodedata.normalize("NFC", text.strip(WHITE_SPACE).lower())
                for text in texts
            )
            blocks[age, country] += [(user, name)] if name else []
        for accounts in blocks.values():
            for (left_id, left_name), (right_id, right_name) in combinations(
                accounts, 2
            ):
                if within_one_edit(left_name, right_name):
                    merged = groups.get(left_id, {left_id}) | groups.get(
                        right_id, {right_id}
                    )
                    groups.update(dict.fromkeys(merged, merged))
        expected = [(user, min(group), len(group)) for user, group in groups.items()]
        assert_same_rows(rows_of(queries.duplicate_accounts(spark, folder)), expected)

    on_every_input(check)
    rng, long_name = random.Random(0), "x" * 1500
    letters = ["a", "B", "é", "e\u0301", "😀", " ", ":"]
    names = ["".join(rng.choices(letters, k=rng.randrange(7))) for _ in range(400)] + [
        f"{long_name}y{long_name}",
        long_name * 2,
    ]
    countries = ["", " Lumia", "LUMIA"]
    users = [
        (n, name, 30, countries[n % 3], "free", date(2025, 1, 1))
        for n, name in enumerate(names)
    ]
    check(cluster_like, write_input_tables(tmp_path, {DIM_USER: users}))


def test_long_names_match_only_within_edit_distance_one(spark, tmp_path):
    name = "".join(random.Random(1).choices("abcé😀", k=100_000))
    names = [
        name,
        f"x{name}",
        name[:-1],
        f"{name[:70_000]}x{name[70_001:]}",
        f"yz{name[2:]}",
    ]
    users = [
        (user_id, user_name, 30, "Lumia", "free", date(2025, 1, 1))
        for user_id, user_name in enumerate(names)
    ]
    duplicates_df = queries.duplicate_accounts(
        spark, write_input_tables(tmp_path, {DIM_USER: users})
    )
    assert sorted(rows_of(duplicates_df)) == [(user_id, 0, 4) for user_id in range(4)]
