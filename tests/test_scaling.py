"""Query plan and shuffle size checks that keep the jobs efficient on much larger tables."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparing import query_name, rows_of
from tests.tables import HANDWRITTEN_ROWS, write_input_tables
from viewmart import Star, open_star
from viewmart.audience import cube
from viewmart.audience import queries as audience
from viewmart.ingest import queries as ingest
from viewmart.models import queries as models
from viewmart.operators import overlap
from viewmart.reports import listings, standard
from viewmart.reports import queries as reports
from viewmart.sampling import queries as sampling


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Run the query and return its total uncompressed shuffle size, counting reused exchanges once."""
    df.toArrow()
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+).*\n.*- Exchange",
        output.getvalue(),
    )
    assert sizes
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB", "GiB"].index(unit)
        for size, unit in sizes
    )


def min_shuffle_partitions(df: DataFrame, key: str) -> int:
    """Return the smallest partition count among the planned shuffles on ``key``."""
    return min(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\(.*\b{key}#.*, (\d+)\)", get_query_plan(df)
            ),
        )
    )


def make_skewed_star(spark, num_views: int, broadcast_threshold: str) -> Star:
    """Build a star with views skewed toward a few users and titles, including null, unmatched and duplicate keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    ids = session.range(3000).filter("id % 50 != 3").union(session.range(5, 3000, 100))
    return Star.of(
        dim_user=ids.selectExpr(
            "id AS user_id",
            "sha2(string(id), 256) AS user_name",
            "string(id % 3) AS plan",
        ),
        dim_title=ids.selectExpr(
            "id AS title_id",
            "sha2(string(nullif(id, 2)), 256) AS title",
            "string(id % 5) AS genre",
        ),
        dim_device=session.range(4).selectExpr(
            "id AS device_id", "repeat(string(id), 30) AS device_type"
        ),
        dim_date=session.range(9).selectExpr(
            "id AS date_id",
            "date_from_unix_date(id) AS full_date",
            "1970 AS year",
            "int(id % 4 + 1) AS quarter",
        ),
        fact_view=session.range(num_views).selectExpr(
            "id AS view_id",
            "nullif(bigint(pow(3000, pmod(hash(id, 1), 9999) / 9999)), 7) AS user_id",
            "nullif(bigint(pow(3000, pmod(hash(id, 2), 9999) / 9999)), 8) AS title_id",
            "id % 5 AS device_id",
            "id div 5 % 10 AS date_id",
            "int(id % 90) AS minutes_watched",
            "int(id % 2) AS completed",
            "int(nullif(id % 6, 0)) AS rating",
        ),
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the plans of the intermediate tables that a query writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "query",
    [
        reports.above_average_users,
        reports.list_users,
        ingest.assign_keys,
        sampling.weighted_sample,
        audience.title_long_tail,
        audience.free_heavy_viewers,
        audience.user_profiles,
        audience.approx_genre_overlap,
        audience.title_flow_rank,
        models.recommend_titles,
    ],
    ids=query_name,
)
def test_global_sorts_and_comparisons_avoid_single_partition_and_cross_join(
    spark, tiny_folder, written_plans, query
):
    plans = "".join([get_query_plan(query(spark, tiny_folder)), *written_plans])
    assert not re.search("Cartesian|NestedLoop|EvalPython", plans)
    assert not re.search(r"(Window|Sort) .*\n.*Exchange SinglePartition", plans)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.top_titles, "title_id:bigint"),
        (reports.user_ranking, "user_id:bigint,minutes_watched:int"),
        (reports.device_completion, "device_id:bigint,completed:int"),
        (reports.genre_by_plan, "user_id:bigint,title_id:bigint"),
    ],
    ids=query_name,
)
def test_reports_prune_unused_fact_columns(spark, tiny_folder, query, columns):
    assert f"ReadSchema: struct<{columns}>" in get_query_plan(query(spark, tiny_folder))


def test_dimension_is_broadcast_within_threshold_and_salted_above_it(
    spark, cluster_like, rough_folder
):
    broadcast_plan, salted_plan = (
        get_query_plan(open_star(session, rough_folder).views("plan"))
        for session in (spark, cluster_like)
    )
    assert "BroadcastHashJoin" in broadcast_plan and "_salt" not in broadcast_plan
    assert "Broadcast" not in salted_plan and re.search(
        r"hashpartitioning\(user_id#\d+L, _salt", salted_plan
    )


def test_highly_compressed_wide_column_is_not_broadcast(spark, hand_star, tmp_path):
    users = spark.range(50_000).selectExpr(
        "id AS user_id", "repeat('n', 3000) AS user_name", "'free' AS plan"
    )
    users.write.parquet(str(tmp_path / "users"))
    star = Star.of(
        dim_user=spark.read.parquet(str(tmp_path / "users")),
        fact_view=hand_star.fact_view,
    )
    assert "Broadcast" not in get_query_plan(star.views("user_name"))
    assert "BroadcastHashJoin" in get_query_plan(star.views("plan"))
    for report in (
        standard.user_ranking,
        standard.top_user_per_plan,
        standard.above_average_users,
    ):
        result = report(star)
        assert result.collect() and "Broadcast" not in get_query_plan(result)


def test_join_keys_are_sampled_once_per_table(cluster_like, tmp_path, monkeypatch):
    star = open_star(cluster_like, write_input_tables(tmp_path, HANDWRITTEN_ROWS))
    sample_calls = []
    df_class = type(star.fact_view)
    sample = df_class.sample
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda *args, **kwargs: sample_calls.append(args) or sample(*args, **kwargs),
    )
    for _ in range(2):
        star.views("plan", "genre", "device_type", "full_date")
    assert len(sample_calls) == 1


def test_co_viewing_shuffle_per_membership_does_not_grow_with_partitions_or_users(
    spark, monkeypatch
):
    tile_dfs, original_tiles = [], overlap._tiles
    monkeypatch.setattr(
        overlap,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )

    def measure_shuffle_per_membership(
        num_partitions: int, num_users: int
    ) -> tuple[float, float]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        memberships = session.range(100 * num_users).selectExpr(
            "id div 100 AS member", "pmod(hash(id), 1000L) AS item"
        )
        overlap.find_most_similar_items(memberships, 5, 1, steps_per_tile=65_000)
        totals = (
            tile_dfs[-1]
            .selectExpr("count(*)", "sum(size(near_items) + size(far_items))")
            .first()
        )
        return tuple(total / (100 * num_users) for total in totals)

    rows, values = measure_shuffle_per_membership(8, 500)
    # A self-join shuffles about 95 values per membership.
    assert rows < 1 and values < 9
    assert (
        measure_shuffle_per_membership(200, 500)
        == (rows, values)
        == pytest.approx(measure_shuffle_per_membership(8, 3000), rel=0.02)
    )


def test_co_viewing_shuffle_bytes_per_membership_stay_low_as_users_and_catalogue_grow(
    spark,
):
    def measure_bytes_per_membership(num_users: int) -> float:
        memberships = spark.range(100 * num_users).selectExpr(
            "id div 100 AS member", f"pmod(hash(id), {num_users}L) AS item"
        )
        return measure_shuffle_bytes(
            overlap.find_most_similar_items(memberships, 5, 2, steps_per_tile=5_000)
        ) / (100 * num_users)

    small = measure_bytes_per_membership(1000)
    large = measure_bytes_per_membership(4000)
    assert large < 100 and large < 1.2 * small


def test_viewing_history_is_complete_without_shuffling_hot_key_names_and_titles(spark):
    star = make_skewed_star(spark, 40_000, "32k")
    history = listings.viewing_history(star)
    assert measure_shuffle_bytes(history) < 100 * 40_000
    joined = star.fact_view.join(star.dim_user, "user_id").join(
        star.dim_title, "title_id"
    )
    joined = joined.join(star.dim_device, "device_id").join(star.dim_date, "date_id")
    assert Counter(rows_of(history)) == Counter(
        rows_of(joined.select(*history.columns))
    )


def test_large_fact_joins_use_more_partitions_than_session_default(spark):
    star = make_skewed_star(spark, 40_000_000, "-1")
    assert (
        min_shuffle_partitions(listings.viewing_history(star), "(?:user|title)_id")
        >= 20
    )


def test_cube_partition_count_scales_with_view_count(spark):
    small_cube, large_cube = (
        cube.audience_cube(make_skewed_star(spark, num_views, "32m"))
        for num_views in (20_000_000, 120_000_000)
    )
    assert min_shuffle_partitions(large_cube, "word") == 6 * min_shuffle_partitions(
        small_cube, "word"
    )


def test_large_dimension_is_joined_after_aggregation(cluster_like, rough_folder):
    plan = get_query_plan(open_star(cluster_like, rough_folder).summarize("plan"))
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate(keys=[user_id")


def test_top_n_per_group_is_limited_before_shuffle(spark, tiny_folder):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_query_plan(reports.top_user_per_plan(spark, tiny_folder)),
    )
