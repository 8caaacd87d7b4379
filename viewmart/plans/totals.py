"""Pre-aggregated totals per dimension id, stored alongside a star and updated incrementally from new batches."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns, is_in
from viewmart.functions.measures import MEASURES, sum_expressions
from viewmart.model import DIM_USER, DIMENSIONS, FACT_VIEW
from viewmart.operators.combine import union_all
from viewmart.sources.files import Journal
from viewmart.sources.incremental import IncrementalTable
from viewmart.sources.store import StarState, StarStore
from viewmart.star import KEY_TOTALS, Star, key_totals

_IS_USER = f"dimension = {DIMENSIONS.index(DIM_USER)}"
# Up to this many ids go in an IN filter, which enables Parquet data skipping. Larger sets use a semi join.
_MAX_IN_LIST_IDS = 1000


def with_current_totals(store: StarStore) -> Star:
    """Return the stored star with refreshed totals, so that queries read those instead of the fact table."""
    return store.open().with_totals(_advanced(store, store.state()).read())


def load_dashboard_star(store: StarStore) -> Star:
    """Like ``with_current_totals``, but filter users to the top viewer, the only user a dashboard shows."""
    state, star = store.state(), store.open()
    totals = _advanced(store, state)
    top_user_sql = literal(_find_top_viewer(store, state, star, totals))
    filtered_star = Star(
        lambda table: star.table(table).filter(
            f"user_id = {top_user_sql}" if table is DIM_USER else "true"
        )
    )
    return filtered_star.with_totals(
        totals.read().filter(f"NOT {_IS_USER} OR id = {top_user_sql}")
    )


def _advanced(store: StarStore, state: StarState) -> IncrementalTable:
    folder = f"{store.folder}/_totals/by_id"
    totals = IncrementalTable(
        store.spark,
        folder,
        KEY_TOTALS,
        sum_expressions(*MEASURES),
        series=state.edition,
    )
    if (last_merged_batch := totals.version()) < state.batch:
        totals.merge(
            state.batch,
            key_totals(store.rows_added(FACT_VIEW, last_merged_batch, state.batch)),
        )
    return totals


def _find_top_viewer(
    store: StarStore, state: StarState, star: Star, totals: IncrementalTable
) -> int | None:
    """Return the id of the user with the most minutes watched.

    Totals never decrease, so only the previous top viewer and the users in newer batches need to be compared.
    """
    journal = Journal(store.spark, f"{store.folder}/_totals/leader")
    minutes = (
        totals.read_parts()
        .filter(_IS_USER)
        .selectExpr("id AS user_id", "total_minutes")
    )
    users = star.dim_user.select("user_id")
    if (checkpoint := journal.latest()) and checkpoint["edition"] == state.edition:
        if checkpoint["batch"] == state.batch:
            return checkpoint["user_id"]
        increments = (
            store.rows_added(table, checkpoint["batch"], state.batch)
            for table in (FACT_VIEW, DIM_USER)
        )
        previous_top_user = store.spark.sql(
            f"SELECT CAST({literal(checkpoint['user_id'])} AS BIGINT) AS user_id"
        )
        minutes, users = _filter_by_users(
            [minutes, users],
            union_all(df.select("user_id") for df in (previous_top_user, *increments)),
        )
    user_totals = (
        minutes.groupBy("user_id")
        .agg(*named_columns(behind="-sum(total_minutes)"))
        .join(users, "user_id", "left_semi")
    )
    top_user_id = next(
        (row.user_id for row in user_totals.orderBy("behind", "user_id").take(1)), None
    )
    journal.record(
        {"edition": state.edition, "batch": state.batch, "user_id": top_user_id}
    )
    return top_user_id


def _filter_by_users(tables: list[DataFrame], users: DataFrame) -> list[DataFrame]:
    user_ids = [row.user_id for row in users.take(_MAX_IN_LIST_IDS + 1)]
    if len(user_ids) <= _MAX_IN_LIST_IDS:
        return [df.filter(is_in("user_id", set(user_ids))) for df in tables]
    return [df.join(users.distinct(), "user_id", "left_semi") for df in tables]
