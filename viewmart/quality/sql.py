"""DuckDB reference queries used to test the data quality checks.

The rules are deliberately duplicated here so that a bug in the model cannot also affect the expected results.
"""

REQUIRED_COLUMNS = {
    "user": ("user_id", "user_name", "age", "country", "plan", "signup_date"),
    "title": (
        "title_id",
        "title",
        "content_type",
        "genre",
        "release_year",
        "duration_min",
        "age_rating",
    ),
    "device": ("device_id", "device_type", "os"),
    "date": (
        "date_id",
        "full_date",
        "weekday_name",
        "month",
        "year",
        "quarter",
        "is_weekend",
    ),
    "view": (
        "view_id",
        "user_id",
        "title_id",
        "device_id",
        "date_id",
        "minutes_watched",
        "completed",
    ),
}

OUT_OF_DOMAIN = {
    ("user", "age"): "age < 0",
    ("user", "plan"): "plan NOT IN ('free', 'basico', 'premium')",
    ("title", "content_type"): "content_type NOT IN ('filme', 'serie')",
    ("title", "duration_min"): "duration_min <= 0",
    ("title", "age_rating"): "age_rating NOT IN ('L', '10', '12', '14', '16', '18')",
    ("date", "is_weekend"): "is_weekend NOT IN (0, 1)",
    ("view", "minutes_watched"): "minutes_watched < 0",
    ("view", "completed"): "completed NOT IN (0, 1)",
    ("view", "rating"): "rating NOT IN (1, 2, 3, 4, 5)",
}

UNIQUE_KEYS = (
    *((entity, f"{entity}_id") for entity in REQUIRED_COLUMNS),
    ("date", "full_date"),
)
PARENT_ENTITIES = ("user", "title", "device", "date")

RAW_TABLE_NAMES = {entity: f"raw_{entity}" for entity in REQUIRED_COLUMNS}
STORED_TABLE_NAMES = {
    **{entity: f"dim_{entity}" for entity in PARENT_ENTITIES},
    "view": "fact_view",
}


def _rule_sql(table: str, column: str, violations: str) -> str:
    return f"SELECT '{table}' AS table_name, '{column}' AS rule_name, {violations} AS violations FROM {table} AS line"


def _null_checks_sql(tables: dict[str, str]) -> str:
    return "\nUNION ALL ".join(
        _rule_sql(tables[entity], column, f"count(*) - count({column})")
        for entity, columns in REQUIRED_COLUMNS.items()
        for column in columns
    )


def _domain_checks_sql(tables: dict[str, str]) -> str:
    return "\nUNION ALL ".join(
        _rule_sql(tables[entity], column, f"count(*) FILTER ({predicate})")
        for (entity, column), predicate in OUT_OF_DOMAIN.items()
    )


def _surplus(tables: dict[str, str]) -> str:
    return "\nUNION ALL ".join(
        _rule_sql(tables[entity], column, f"count({column}) - count(DISTINCT {column})")
        for entity, column in UNIQUE_KEYS
    )


def _foreign_key_checks_sql(tables: dict[str, str]) -> str:
    return "\nUNION ALL ".join(
        _rule_sql(tables["view"], f"{parent}_id", f"count(line.{parent}_id)")
        + f" ANTI JOIN {tables[parent]} USING ({parent}_id)"
        for parent in PARENT_ENTITIES
    )


def _validation_cte(entity: str) -> str:
    row_checks = [
        f"CASE WHEN {column} IS NULL THEN 'null:{column}' END"
        for column in REQUIRED_COLUMNS[entity]
    ]
    row_checks += [
        f"CASE WHEN {predicate} THEN 'domain:{column}' END"
        for (rule_entity, column), predicate in OUT_OF_DOMAIN.items()
        if rule_entity == entity
    ]
    row_checks += [
        f"CASE WHEN {parent}_id IS NOT NULL AND {parent}_id NOT IN (SELECT {parent}_id FROM loaded_{parent})"
        f" THEN 'reference:{parent}_id' END"
        for parent in (PARENT_ENTITIES if entity == "view" else ())
    ]
    unique_checks = [
        f"CASE WHEN faults = [] AND row_number() OVER (PARTITION BY faults, {column} ORDER BY line_id) > 1"
        f" THEN 'unique:{column}' END"
        for rule_entity, column in UNIQUE_KEYS
        if rule_entity == entity
    ]
    return f"""
screened_{entity} AS (
    SELECT *, list_sort(list_distinct(faults || [{", ".join(unique_checks)}])) AS failed
    FROM (SELECT *, list_distinct([{", ".join(row_checks)}]) AS faults FROM raw_{entity})
),
loaded_{entity} AS (SELECT * FROM screened_{entity} WHERE failed = [])"""


# Defines screened_<entity> (every row with its failed rules) and loaded_<entity> (the valid rows).
VALIDATED_EXPORT_CTES = ",".join(map(_validation_cte, REQUIRED_COLUMNS))

CHECK_NOT_NULL_SQL = _null_checks_sql(RAW_TABLE_NAMES)
CHECK_DOMAINS_SQL = _domain_checks_sql(RAW_TABLE_NAMES)
CHECK_UNIQUE_SQL = _surplus(RAW_TABLE_NAMES)
CHECK_FOREIGN_KEYS_SQL = _foreign_key_checks_sql(RAW_TABLE_NAMES)

AUDIT_STAR_SQL = f"""
SELECT 'null' AS rule_kind, * FROM ({_null_checks_sql(STORED_TABLE_NAMES)})
UNION ALL SELECT 'domain', * FROM ({_domain_checks_sql(STORED_TABLE_NAMES)})
UNION ALL SELECT 'unique', * FROM ({_surplus(STORED_TABLE_NAMES)})
UNION ALL SELECT 'reference', * FROM ({_foreign_key_checks_sql(STORED_TABLE_NAMES)})
"""

IMPLAUSIBLE_VIEWS_SQL = """
SELECT * FROM (
    SELECT view_id,
        coalesce(minutes_watched > duration_min, false) AS over_duration,
        coalesce(completed = 1 AND minutes_watched < duration_min::BIGINT * 9 // 10, false) AS early_completion,
        coalesce(full_date < signup_date, false) AS before_signup,
        coalesce(year(full_date) < release_year, false) AS before_release,
        row_number() OVER (
            PARTITION BY user_id, title_id, device_id, date_id, minutes_watched, completed, rating ORDER BY view_id
        ) > 1 AS repeated
    FROM fact_view LEFT JOIN dim_title USING (title_id) LEFT JOIN dim_user USING (user_id)
    LEFT JOIN dim_date USING (date_id)
) WHERE over_duration OR early_completion OR before_signup OR before_release OR repeated
"""

UNUSED_DIMENSION_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT 'dim_{parent}' AS table_name, {parent}_id AS row_id"
    f" FROM dim_{parent} ANTI JOIN fact_view USING ({parent}_id)"
    for parent in PARENT_ENTITIES
)


def _valid_dependencies_sql(table: str, columns: list[str], dependent: str) -> str:
    candidates = ", ".join(column for column in columns if column != dependent)
    name_exprs = ", ".join(
        f"if(grouping({column}) = 0, '{column}', NULL)"
        for column in columns
        if column != dependent
    )
    return f"""
SELECT '{table}' AS table_name, names, '{dependent}' AS dependent, sum(lines - kept)::BIGINT AS violations
FROM (
    SELECT names, sum(alike) AS lines, max(alike) AS kept
    FROM (
        SELECT concat_ws(',', {name_exprs}) AS names, {candidates}, count(*) AS alike
        FROM {table} GROUP BY CUBE ({candidates}), {dependent}
    )
    GROUP BY names, {candidates}
)
GROUP BY names HAVING 100 * violations <= sum(lines)"""


_VALID_DEPENDENCIES_SQL = " UNION ALL ".join(
    _valid_dependencies_sql(f"raw_{entity}", sorted(columns), dependent)
    for entity, columns in (
        REQUIRED_COLUMNS | {"view": (*REQUIRED_COLUMNS["view"], "rating")}
    ).items()
    for dependent in columns
)

MINIMAL_DEPENDENCIES_SQL = f"""
WITH holding AS MATERIALIZED ({_VALID_DEPENDENCIES_SQL})
SELECT table_name, names AS determinant, dependent, violations FROM holding AS larger
WHERE NOT EXISTS (
    FROM holding WHERE table_name = larger.table_name AND dependent = larger.dependent AND names != larger.names
        AND (names = '' OR list_has_all(split(larger.names, ','), split(names, ',')))
)
"""
