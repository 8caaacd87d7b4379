"""Type casting and validation for "add a view" forms.

Forms have stricter validation rules than stored rows: at least one minute watched, and an age of at most 120.
"""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns, concat_matching_names, is_in
from viewmart.functions.text import (
    is_in_ignore_case,
    trim_whitespace,
    parse_unsigned_int,
)
from viewmart.ingest.keys import assign_keys
from viewmart.model import DIM_USER, PLANS
from viewmart.operators.skew import SkewProbe, lookup_join_many
from viewmart.star import Star

# Accepted answers to "did you watch to the end?" (case-insensitive).
YES_ANSWERS = ("s", "sim")
NO_ANSWERS = ("n", "nao", "não")

MAX_AGE = 120

_ID_COLUMNS = ("user_id", "title_id", "device_id")
_ANSWER_COLUMNS = (
    "user_name",
    "country",
    "age",
    "plan",
    "minutes_watched",
    "completed",
    "rating",
)

# Invalid answers are cast to null. Age and plan apply only to signups and are null otherwise.
_CAST_EXPRESSIONS = {
    "age": f"if(user_id IS NULL AND {parse_unsigned_int('age')} <= {MAX_AGE}, CAST(age AS INT), NULL)",
    "plan": f"if(user_id IS NULL AND {is_in('plan', PLANS)}, plan, NULL)",
    "minutes_watched": f"nullif({parse_unsigned_int('minutes_watched')}, 0)",
    "completed": (
        f"CASE WHEN {is_in_ignore_case('completed', YES_ANSWERS)} THEN 1"
        f" WHEN {is_in_ignore_case('completed', NO_ANSWERS)} THEN 0 END"
    ),
    "rating": f"if({parse_unsigned_int('rating')} BETWEEN 1 AND 5, CAST(rating AS INT), NULL)",
}

_ANSWER_FAILURE_CONDITIONS = {
    "age": "is_signup AND age IS NULL",
    "plan": "is_signup AND plan IS NULL",
    "minutes_watched": "minutes_watched IS NULL",
    "completed": "completed IS NULL",
    "rating": "is_rated AND rating IS NULL",
}

_ID_FAILURE_CONDITIONS = {
    "user_id": "user_id IS NOT NULL AND has_user IS NULL",
    "title_id": "has_title IS NULL",
    "device_id": "has_device IS NULL",
}


def build_dimension_lookups(star: Star) -> dict[str, DataFrame]:
    """Build the lookup tables for ``lookup_join_many``, with an existence flag per dimension and the title duration."""
    return {
        "device_id": star.dim_device.selectExpr("device_id", "true AS has_device"),
        "title_id": star.dim_title.selectExpr(
            "title_id", "duration_min", "true AS has_title"
        ),
        "user_id": star.dim_user.selectExpr("user_id", "true AS has_user"),
    }


def deduplicate_forms(forms: DataFrame) -> DataFrame:
    """Deduplicate forms by ``submission_id``."""
    return forms.dropDuplicates(["submission_id"])


def clean_submissions(submissions: DataFrame) -> DataFrame:
    """Cast the answers and deduplicate the forms. Invalid answers become null and are listed in ``failed_rules``."""
    forms = _cast_answers(submissions).selectExpr(
        "submission_id",
        "is_signup",
        *_CAST_EXPRESSIONS,
        f"{concat_matching_names(_ANSWER_FAILURE_CONDITIONS)} AS failed_rules",
    )
    return deduplicate_forms(forms)


def resolve_references(submissions: DataFrame, star: Star) -> DataFrame:
    """Return one row per form with its title duration, listing null or unmatched foreign keys in ``failed_rules``.

    A null ``user_id`` indicates a signup and is valid.
    """
    forms = _join_dimensions(
        deduplicate_forms(submissions.select("submission_id", *_ID_COLUMNS)),
        star,
        submissions,
    )
    return forms.selectExpr(
        "submission_id",
        *_ID_COLUMNS,
        "duration_min",
        f"{concat_matching_names(_ID_FAILURE_CONDITIONS)} AS failed_rules",
    )


def check_forms(
    forms: DataFrame, star: Star, probe: DataFrame | SkewProbe | None = None
) -> DataFrame:
    """Validate all eight form fields. The input must already be deduplicated.

    Each row has the form's ``full_date``, its ids and typed answers, ``is_signup`` and ``failed_rules``.
    Invalid forms also keep their raw columns in the ``original`` struct. See ``lookup_join`` for ``probe``.
    """
    typed_df = _cast_answers(forms.selectExpr("*", "struct(*) AS original"), "original")
    joined_df = _join_dimensions(typed_df, star, forms if probe is None else probe)
    return joined_df.selectExpr(
        "submission_id",
        "full_date",
        "is_signup",
        *_ID_COLUMNS,
        *_ANSWER_COLUMNS,
        f"{concat_matching_names(_ANSWER_FAILURE_CONDITIONS | _ID_FAILURE_CONDITIONS)} AS failed_rules",
        "if(failed_rules = '', NULL, original) AS original",
    )


def register_users(submissions: DataFrame, max_user_id: int) -> DataFrame:
    """Build a user row for each signup with a valid age and plan, assigning ids in submission order.

    Duplicate names are allowed, and the answers about the view are ignored.
    """
    signups = _cast_answers(submissions.filter("user_id IS NULL")).filter(
        "age IS NOT NULL AND plan IS NOT NULL"
    )
    accounts = signups.withColumnRenamed("full_date", "signup_date").select(
        "submission_id", *DIM_USER.columns
    )
    return assign_keys(
        deduplicate_forms(accounts), max_user_id, "user_id", ["submission_id"]
    ).select(accounts.columns)


def _cast_answers(submissions: DataFrame, *extra_cols: str) -> DataFrame:
    passthrough_cols = ("submission_id", *_ID_COLUMNS, *extra_cols)
    cleaned_cols = named_columns(
        full_date="CAST(submitted_at AS DATE)",
        **{name: trim_whitespace(name) for name in _ANSWER_COLUMNS},
    )
    typed_cols = named_columns(
        is_signup="user_id IS NULL", is_rated="rating != ''", **_CAST_EXPRESSIONS
    )
    return submissions.select(*passthrough_cols, *cleaned_cols).select(
        *passthrough_cols, "full_date", "user_name", "country", *typed_cols
    )


def _join_dimensions(
    forms: DataFrame, star: Star, probe: DataFrame | SkewProbe
) -> DataFrame:
    return lookup_join_many(
        forms,
        build_dimension_lookups(star),
        "left",
        spread_by="submission_id",
        probe=probe,
    )
