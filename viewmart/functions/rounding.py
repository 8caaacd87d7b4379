"""Rounding for published metrics, with exact tie handling."""


def ratio_half_up(numerator: str, denominator: str, decimals: int) -> str:
    """Return the ratio of two integers rounded half up, or null if the denominator is 0.

    Integer arithmetic keeps ties exact: 41/40 rounds to 1.03, even though the double nearest to 1.025 is below it.
    """
    scale = 10**decimals
    scaled_ratio = f"({2 * scale}L * abs({numerator}) + {denominator}) div nullif(2L * {denominator}, 0)"
    return f"(sign({numerator}) * ({scaled_ratio}) / {scale})"


def whole_hours(minutes: str) -> str:
    """Convert minutes to whole hours, rounding half to even."""
    return f"CAST(bround({minutes} / 60) AS BIGINT)"


def hours_to_tenths(minutes: str) -> str:
    """Convert minutes to hours with one decimal place, matching Python's ``round(minutes / 60, 1)``.

    A remainder of three minutes is a tie in decimal, but the double is usually slightly above or below it. The sign
    of ``60 * hours - minutes`` gives the direction, and writing 60 as 64 - 4 computes it without rounding error.
    """
    hours = f"({minutes} / 60)"
    remainder = f"pmod({minutes}, 6)"
    tenths = f"(({minutes} - {remainder}) div 6)"
    error = f"((64 * {hours} - {minutes}) - 4 * {hours})"
    round_up = f"{remainder} > 3 OR {remainder} = 3 AND ({error} > 0 OR {error} = 0 AND pmod({tenths}, 2) = 1)"
    return f"(({tenths} + if({round_up}, 1, 0)) / 10)"
