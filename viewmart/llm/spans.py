"""SQL builders for span arrays. A span is a struct of kind, start and exclusive end, with offsets in code points."""

from viewmart.llm.corpus import let


def format_spans_sql(spans: str) -> str:
    """Build SQL that formats the spans as comma-separated kind:start:end entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def redact_spans_sql(text: str, spans: str, placeholder: str) -> str:
    """Build SQL that replaces spans in the text with a placeholder, merging overlaps. Spans must be sorted by start.

    ``placeholder`` is an SQL expression in which ``span`` refers to the first span of the merged range.
    """
    previous_max_end = "coalesce(get(reach, place - 1), 0)"
    gap = f"array_join(slice(characters, {previous_max_end} + 1, span.start - {previous_max_end}), '')"
    segment = f"if(span.start < {previous_max_end}, '', concat({gap}, {placeholder}))"
    redacted_prefix = f"array_join(transform({spans}, (span, place) -> {segment}), '')"
    redacted_text = let(
        "characters",
        f"split({text}, '')",
        f"concat({redacted_prefix}, substring({text}, element_at(reach, -1) + 1))",
    )
    return f"if(size({spans}) > 0, {let('reach', running('greatest', f'{spans}.end'), redacted_text)}, {text})"


def running(combine_fn: str, values: str) -> str:
    """Build SQL for the running sum or maximum of a non-empty array of non-negative numbers.

    Uses a prefix scan that doubles the lookback on each pass. Appending one element at a time would be quadratic.
    """
    combined = (
        f"{combine_fn}(item, coalesce(get(so_far, spot - shiftleft(1, pass)), 0))"
    )
    passes = "sequence(0, CAST(log2(size(items)) AS INT) + 1)"
    scan_step = f"transform(so_far, (item, spot) -> {combined})"
    return let(
        "items", values, f"aggregate({passes}, items, (so_far, pass) -> {scan_step})"
    )
