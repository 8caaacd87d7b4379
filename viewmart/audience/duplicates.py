"""Fuzzy matching to detect duplicate accounts that may belong to the same person."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.functions.text import normalize_nfc, trim_whitespace
from viewmart.operators.graph import connected_components
from viewmart.operators.skew import lookup_join, get_shuffle_partitions
from viewmart.sources.scratch import materialize

_MATCH_COLUMNS = ("age", "country", "name")
_BLOCKING_KEY_COLUMNS = ("high", "low")


def duplicate_accounts(dim_user: DataFrame) -> DataFrame:
    """Return each account in a duplicate group of two or more, with the group's lowest user_id and its size.

    Accounts match if they have the same age and country and their names are within edit distance 1, after
    trimming, lowercasing and NFC normalization. Empty names never match. Groups are connected components of matches.
    """
    country, name = (
        normalize_nfc(f"lower({trim_whitespace(column)})")
        for column in ("country", "user_name")
    )
    accounts = materialize(
        dim_user.select(
            "user_id", "age", *named_columns(country=country, name=name)
        ).filter("name != ''")
    )
    identities = materialize(
        accounts.groupBy(*_MATCH_COLUMNS).agg(
            *named_columns(id="min(user_id)", accounts="count(*)")
        )
    )
    components = connected_components(
        identities.select("id"),
        _build_one_edit_edges(_filter_by_shared_name_half(identities)),
    )
    identities = materialize(
        identities.join(components.selectExpr("id", "component AS group_id"), "id")
    )
    groups = (
        identities.groupBy("group_id")
        .agg(*named_columns(group_size="sum(accounts)"))
        .filter("group_size > 1")
    )
    duplicates = materialize(
        lookup_join(identities, groups, "group_id", spread_by="id")
    )
    return lookup_join(
        accounts, duplicates, _MATCH_COLUMNS, spread_by="user_id"
    ).select("user_id", "group_id", "group_size")


def _filter_by_shared_name_half(identities: DataFrame) -> DataFrame:
    """Prune most candidates cheaply: names one edit apart must share the first or last half of the shorter name."""
    half_length = "CAST(shorter div 2 AS INT)"
    half_hashes = ", ".join(
        f"xxhash64(age, country, shorter, '{side}', {side}(name, {half_length}))"
        for side in ("left", "right")
    )
    with_lengths = identities.selectExpr(
        "*", "explode(array(length(name), length(name) - 1)) AS shorter"
    )
    by_half = with_lengths.selectExpr(
        "id", f"explode(array({half_hashes})) AS half"
    ).groupBy("half")
    unique_halves = by_half.agg(
        *named_columns(id="min(id)", holders="count(*)")
    ).filter("holders = 1")
    return identities.join(
        unique_halves.groupBy("id").count().filter("count = 4"), "id", "left_anti"
    )


def _build_one_edit_edges(identities: DataFrame) -> DataFrame:
    """Build edges that connect exactly the names that are one edit apart, without enumerating all pairs.

    All names that share a key from ``_build_blocking_keys`` match, so each links only to the lowest id in its block.
    """
    blocking_keys = materialize(_build_blocking_keys(identities))
    representatives = (
        blocking_keys.groupBy(*_BLOCKING_KEY_COLUMNS)
        .agg(*named_columns(dst="min(id)", names="count(*)"))
        .filter("names > 1")
    )
    edges = lookup_join(
        blocking_keys,
        materialize(representatives),
        _BLOCKING_KEY_COLUMNS,
        spread_by="id",
    )
    return edges.selectExpr("id AS src", "dst").distinct()


def _build_blocking_keys(identities: DataFrame) -> DataFrame:
    """Return a 128-bit hash for every split of a name into a prefix, a gap of zero or one characters, and a suffix.

    The key is the XOR of per-character hashes, with positions counted from the start in the prefix and from the end
    in the suffix. Moving the gap changes one character hash, so the cost is linear in the name's length.
    """
    # Prepend a space so that the gap before the first character also has a preceding position.
    padded = identities.select(
        "id",
        *named_columns(
            peers="sha2(concat(age, ':', country), 256)", padded="concat(' ', name)"
        ),
    )
    names = padded.selectExpr("*", "length(padded) AS size").repartition(
        get_shuffle_partitions(identities), "id"
    )
    chars = names.selectExpr(
        "id", "peers", "size", "posexplode(split(padded, '')) AS (place, letter)"
    )
    insertion_keys, substitution_keys = {}, []
    for key_col in _BLOCKING_KEY_COLUMNS:
        prefix_hash, suffix_hash = (
            f"xxhash64('{key_col}', peers, {position}, letter)"
            for position in ("place", "place - size")
        )
        running_xor = f"bit_xor({prefix_hash} ^ {suffix_hash}) OVER (PARTITION BY id ORDER BY place)"
        insertion_keys[key_col] = (
            f"bit_xor({suffix_hash}) OVER (PARTITION BY id) ^ {running_xor}"
        )
        substitution_keys.append(f"{key_col} ^ {prefix_hash}")
    stack_expr = f"stack(2, {', '.join([*insertion_keys, *substitution_keys])}) AS ({', '.join(_BLOCKING_KEY_COLUMNS)})"
    return chars.select("*", *named_columns(**insertion_keys)).selectExpr(
        "id", stack_expr
    )
