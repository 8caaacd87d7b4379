"""Temperature-based data mixing: compute per-source token quotas, then sample and order documents for training.

A source's weight is its share of the tokens raised to an exponent, then normalised. Exponent 1 keeps the
natural proportions and 0 gives uniform weights. Each source fills its quota of the token budget by iterating over
its document blocks, reshuffled every epoch, until the quota is reached.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame

from viewmart.functions.expressions import array_literal, literal, named_columns
from viewmart.llm.corpus import pack_into_struct, split_words
from viewmart.operators.ordering import running_totals
from viewmart.operators.skew import HotKeys, lookup_join
from viewmart.sources.scratch import materialize, materialize_with_metrics

_BISECTION_PASSES = 4
_BISECTIONS_PER_PASS = 6
_ROUNDING_TOLERANCE = 1e-12
# Null-safe join key: unique per source and never null, so a null source joins like any other.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


@dataclass(frozen=True)
class MixRecipe:
    """Targets and limits for a data mix.

    The token budget is ``budget_tokens`` if set, else ``budget_share`` times the corpus size. Weights are flattened
    until their entropy is ``target_entropy`` times that of uniform weights, or until a source would exceed
    ``max_epochs`` epochs. ``tokens`` is a SQL expression for a document's token count, defaulting to its word count.
    """

    target_entropy: float = 0.97
    max_epochs: float = 4.0
    budget_share: float = 1.5
    budget_tokens: int | None = None
    block_documents: int = 64
    tokens: str = f"size({split_words('text')})"
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.target_entropy <= 1
            or min(self.max_epochs, self.budget_share, self.block_documents) <= 0
        ):
            raise ValueError(
                "the target entropy must lie in [0, 1], and epochs, budget and blocks must be positive"
            )


def mix_sources(documents: DataFrame, recipe: MixRecipe = MixRecipe()) -> DataFrame:
    """Return each document row once per time it is sampled, with ``epoch`` and ``position`` from ``mixing_schedule``.

    Existing columns with those two names are replaced.
    """
    schedule = mixing_schedule(documents, recipe).selectExpr(
        "struct(doc_id, source) AS unit", "epoch", "position"
    )
    rows = pack_into_struct(
        documents.drop("epoch", "position"), unit="struct(doc_id, source)"
    )
    hot_keys = HotKeys.find(rows, ["unit"])
    samples = hot_keys.replicate(materialize(schedule)).hint("shuffle_hash")
    return (
        hot_keys.spread(rows, "spark_partition_id()")
        .join(samples, hot_keys.shuffle_keys)
        .select("row.*", "epoch", "position")
    )


def mixing_schedule(documents: DataFrame, recipe: MixRecipe = MixRecipe()) -> DataFrame:
    """Return one row per document sample: doc_id, source, n_tokens, epoch (0-based), position, weight and exponent.

    ``position`` ranges from 0 to 1 within each source, so sorting by it interleaves the sources at the target
    weights throughout the stream. Each source meets its quota to within half a document.

    Null is treated as a separate source. Documents without tokens are dropped, so input with no tokens gives no rows.
    Rows with the same doc_id and source, including nulls, are sampled together as one document. Other columns are
    ignored. Raises ValueError if the budget exceeds ``max_epochs`` times the corpus size.
    """
    token_counts = documents.selectExpr(
        "doc_id", "source", f"{recipe.tokens} AS n_tokens"
    )
    docs = (
        token_counts.groupBy("doc_id", "source")
        .agg(*named_columns(n_tokens="sum(n_tokens)"))
        .filter("n_tokens > 0")
    )
    docs = materialize(docs.selectExpr("*", f"{_SOURCE_KEY} AS source_key"))
    quotas = _compute_source_quotas(docs, recipe)

    doc_blocks = lookup_join(docs, quotas, "source_key", spread_by="doc_id")
    doc_blocks = doc_blocks.selectExpr(
        "*", f"pmod(xxhash64({recipe.seed}L, doc_id), blocks) AS block"
    )
    block_window = f"PARTITION BY source_key, block, epoch ORDER BY xxhash64({recipe.seed}L, epoch, doc_id), doc_id"
    midpoint = f"block_start + sum(n_tokens) OVER ({block_window}) - n_tokens / 2"
    samples = doc_blocks.join(
        _schedule_blocks(doc_blocks, recipe.seed), ["source_key", "block"]
    )
    samples = samples.selectExpr("*", f"({midpoint}) / quota AS position").filter(
        "position < 1"
    )
    return samples.select(
        "doc_id", "source", "n_tokens", "epoch", "position", "weight", "exponent"
    )


def _compute_source_quotas(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return the weight, token ``quota``, block count and epoch count of each source with a positive quota."""
    sizes = docs.groupBy("source_key").agg(
        *named_columns(tokens="sum(n_tokens)", documents="count(*)")
    )
    sizes, metrics = materialize_with_metrics(sizes, tokens="coalesce(sum(tokens), 0)")
    budget = (
        recipe.budget_share * metrics["tokens"]
        if recipe.budget_tokens is None
        else recipe.budget_tokens
    )
    if metrics["tokens"] and budget > recipe.max_epochs * metrics["tokens"]:
        raise ValueError(
            f"{metrics['tokens']} tokens cannot fill a budget of {budget} in {recipe.max_epochs} epochs"
        )
    exponent, total_weight = (
        _bisect_exponent(sizes, budget, recipe) if metrics["tokens"] else (1.0, 1.0)
    )
    weight = f"pow(tokens, {literal(exponent)}) / {literal(total_weight)}"
    max_epochs = float(min(recipe.max_epochs, budget))
    quota_columns = named_columns(
        exponent=literal(exponent),
        weight=weight,
        quota=f"floor(least({weight} * {literal(budget)} + 0.5D, {literal(max_epochs)} * tokens))",
        blocks=f"ceil(documents / {recipe.block_documents})",
        epochs="CAST(ceil(quota / tokens) AS INT)",
    )
    return materialize(sizes.select("source_key", *quota_columns).filter("quota > 0"))


def _bisect_exponent(
    sizes: DataFrame, budget: float, recipe: MixRecipe
) -> tuple[float, float]:
    """Return the smallest exponent within the recipe's entropy and epoch limits, and its normalising constant.

    Entropy and repetition both decrease as the exponent increases. There may be too many sources to collect to the
    driver, so each pass evaluates every midpoint that the next few bisection steps could need.
    """
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    aggregates = named_columns(
        mass="sum(pow(tokens, exponent))",
        log_mass="sum(pow(tokens, exponent) * ln(tokens))",
        smallest="min(tokens)",
        sources="count(*)",
    )

    def is_feasible(candidate) -> bool:
        entropy = (
            math.log(candidate.mass)
            - candidate.exponent * candidate.log_mass / candidate.mass
        )
        epochs = (
            budget * candidate.smallest ** (candidate.exponent - 1) / candidate.mass
        )
        target = recipe.target_entropy * math.log(candidate.sources)
        return entropy <= target + _ROUNDING_TOLERANCE and epochs <= recipe.max_epochs

    for _ in range(_BISECTION_PASSES):
        midpoints = array_literal(
            low + (high - low) * step / steps for step in range(steps + 1)
        )
        by_exponent = sizes.selectExpr(
            "tokens", f"explode({midpoints}) AS exponent"
        ).groupBy("exponent")
        candidates = sorted(by_exponent.agg(*aggregates).collect())
        first = bisect_left(candidates, True, hi=steps, key=is_feasible)
        if first == 0 or not is_feasible(candidates[first]):
            break
        low, high = candidates[first - 1].exponent, candidates[first].exponent
    return candidates[first].exponent, candidates[first].mass


def _schedule_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) that starts within its source's quota. Large sources are summed across many tasks."""
    blocks = doc_blocks.groupBy("source_key", "block", "epochs", "quota").agg(
        *named_columns(tokens="sum(n_tokens)")
    )
    block_epochs = blocks.selectExpr("*", "explode(sequence(0, epochs - 1)) AS epoch")
    block_epochs = block_epochs.selectExpr(
        "*", f"xxhash64({seed}L, source_key, epoch, block) AS turn"
    )
    totals = running_totals(
        block_epochs,
        ["epoch", "turn", "block"],
        {"block_end": "tokens"},
        within=["source_key"],
    )
    scheduled = totals.selectExpr("*", "block_end - tokens AS block_start").filter(
        "block_start < quota"
    )
    return scheduled.select("source_key", "block", "epoch", "block_start")
