"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def xxhash64(*values: str | bytes | int | None) -> int:
    """Replicate Spark's xxhash64: each hash seeds the next, nulls are skipped and integers are hashed as bigint."""
    hash_value = 42
    for value in values:
        if isinstance(value, int):
            hash_value = xxhash.xxh64_intdigest(np.int64(value).tobytes(), hash_value)
        elif value is not None:
            hash_value = xxhash.xxh64_intdigest(
                value.encode() if isinstance(value, str) else value, hash_value
            )
    return hash_value - (hash_value >> 63 << 64)


def compute_sketch(text: str | None) -> list[int]:
    words = split_words((text or "").lower())
    hashes = {
        xxhash64(*words[start : start + 5]) % 2**64 // 2
        for start in range(max(len(words) - 4, 1))
    }
    return (
        (sorted(h for h in hashes if h < 2**60) or [~(xxhash64(*words) % 2**64 // 2)])
        if words
        else []
    )


def fingerprint(text: str | None) -> str:
    return "".join(f"{h % 2**64:016X}" for h in compute_sketch(text))


def containment(text: str | None, reference: str | None) -> float:
    hashes = set(compute_sketch(text))
    reference_hashes = set(compute_sketch(reference))
    return (
        len(hashes & reference_hashes) / len(hashes)
        if hashes
        else float(not reference_hashes)
    )


def find_periodic_runs(
    words: Sequence, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run by comparing the sequence with itself at every lag."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.r_[
            -1,
            np.flatnonzero(word_ids[period:] != word_ids[:-period]),
            len(words) - period,
        ]
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(breaks[i]) + 1, int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def run_summary(words: list[str]) -> tuple:
    runs = find_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    runs_digest = sha256(
        "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return len(runs), *top_run_stats, runs_digest, sha256(collapsed(words, runs))


def hard_negatives(rows: list[tuple], is_anchor: Callable[[int], bool]) -> list[tuple]:
    """Mine hard negatives by scoring each anchor against every (id, vector, label) row. Vector lengths must match."""
    valid_rows = {
        vec_id: ([math.floor(256 * value) for value in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    triplets = []
    for anchor in filter(is_anchor, valid_rows):
        anchor_vector, anchor_label = valid_rows[anchor]
        scores = {
            vec_id: math.sumprod(anchor_vector, vector)
            for vec_id, (vector, _) in valid_rows.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        negatives = [
            vec_id for vec_id in ranked if valid_rows[vec_id][1] != anchor_label
        ]
        for positive in [
            vec_id for vec_id in ranked if valid_rows[vec_id][1] == anchor_label
        ][:5]:
            pos_score = scores[positive]
            in_window = [
                vec_id
                for vec_id in negatives
                if 50 * pos_score <= 100 * scores[vec_id] <= 95 * pos_score
            ][:3]
            triplets += [
                (anchor, positive, rank, vec_id, pos_score, scores[vec_id])
                for rank, vec_id in enumerate(in_window, 1)
            ]
    return triplets
