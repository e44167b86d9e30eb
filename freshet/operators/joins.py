"""Joins whose two sides share column names beyond the keys.

Feature sources are often built independently and reuse names (``value``, ``n_stations``,
``distance_km``).  ``join_with_affixes`` joins them on key columns and renames every
colliding non-key column with a suffix or prefix per side -- or keeps only one side's copy
-- so the result has unique, predictable names.  It is a plain ``DataFrame.join`` plus one
``select``: Catalyst still prunes, pushes filters and chooses the physical join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SUFFIXES = ("_l", "_r")


def common_columns(left: DataFrame, right: DataFrame, exclude=()) -> list[str]:
    """Columns present in both frames, in the left frame's order, minus ``exclude``."""
    rset = set(right.columns)
    return [c for c in left.columns if c in rset and c not in set(exclude)]


def suffix_common_columns(left: DataFrame, right: DataFrame, suffixes=("_x", "_y"),
                          common_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rename columns of both frames with a per-side suffix: the shared ones only, or all
    of them when ``common_only`` is false."""
    lcols = common_columns(left, right) if common_only else list(left.columns)
    rcols = common_columns(left, right) if common_only else list(right.columns)
    return (left.withColumnsRenamed({c: c + suffixes[0] for c in lcols}),
            right.withColumnsRenamed({c: c + suffixes[1] for c in rcols}))


def join_with_affixes(left: DataFrame, right: DataFrame, on, how: str = "inner",
                      suffixes: tuple[str, str] | None = None,
                      prefixes: tuple[str, str] | None = None,
                      keep: str | None = None) -> DataFrame:
    """Join on the key column(s) ``on`` (kept once, as in a USING join).

    Non-key columns present on both sides become ``<col><suffix>`` (or ``<prefix><col>``)
    per side, the left copy first; ``keep="left"`` or ``"right"`` keeps that side's copy
    under the plain name instead.  Output order: keys, the left-only columns, the
    right-only columns, then the colliding pairs in the left frame's order.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if suffixes and prefixes:
        raise ValueError("give suffixes or prefixes, not both")
    if keep not in (None, "left", "right"):
        raise ValueError("keep must be None, 'left' or 'right'")
    shared = common_columns(left, right, exclude=keys)
    joined = left.alias("_l").join(right.alias("_r"), keys, how)
    out = [F.col(k) for k in keys]
    out += [F.col(f"_l.`{c}`") for c in left.columns if c not in keys and c not in shared]
    out += [F.col(f"_r.`{c}`") for c in right.columns if c not in keys and c not in shared]
    if keep:
        side = "_l" if keep == "left" else "_r"
        out += [F.col(f"{side}.`{c}`").alias(c) for c in shared]
    else:
        affix = prefixes or suffixes or DEFAULT_SUFFIXES
        name = (lambda c, a: f"{a}{c}") if prefixes else (lambda c, a: f"{c}{a}")
        for c in shared:
            out += [F.col(f"_l.`{c}`").alias(name(c, affix[0])),
                    F.col(f"_r.`{c}`").alias(name(c, affix[1]))]
    return joined.select(*out)
