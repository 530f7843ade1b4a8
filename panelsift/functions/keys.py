"""Primer keys, packed primer names and repeatable hashes.

A *slot* is ``(panel_id, target, direction)`` and a *primer* is a slot plus
``pair_rank`` (0 is best).  Directions are ``LEFT`` or ``RIGHT`` and order
alphabetically, so plain string comparison puts LEFT first.  Edge tables name
their two ends with the suffixes ``_a`` and ``_b``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = ["target", "direction", "pair_rank"]
SLOT = ["panel_id", "target", "direction"]
PRIMER = ["panel_id", "target", "direction", "pair_rank"]
END_A = ["target_a", "direction_a", "pair_rank_a"]
END_B = ["target_b", "direction_b", "pair_rank_b"]
EDGE = ["panel_id", *END_A, *END_B]
DIRECTIONS = ("LEFT", "RIGHT")


def norm_direction(col: Column | str) -> Column:
    """Direction with case and surrounding white space removed."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def is_direction(col: Column) -> Column:
    """True for LEFT or RIGHT, false otherwise (never null)."""
    return F.coalesce(col.isin(*DIRECTIONS), F.lit(False))


def primer_name(target: Column | str, direction: Column | str, rank: Column | str) -> Column:
    """Packed name ``target|DIRECTION|rank`` as used by energy reports."""
    return F.concat_ws("|", F.col(target) if isinstance(target, str) else target,
                       F.col(direction) if isinstance(direction, str) else direction,
                       F.col(rank) if isinstance(rank, str) else rank)


def end_name(suffix: str) -> Column:
    """Packed name of edge end ``a`` or ``b``."""
    return primer_name(f"target_{suffix}", f"direction_{suffix}", f"pair_rank_{suffix}")


def split_name(name: Column) -> Column:
    """The fields of a packed name: the trimmed name split on ``|``."""
    return F.split(F.trim(name), r"\|")


def parse_name_parts(parts: Column) -> Column:
    """Parse the fields of a packed name into ``struct(ok, target, direction, pair_rank)``.

    A name is valid when it has exactly three fields: a target and a rank
    written as non-negative decimal integers, and a middle field that, trimmed
    and upper-cased, is LEFT or RIGHT.  ``ok`` is never null; the other fields
    are only meaningful when ``ok`` is true.  Nothing raises, so bad rows can be
    quarantined.
    """
    raw_target = F.get(parts, 0)
    raw_rank = F.get(parts, 2)
    direction = norm_direction(F.get(parts, 1))
    ok = F.coalesce(
        (F.size(parts) == 3)
        & raw_target.rlike("^[0-9]+$")
        & raw_rank.rlike("^[0-9]+$")
        & direction.isin(*DIRECTIONS)
        & raw_target.try_cast("int").isNotNull()
        & raw_rank.try_cast("int").isNotNull(),
        F.lit(False),
    )
    return F.struct(
        ok.alias("ok"),
        raw_target.try_cast("int").alias("target"),
        direction.alias("direction"),
        raw_rank.try_cast("int").alias("pair_rank"),
    )


def parse_primer_name(name: Column) -> Column:
    """Parse a packed name ``target|DIRECTION|rank``; see ``parse_name_parts``."""
    return parse_name_parts(split_name(name))


def hash32(*parts: Column | str) -> Column:
    """First 32 bits of the MD5 of the ``|``-joined parts, as a non-negative BIGINT.

    This hash drives every random choice, so results repeat for a seed and do
    not depend on partitioning or row order.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws("|", *cols)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def key_struct(suffix: str | None = None) -> Column:
    """Struct of a primer key, ordered as target, direction (LEFT first), rank."""
    if suffix is None:
        return F.struct(*[F.col(c) for c in KEY])
    return F.struct(*[F.col(f"{c}_{suffix}").alias(c) for c in KEY])


def orient_pair(df, a: str = "a", b: str = "b"):
    """Rename ends so that end A is the smaller primer of each unordered pair.

    The ordered pair is built once inside a generator, so later filters and
    joins on the end columns do not repeat the comparison per predicate.
    """
    ka = key_struct(a)
    kb = key_struct(b)
    ends = {f"{c}_{s}" for c in KEY for s in (a, b)}
    others = [c for c in df.columns if c not in ends]
    ordered = df.select(
        *others, F.inline(F.array(F.struct(F.least(ka, kb).alias("_lo"), F.greatest(ka, kb).alias("_hi"))))
    )
    return ordered.select(
        *others, *[F.col(f"_lo.{c}").alias(f"{c}_a") for c in KEY], *[F.col(f"_hi.{c}").alias(f"{c}_b") for c in KEY]
    )


def swap_ends(df):
    """The same edges with end A and end B exchanged."""
    mapping = {}
    for c in KEY:
        mapping[f"{c}_a"] = F.col(f"{c}_b")
        mapping[f"{c}_b"] = F.col(f"{c}_a")
    return df.select(*[mapping[c].alias(c) if c in mapping else F.col(c) for c in df.columns])


def pack_primer(suffix: str = "") -> Column:
    """A primer's key as one BIGINT: target, then a bit for RIGHT, then 31 bits of rank."""
    target, right, rank = F.col(f"target{suffix}"), F.col(f"direction{suffix}") == "RIGHT", F.col(f"pair_rank{suffix}")
    return F.shiftleft(target.cast("long"), 32) + F.shiftleft(right.cast("long"), 31) + rank


def unpack_primer(packed: str, prefix: str = "", suffix: str = "") -> list[Column]:
    """The key columns ``target, direction, pair_rank`` of a packed primer."""
    key = F.col(packed)
    return [
        F.shiftright(key, 32).cast("int").alias(f"{prefix}target{suffix}"),
        F.when(F.getbit(key, F.lit(31)) == 1, "RIGHT").otherwise("LEFT").alias(f"{prefix}direction{suffix}"),
        key.bitwiseAND(F.lit((1 << 31) - 1)).cast("int").alias(f"{prefix}pair_rank{suffix}"),
    ]


def ends_as_primers(df, suffix: str):
    """Project one end of an edge table to plain primer key columns."""
    return df.select("panel_id", *[F.col(f"{c}_{suffix}").alias(c) for c in KEY])
