"""Keys, ids and repeatable randomness as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2 ** 53)


def seeded_hash(seed: int, purpose: str, *cols) -> Column:
    """A 64-bit hash of ``(seed, purpose, cols...)``.

    It depends only on the values, never on partitioning or row order, so a
    draw made from it replays exactly after a task is retried.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform(seed: int, purpose: str, *cols) -> Column:
    """A repeatable uniform draw in [0, 1) from the top 53 bits of the hash."""
    return F.shiftrightunsigned(seeded_hash(seed, purpose, *cols), 11).cast("double") / F.lit(TWO_POW_53)


def slash_path(col: str | Column) -> Column:
    """Backslashes as forward slashes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "\\", "/")


def first_digits_id(col: str | Column) -> Column:
    """The first maximal run of ASCII digits read as a base-10 bigint.

    Null when the text has no digit or the run does not fit a signed 64-bit
    integer, so a path such as ``sketch_abc.png`` gets no ID instead of
    failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"([0-9]+)", 1)
    return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))


def strip_scheme(col: str | Column, scheme: str = "file:") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.startswith(scheme), F.substring(c, len(scheme) + 1, 1 << 30)).otherwise(c)


def path_keys(col: str | Column) -> dict[str, Column]:
    """Every path-derived join key of a store path.

    ``p`` is the path with ``/`` separators and no ``file:`` prefix.
    ``rel`` drops the first three segments (the empty root, the mount and the
    collection folder), ``last_two`` keeps the last two, ``base`` the file
    name and ``ext`` the upper-case extension (null without a dot).
    ``class_folder`` is the segment after ``train``, null outside it.
    """
    p = strip_scheme(slash_path(col))
    segs = F.split(p, "/", -1)
    n = F.size(segs)
    train_pos = F.array_position(segs, "train")
    base = F.element_at(segs, -1)
    dot = F.length(base) - F.locate(".", F.reverse(base)) + 1
    ext = F.when(F.locate(".", base) > 0, F.upper(F.substring(base, dot + 1, 1 << 30)))
    return {
        "p": p,
        "class_folder": F.when(
            (train_pos > 0) & (train_pos < n),
            F.element_at(segs, (train_pos + 1).cast("int"))),
        "rel": F.array_join(F.slice(segs, 4, 1 << 30), "/"),
        "last_two": F.array_join(F.slice(segs, F.greatest(n - 1, F.lit(1)).cast("int"), 2), "/"),
        "base": base,
        "ext": ext,
    }
