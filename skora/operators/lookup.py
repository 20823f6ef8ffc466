"""Look-up joins that hold up when one key covers a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = 16


def spread_lookup(rows: DataFrame, table: DataFrame, on: list[str], spread_by: list[str], how: str = "inner",
                  copies: int = COPIES) -> DataFrame:
    """Join ``rows`` with the small side ``table`` on the columns ``on``.

    The rows of each key are spread over ``copies`` tasks by a hash of
    ``spread_by``, which should differ between rows of one key, and each task
    gets its own copy of the key's table rows. The outcome is that of a plain
    join; ``how`` may be inner, left, left_semi or left_anti. A null key matches
    nothing.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(copies)).cast("int"))
    table = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return salted.join(table, [*on, "_salt"], how).drop("_salt")
