"""All pairs of rows on a grid of cells.

The rows are dealt to a few shares, and a cell is a pair of shares. A row goes
to every cell of its share, so the number of its copies follows from the number
of cells and not from the size of the table. One task works on each cell: it
holds one share and streams the other past it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASKS_PER_CORE = 3


def wanted_cells(spark: SparkSession) -> int:
    """So many cells keep all cores busy although some end early."""
    return TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def share_of(key: str, shares: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(shares)).cast("int")


def in_cells(rows: DataFrame, cells: int) -> DataFrame:
    """Rows in the partition that ``_cell`` names, those to hold (``_side`` 0) first."""
    return rows.repartitionById(cells, F.col("_cell")).sortWithinPartitions("_side")


def hits(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the few true entries of a large matrix; ``nonzero``
    takes many times longer on two dimensions than on one."""
    return np.divmod(np.flatnonzero(found), found.shape[1])
