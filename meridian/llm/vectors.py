"""What the jobs on embedding tables share: usable vectors, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(values: Column, limit: float = float("inf")) -> Column:
    """Whether an array of doubles has entries, and all of them are numbers smaller in size than ``limit``."""
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(good & (F.size(values) > 0), F.lit(False))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row for each list; all lists have the same length."""
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
