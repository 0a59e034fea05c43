"""Reproducible random draws keyed by row content, as Arrow-batched pandas UDFs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


@pandas_udf(DoubleType())
def beta_draw(key: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    """One Beta(a, b) draw per row from a generator seeded by the row's 64-bit key,
    so the same key always gives the same draw on any executor."""
    out = np.empty(len(key))
    for i, (k, x, y) in enumerate(zip(key.to_numpy(), a.to_numpy(), b.to_numpy())):
        rng = np.random.default_rng(int(k) & ((1 << 63) - 1))
        out[i] = rng.beta(float(x), float(y))
    return pd.Series(out)
