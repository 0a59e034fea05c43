"""User-defined functions where no built-in expression fits: vectorised
(Arrow batch) scalar and aggregate functions registered for SQL and the
DataFrame API, one-to-many row functions, and per-partition batch maps.

Built-in expressions stay the first choice: they run inside whole-stage
code generation, while these cross into Python once per Arrow batch.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, udtf


def _typed(fn: Callable, arity: int, returns):
    """A wrapper of ``fn`` whose signature says: ``arity`` Series in, ``returns`` out."""

    def wrapper(*cols):
        return fn(*cols)

    params = [inspect.Parameter(f"c{i}", inspect.Parameter.POSITIONAL_OR_KEYWORD, annotation=pd.Series)
              for i in range(arity)]
    wrapper.__signature__ = inspect.Signature(params, return_annotation=returns)
    wrapper.__annotations__ = {**{p.name: pd.Series for p in params}, "return": returns}
    wrapper.__name__ = getattr(fn, "__name__", "udf")
    return wrapper


def register_scalar(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type,
                    arity: int = 1):
    """Register ``fn`` (``arity`` Series in, one Series out) as a vectorised SQL
    function and return it for DataFrame use."""
    udf = pandas_udf(_typed(fn, arity, pd.Series), return_type)
    spark.udf.register(name, udf)
    return udf


def register_aggregate(spark: SparkSession, name: str, fn: Callable[..., float], return_type,
                       arity: int = 1):
    """Register ``fn`` (``arity`` Series in, one scalar out) as a grouped
    aggregate usable in SQL and ``agg``.  It sees each group whole (no partial
    merge), so prefer an expression for large groups."""
    udf = pandas_udf(_typed(fn, arity, float), return_type)
    spark.udf.register(name, udf)
    return udf


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """One input row to zero or more output rows, on Arrow batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema) -> DataFrame:
    """A function over the whole stream of Arrow batches of each partition."""
    return df.mapInPandas(fn, schema)


def table_function(cls, return_type: str):
    """Turn a class with ``eval(self, *args)`` yielding tuples into a Python
    table function, usable with ``spark.udtf.register`` and lateral joins."""
    return udtf(cls, returnType=return_type)
