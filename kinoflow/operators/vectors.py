"""Vector columns and distributed matrices.

Vectors are ``array<float|double>`` columns; ``pyspark.ml`` vectors appear
only where an ML stage or ``Summarizer`` needs them.  Matrices are long
coordinate tables ``(i, j, v)``.

Nearest-neighbour search by cosine is exact and blocked: ids are hashed into
``B`` blocks of about ``block_size`` vectors, every (left block, right block)
pair meets in one task (a co-grouped Arrow batch), NumPy computes the block's
dense product, and only each left row's k best neighbours inside that block
pair leave the task.  A final window keeps the k best over all right blocks.
Work is quadratic in the number of vectors (as exact search must be), but it
is spread over ``B^2`` tasks and no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinoflow.operators.topk import top_k_per_group


# ---------------------------------------------------------------- column helpers


def widen(df: DataFrame, col: str, n: int, prefix: str = "e", keep=()) -> DataFrame:
    """The first ``n`` elements of an array column as columns ``prefix0..``;
    null where the array is shorter."""
    return df.select(*keep, *[F.get(F.col(col), i).alias(f"{prefix}{i}") for i in range(n)])


def attach_vectors(df: DataFrame, vectors: DataFrame, key: str, col: str, dim: int) -> DataFrame:
    """Left-join a vector per key; keys without one get ``dim`` zeros and
    ``has_vector`` false.  The zero vector keeps the element type of ``col``."""
    elem = vectors.schema[col].dataType.elementType
    zeros = F.array_repeat(F.lit(0.0).cast(elem), dim)
    joined = df.join(vectors.withColumn("_has", F.lit(True)), key, "left")
    return joined.withColumn("has_vector", F.coalesce(F.col("_has"), F.lit(False))).withColumn(
        col, F.coalesce(F.col(col), zeros)).drop("_has")


def blend(a: float, x: str, b: float, y: str):
    """Element-wise ``a*x + b*y`` of two equally long array columns; a null one counts as zeros."""
    zeros = lambda c, other: F.coalesce(F.col(c), F.transform(F.col(other), lambda v: v * 0))
    return F.zip_with(zeros(x, y), zeros(y, x), lambda u, v: F.lit(a) * u + F.lit(b) * v)


def mean_vectors(df: DataFrame, key: str, col: str, out: str = "vector",
                 count_col: str = "n") -> DataFrame:
    """Element-wise mean of the vectors of each key (as doubles) and how many
    were averaged.  ``Summarizer`` is a JVM aggregate with a map-side partial
    step, so a key with many rows is pre-aggregated before the shuffle."""
    vec = df.select(key, array_to_vector(F.col(col)).alias("_v"))
    agg = vec.groupBy(key).agg(Summarizer.mean(F.col("_v")).alias("_m"),
                               F.count(F.lit(1)).alias(count_col))
    return agg.select(key, F.col(count_col).cast("int"), vector_to_array("_m").alias(out))


# ---------------------------------------------------------------- coordinate matrices


def to_coordinates(df: DataFrame, row_id: str, col: str) -> DataFrame:
    """Dense rows -> coordinate entries ``(i = row id, j = position, v)``."""
    return df.select(F.col(row_id).alias("i"), F.posexplode(col).alias("j", "v")).select(
        "i", F.col("j").cast("int"), F.col("v").cast("double"))


def transpose(m: DataFrame) -> DataFrame:
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """``a * b`` of coordinate matrices: join on the inner index, sum products
    per output cell (partial sums are combined before the shuffle)."""
    left = a.select(F.col("i"), F.col("j").alias("_k"), F.col("v").alias("_a"))
    right = b.select(F.col("i").alias("_k"), F.col("j"), F.col("v").alias("_b"))
    return (left.join(right, "_k").groupBy("i", "j")
            .agg(F.sum(F.col("_a") * F.col("_b")).alias("v")))


# ---------------------------------------------------------------- exact cosine search


def _normalised(mat: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
    safe = np.where(norms > 0, norms, 1.0)
    out = mat / safe[:, None]
    out[norms == 0] = 0.0
    return out


def _block_matrix(pdf: pd.DataFrame, id_col: str, vec_col: str):
    if len(pdf) == 0 or id_col not in pdf.columns:
        return np.array([], dtype=object), np.zeros((0, 0))
    pdf = pdf.sort_values(id_col, kind="stable")
    ids = pdf[id_col].to_numpy()
    mat = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf[vec_col]])
    return ids, mat


def _empty(types: dict) -> pd.DataFrame:
    def dtype(t):
        if isinstance(t, T.StringType):
            return object
        return "int64" if isinstance(t, (T.LongType, T.IntegerType)) else "float64"

    return pd.DataFrame({c: pd.Series([], dtype=dtype(t)) for c, t in types.items()})


def _cosines(lmat: np.ndarray, rmat: np.ndarray) -> np.ndarray:
    sims = _normalised(lmat) @ _normalised(rmat).T
    return np.clip(sims, -1.0, 1.0)


def _block_pairs(df: DataFrame, id_col: str, vec_col: str, block_size: int,
                 upper_only: bool):
    n = df.count()
    blocks = max(1, math.ceil(n / block_size))
    base = df.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"),
                     F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int").alias("_own"))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = base.select("_id", "_vec", F.col("_own").alias("_lb"), others.alias("_rb"))
    # the right side gets its own column names: when both sides of a co-group
    # share attribute ids, the optimizer may prune the right side's inputs
    right = base.select(F.col("_id").alias("_rid"), F.col("_vec").alias("_rvec"),
                        F.col("_own").alias("_rb"), others.alias("_lb"))
    if upper_only:
        left = left.filter(F.col("_lb") <= F.col("_rb"))
        right = right.filter(F.col("_lb") <= F.col("_rb"))
    return left.groupBy("_lb", "_rb").cogroup(right.groupBy("_lb", "_rb"))


def cosine_top_k(df: DataFrame, id_col: str, vec_col: str, k: int,
                 out_cols=("vid", "neighbour", "sim", "rank"),
                 block_size: int = 2048) -> DataFrame:
    """For every id, its ``k`` other ids with the greatest cosine, ties to the
    smaller id; cosine with a zero vector is 0; values clamped to [-1, 1]."""
    id_type = df.schema[id_col].dataType
    schema = T.StructType([T.StructField("_id", id_type), T.StructField("_nb", id_type),
                           T.StructField("_sim", T.DoubleType())])

    def best_in_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        lids, lmat = _block_matrix(left, "_id", "_vec")
        rids, rmat = _block_matrix(right, "_rid", "_rvec")
        if len(lids) == 0 or len(rids) == 0:
            return _empty({"_id": id_type, "_nb": id_type, "_sim": T.DoubleType()})
        sims = _cosines(lmat, rmat)
        places = defaultdict(list)
        for place, name in enumerate(rids):
            places[name].append(place)
        for row, name in enumerate(lids):
            if name in places:
                sims[row, places[name]] = -np.inf
        sims[~np.isfinite(sims)] = -np.inf
        # all that reach the k-th best of their row, then sorted: right ids ascend, so ties go to the smaller one
        least = np.partition(sims, -min(k, len(rids)), axis=1)[:, -min(k, len(rids))]
        rows, columns = np.nonzero((sims >= least[:, None]) & (sims > -np.inf))
        found = sims[rows, columns]
        order = np.lexsort((columns, -found, rows))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        return pd.DataFrame({"_id": lids[rows[order]], "_nb": rids[columns[order]], "_sim": found[order]})

    grouped = _block_pairs(df, id_col, vec_col, block_size, upper_only=False)
    cand = grouped.applyInPandas(best_in_block, schema)
    a, b, s, r = out_cols
    top = top_k_per_group(cand, ["_id"], [F.col("_sim").desc(), F.col("_nb")], k, rank_col=r)
    return top.select(F.col("_id").alias(a), F.col("_nb").alias(b), F.col("_sim").alias(s), r)


# Orders below every cosine.
SEEN = -2 ** 62


def nearest_unseen(queries: DataFrame, items: DataFrame, k: int, digits: int = 6, query_block: int = 16384,
                   item_block: int = 4096, cosine: bool = True) -> DataFrame:
    """For every query the ``k`` items of greatest cosine, or dot product, that it has not seen.

    ``queries`` has ``id``, ``vector`` and ``seen`` (an array of item ids), ``items`` has ``item`` and
    ``vector``.  Cosines are rounded to ``digits`` and ties go to the smaller item; a cosine with a vector of
    zeros is 0.  Returns (``id``, ``item``, ``sim``, ``rank``).

    A block of queries meets a block of items in one task, and only the best k of each query leave it.
    Items are sent once per block of queries, and queries once per block of items."""
    chunks = max(1, math.ceil(queries.count() / query_block))
    blocks = max(1, math.ceil(items.count() / item_block))
    left = queries.select("id", "vector", "seen", F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("_chunk"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    right = items.select("item", F.col("vector").alias("item_vector"),
                         F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_to"),
                         F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("_of"))
    scale = 10 ** digits
    ids, names = queries.schema["id"].dataType, items.schema["item"].dataType
    found = T.StructType([T.StructField("id", ids), T.StructField("item", names), T.StructField("sim", T.DoubleType())])

    def best(few: pd.DataFrame, many: pd.DataFrame) -> pd.DataFrame:
        if not len(few) or not len(many):
            return _empty({"id": ids, "item": names, "sim": T.DoubleType()})
        items, vectors = _block_matrix(many, "item", "item_vector")
        place = {item: i for i, item in enumerate(items)}
        parts = []
        for start in range(0, len(few), 512):
            some = few.iloc[start:start + 512]
            left = np.vstack(some["vector"]).astype(np.float64)
            sims = np.rint((_cosines(left, vectors) if cosine else left @ vectors.T) * scale).astype(np.int64)
            # one number that orders by cosine, then by item
            order = sims * len(items) + np.arange(len(items))[::-1]
            for row, seen in enumerate(some["seen"]):
                order[row, [place[item] for item in seen if item in place]] = SEEN
            top = np.argpartition(-order, min(k, len(items)) - 1, axis=1)[:, :k]
            row, column = np.nonzero(np.take_along_axis(order, top, axis=1) != SEEN)
            chosen = top[row, column]
            parts.append(pd.DataFrame({"id": some["id"].to_numpy()[row], "item": items[chosen],
                                       "sim": sims[row, chosen] / scale}))
        return pd.concat(parts)

    near = left.groupBy("_chunk", "_block").cogroup(right.groupBy("_to", "_of")).applyInPandas(best, found)
    return top_k_per_group(near, ["id"], [F.col("sim").desc(), "item"], k).select("id", "item", "sim", "rank")


def cosine_all_pairs(df: DataFrame, id_col: str, vec_col: str,
                     out_cols=("vid_i", "vid_j", "sim"), block_size: int = 2048) -> DataFrame:
    """Cosine of every unordered pair of distinct ids, once, as ``(a, b)`` with
    ``a < b``.  The result is quadratic by definition; each block pair
    emits its own share from its own task."""
    id_type = df.schema[id_col].dataType
    col_a, col_b, col_s = out_cols
    # the pandas function emits the final names: a renaming projection placed
    # directly on a co-grouped pandas output is not converted reliably
    schema = T.StructType([T.StructField(col_a, id_type), T.StructField(col_b, id_type),
                           T.StructField(col_s, T.DoubleType())])

    def block_pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        lids, lmat = _block_matrix(left, "_id", "_vec")
        rids, rmat = _block_matrix(right, "_rid", "_rvec")
        if len(lids) == 0 or len(rids) == 0:
            return _empty({col_a: id_type, col_b: id_type, col_s: T.DoubleType()})
        sims = _cosines(lmat, rmat)
        li, ri = np.nonzero(lids[:, None] < rids[None, :])
        if int(left["_lb"].iloc[0]) != int(left["_rb"].iloc[0]):
            # different blocks: every cross pair once, oriented small id first
            li2, ri2 = np.nonzero(lids[:, None] > rids[None, :])
            first = np.concatenate([lids[li], rids[ri2]])
            second = np.concatenate([rids[ri], lids[li2]])
            sim = np.concatenate([sims[li, ri], sims[li2, ri2]])
        else:
            first, second, sim = lids[li], rids[ri], sims[li, ri]
        return pd.DataFrame({col_a: first, col_b: second, col_s: sim})

    grouped = _block_pairs(df, id_col, vec_col, block_size, upper_only=True)
    return grouped.applyInPandas(block_pairs, schema)


def pair_metrics(x: str, y: str):
    """Dot product, the two L2 norms, squared distance and cosine (0 when a
    vector is all zeros, clamped to [-1, 1]) of two equally long array columns,
    as a struct."""
    dot = F.aggregate(F.zip_with(F.col(x), F.col(y), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    nx = F.sqrt(F.aggregate(F.transform(F.col(x), lambda a: a * a), F.lit(0.0), lambda s, v: s + v))
    ny = F.sqrt(F.aggregate(F.transform(F.col(y), lambda a: a * a), F.lit(0.0), lambda s, v: s + v))
    sq = F.aggregate(F.zip_with(F.col(x), F.col(y), lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda s, v: s + v)
    cos = F.when((nx == 0) | (ny == 0), F.lit(0.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot / (nx * ny))))
    return F.struct(dot.alias("dot"), nx.alias("norm_x"), ny.alias("norm_y"),
                    sq.alias("sq_distance"), cos.alias("cosine"))


def to_sparse(col: str):
    """Dense array -> sparse map position -> value of its non-zero entries."""
    entries = F.filter(F.transform(F.col(col), lambda v, i: F.struct(i.alias("k"), v.alias("v"))),
                       lambda e: e["v"] != 0)
    return F.map_from_entries(entries)


def to_dense(col: str, size: int):
    """Sparse map position -> value back to a dense array of ``size`` (zeros elsewhere)."""
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.coalesce(F.col(col)[i], F.lit(0.0)))
