"""Ranked lists, positions and multi-hot vectors built from long tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, count_col: str, tie_col: str,
                    position_col: str = "position") -> DataFrame:
    """Row number over the whole table by ``count_col`` descending, ``tie_col`` ascending.

    Done without a single-partition sort: the histogram of ``count_col``
    values (at most sqrt(2 * sum of counts) rows) gives each count value its
    starting offset, and rows sharing a count value are numbered in a window
    partitioned by that value.
    """
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_rows"))
    hist = hist.withColumn(
        "_before", F.sum("_rows").over(Window.orderBy(F.col(count_col).desc())) - F.col("_rows"))
    local = df.withColumn(
        "_local", F.row_number().over(Window.partitionBy(count_col).orderBy(tie_col)))
    return (local.join(F.broadcast(hist.select(count_col, "_before")), count_col)
            .withColumn(position_col, (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_before", "_local"))


def ranked_list(df: DataFrame, key: str, item: str, score: str,
                score_format: str = "%.1f") -> DataFrame:
    """Per key, items by score descending (ties to the smaller item) as an array
    and as comma-joined ``item:score`` text (score written with
    ``score_format``).  Scores are sorted as numbers."""
    entries = F.array_sort(F.collect_list(F.struct((-F.col(score)).alias("_neg"),
                                                   F.col(item).alias("_item"),
                                                   F.col(score).alias("_score"))))
    return (df.groupBy(key).agg(entries.alias("_e"))
            .select(key,
                    F.transform("_e", lambda e: e["_item"]).alias("items"),
                    F.array_join(F.transform("_e", lambda e: F.concat(
                        e["_item"].cast("string"), F.lit(":"),
                        F.format_string(score_format, e["_score"]))), ",").alias("text")))


def count_vector(df: DataFrame, key: str, position: str, size: int,
                 out: str = "vector") -> DataFrame:
    """Dense count vector per key from (key, position) occurrences, one slot per
    position 0..size-1; repeats add up."""
    counts = df.groupBy(key, position).agg(F.count(F.lit(1)).alias("_c"))
    return (counts.groupBy(key)
            .agg(F.map_from_entries(F.collect_list(F.struct(F.col(position).cast("int"),
                                                            F.col("_c").cast("double")))).alias("_m"))
            .select(key, F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                                     lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0))).alias(out)))


def rescale(col: str, weight: float, score: str = "score", digits: int = 2):
    """Multiply each entry's ``score`` of an array of structs by ``weight``,
    rounded to ``digits``; order and other fields kept."""
    return F.transform(F.col(col), lambda e: e.withField(score, F.round(e[score] * weight, digits)))


def merge_lists(frames: list[DataFrame], key: str, item: str, score: str) -> DataFrame:
    """Fuse candidate tables ``(key, item, score)``: each item once per key
    with its best score, then ranked per key by score (numerically), ties to
    the smaller item."""
    union = frames[0].select(key, item, score)
    for f in frames[1:]:
        union = union.unionByName(f.select(key, item, score))
    best = union.groupBy(key, item).agg(F.max(score).alias(score))
    return ranked_list(best, key, item, score)


def subtract_lists(lists: DataFrame, drops: DataFrame, key: str, col: str, drop_col: str) -> DataFrame:
    """Order-preserving multiset difference of two array columns joined by
    ``key``: each dropped value removes one occurrence; a key without a
    drop list keeps everything."""
    joined = lists.join(drops.select(key, drop_col), key, "left")
    kept = F.filter(F.col(col), lambda x, i: F.coalesce(
        F.size(F.filter(F.slice(F.col(col), 1, i + 1), lambda y: y == x))
        > F.size(F.filter(F.coalesce(F.col(drop_col), F.array().cast(joined.schema[col].dataType)),
                          lambda y: y == x)), F.lit(True)))
    return joined.withColumn(col, kept).drop(drop_col)


def intersect_lists(ids: str, scored: str, n: int = 15, id_field: str = "id"):
    """Entries of the struct array ``scored`` whose ``id_field`` is in ``ids``,
    in the order of ``ids``, first ``n``."""
    picked = F.filter(F.transform(F.col(ids), lambda x: F.filter(F.col(scored), lambda e: e[id_field] == x)),
                      lambda hits: F.size(hits) > 0)
    return F.slice(F.transform(picked, lambda hits: hits[0]), 1, n)


def explode_ids(df: DataFrame, col: str, out: str = "id") -> DataFrame:
    """One row per id of a bracketed, comma-separated list, markers of the
    form ``_letters_`` removed."""
    cleaned = F.regexp_replace(F.regexp_replace(F.col(col), r"[\[\]]", ""), r"_[A-Za-z]*_", "")
    ids = F.filter(F.transform(F.split(cleaned, ",", -1), lambda x: F.trim(x)), lambda x: x != "")
    return df.select("*", F.explode(ids).alias(out))


def explode_tokens(df: DataFrame, col: str, sep: str = ",", keep=None, out: str = "token") -> DataFrame:
    """One row per ``sep``-separated token, optionally only tokens in ``keep``."""
    pattern = "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in sep)
    rows = df.select("*", F.explode(F.split(F.col(col), pattern, -1)).alias(out))
    return rows.filter(F.col(out).isin(list(keep))) if keep is not None else rows
