"""Declared schemas of the raw tables and a reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()

PLAY_LOG_COLUMNS = ["mac", "did", "uid", "province", "city", "source", "start_time", "stop_time",
                    "dur", "video_id", "name", "category", "video_source", "partition_day"]

HISTORY_ENTRY = T.StructType([
    T.StructField("vid", _S), T.StructField("name", _S), T.StructField("vip_state", _S),
    T.StructField("dur_time", _L), T.StructField("source", _S), T.StructField("click_nums", _L),
    T.StructField("click_daily_nums", _L), T.StructField("frist_play_date", _S),
    T.StructField("last_play_date", _S),
])

SCHEMAS: dict[str, T.StructType] = {
    # the play log is kept as the warehouse holds it: every column a string
    "play_log": T.StructType([T.StructField(c, _S) for c in PLAY_LOG_COLUMNS]),
    "media_catalog": T.StructType([
        T.StructField("media_id", _S), T.StructField("title", _S),
        T.StructField("category_name", _S), T.StructField("source", _S),
        T.StructField("status", _I), T.StructField("is_positive", _I), T.StructField("tag", _S)]),
    "media_source": T.StructType([
        T.StructField("media_id", _S), T.StructField("third_id", _S),
        T.StructField("third_source", _S), T.StructField("is_tvod", _I),
        T.StructField("is_vip", _I), T.StructField("is_3d", _I), T.StructField("price", _D),
        T.StructField("status", _I)]),
    "watch_history": T.StructType([
        T.StructField("did", _S), T.StructField("mac", _S), T.StructField("uid", _S),
        T.StructField("day", _S), T.StructField("plays", T.MapType(_S, HISTORY_ENTRY))]),
    "movie_ratings": T.StructType([
        T.StructField("user_id", _L), T.StructField("movie_id", _L),
        T.StructField("rating", T.FloatType()), T.StructField("ts", _L)]),
    "movies": T.StructType([
        T.StructField("movie_id", _L), T.StructField("title", _S),
        T.StructField("genres", T.ArrayType(_S))]),
    "ad_log_lines": T.StructType([T.StructField("line", _S)]),
    "app_dict": T.StructType([T.StructField("line", _S)]),
    "user_actions": T.StructType([
        T.StructField("log_id", _L), T.StructField("user_id", _L),
        T.StructField("action_time", _S), T.StructField("action_type", _L),
        T.StructField("purchase_money", _D)]),
    "site_users": T.StructType([
        T.StructField("user_id", _L), T.StructField("username", _S),
        T.StructField("regist_time", _S)]),
    "ctr_samples": T.StructType([
        T.StructField("sample_id", _L), T.StructField("features", _S), T.StructField("label", _I)]),
    "video_embeddings": T.StructType([
        T.StructField("vid", _S), T.StructField("vid_embedding", T.ArrayType(T.FloatType()))]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (one Parquet file or directory per table).

    Tables with a declared schema are read with it, so a drifted file fails
    loudly instead of silently changing types; others keep the file schema.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files, on any storage Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()
