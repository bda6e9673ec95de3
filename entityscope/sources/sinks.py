"""Writers: tables, CSV and JSON outputs, published atomically.

An output folder is written under a fresh temporary name beside its final
place and renamed into place when complete, so readers never see it half
written and a stopped job leaves at most an orphaned temporary folder.  Paths
go through Hadoop's FileSystem so the same code serves local disks, HDFS and
object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# CSV form of the published files: header line, nulls as empty unquoted cells,
# doubled quotes inside quoted fields, leading and trailing spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and time of change of every file at or below ``path``."""
    fs, p = _fs(spark, path)
    found, listing = [], fs.listFiles(p, True)
    while listing.hasNext():
        status = listing.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (staging space), if present."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _replace(spark: SparkSession, tmp: str, final: str) -> None:
    fs, final_p = _fs(spark, final)
    _, tmp_p = _fs(spark, tmp)
    if fs.exists(final_p):
        old = final + f".old-{uuid.uuid4().hex}"
        _, old_p = _fs(spark, old)
        if not fs.rename(final_p, old_p):
            raise IOError(f"cannot move aside {final}")
        if not fs.rename(tmp_p, final_p):
            raise IOError(f"cannot publish {final}")
        fs.delete(old_p, True)  # the previous copy, moved aside by this call
    else:
        parent = final_p.getParent()
        if parent is not None:
            fs.mkdirs(parent)
        if not fs.rename(tmp_p, final_p):
            raise IOError(f"cannot publish {final}")


def publish(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None, single_file: bool = False,
            partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to ``path`` in ``fmt``, replacing any previous copy whole."""
    spark = df.sparkSession
    tmp = path.rstrip("/") + f".tmp-{uuid.uuid4().hex}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").format(fmt).options(**(options or {})).partitionBy(*partition_by).save(tmp)
    _replace(spark, tmp, path)


def publish_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """CSV with a header, blanks as empty unquoted cells and spaces kept.

    ``single_file`` is for aggregated outputs whose size is bounded by the
    calendar or by key counts; the sort order is kept within the one part.
    """
    publish(df, path, "csv", CSV_OPTIONS, single_file=single_file)


def publish_json_object(df: DataFrame, path: str) -> None:
    """A one-row DataFrame written as one JSON object (one line in one file)."""
    publish(df, path, "json", {"ignoreNullFields": "false"}, single_file=True)


def publish_table(df: DataFrame, path: str) -> None:
    publish(df, path, "parquet")
