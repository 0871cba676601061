"""The enriched Parquet lake.

Every append lies in a numbered folder of its own, partitioned by symbol, and
becomes visible in one step. Its files hold any number of batches, so their number
follows the symbols and not the batches. A batch id that is appended again replaces
the rows that the lake has for the same symbol and batch: readers keep those of the
newest append. Readers filter on symbol and Spark prunes the lake to that symbol's
folders.

A micro-batch leaves a small file for each of its symbols. :func:`compact_lake` copies
a lake into a new folder with fewer files. New batches are appended there as before.

:func:`replace_minutes` puts recomputed rows in place of what the lake holds for
the same symbols and minutes. It only adds files: the recomputed rows are a batch
of their own, and once that is complete a note beside it tells readers to pass over
older rows of the same minutes. A job that stops half-way has changed nothing that
a reader can miss, and can be run again. Compaction leaves the replaced rows behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.sources.render import stamp_batch
from tidemark.sources.schemas import WRITTEN_COLUMNS, WRITTEN_SCHEMA

# One row for each batch of recomputed minutes. Their ids start far above those of
# micro-batches, so a stream that goes on never repeats the id of such a batch.
REPLACEMENTS = "_replacements"
FIRST_REPLACEMENT = 1 << 40

# A folder name can't tell an empty symbol from a missing one, so an empty symbol
# is stored as one mark, and a symbol made of marks alone gets one more.
EMPTY_MARK = "~"


def folder_symbol(symbol: F.Column) -> F.Column:
    """The symbol as it stands in a folder name."""
    return F.when(symbol.rlike(rf"^{EMPTY_MARK}*\z"), F.concat(symbol, F.lit(EMPTY_MARK))).otherwise(symbol)


def _restored(rows: DataFrame) -> DataFrame:
    symbol = F.col("symbol")
    original = F.when(symbol.rlike(rf"^{EMPTY_MARK}+\z"), F.substring(symbol, 2, 1 << 30)).otherwise(symbol)
    return rows.withColumn("symbol", original).select(*WRITTEN_COLUMNS)


def write_lake(rows: DataFrame, path: str) -> None:
    """Append stamped rows; a batch id already present is replaced, not duplicated.

    A symbol gets one file for each year of its minutes, however many batches they
    come from: half a million rows at most, where each minute comes once. Making a file
    costs more than writing thousands of rows to it.
    """
    stored = rows.select(*WRITTEN_COLUMNS).withColumn("symbol", folder_symbol(F.col("symbol")))
    # Compacted rows have number 0.
    number = session.next_number(rows.sparkSession, path) + 1
    _append(stored, path, number, "symbol", F.trunc("window_start", "year"))


def _append(stored: DataFrame, path: str, number: int, *dealt_by: str | F.Column) -> None:
    """Write rows as one append, which readers see once it is complete.

    The number of tasks is given: adaptive execution would merge small ones into one
    that writes the files of all symbols in turn. More than a few for each task slot
    would only add their own cost, because files are few.
    """
    spark, folder = stored.sparkSession, path.rstrip("/")
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    staged = f"{folder}/_staged-{number}-{uuid.uuid4().hex[:12]}"
    dealt = stored.repartition(tasks, *dealt_by).sortWithinPartitions("symbol", "window_start").select(*WRITTEN_COLUMNS)
    dealt.write.partitionBy("symbol").parquet(staged)
    session.rename(spark, staged, f"{folder}/append={number}")


def _scan(spark: SparkSession, path: str, symbol: F.Column | None = None) -> DataFrame:
    """All rows ever appended, with the file and the append of each; ``symbol`` picks one symbol's folders."""
    rows = spark.read.schema(f"{WRITTEN_SCHEMA.toDDL()}, append long").parquet(path)
    rows = rows.select(*WRITTEN_COLUMNS, "append", F.col("_metadata.file_path").alias("file"))
    return rows if symbol is None else rows.where(F.col("symbol") == symbol)


def _stored(spark: SparkSession, path: str, symbol: F.Column | None = None) -> DataFrame:
    """The rows that count, as they are stored."""
    rows = _scan(spark, path, symbol)
    # A batch comes once in each append, so a single one needs no look at its rows.
    if session.count_paths(spark, f"{path.rstrip('/')}/append=*") < 2:
        return _without_replaced(rows, path)
    batches = rows.groupBy(F.col("symbol").alias("new_symbol"), F.col("batch_id").alias("new_batch"))
    again = batches.agg(F.min("append").alias("first"), F.max("append").alias("last")).where("first < last")
    # Few lakes hold a batch twice; the others are read without a join.
    if not again.isEmpty():
        same = F.col("symbol").eqNullSafe(F.col("new_symbol")) & F.col("batch_id").eqNullSafe(F.col("new_batch"))
        rows = rows.join(again, same & (F.col("append") < F.col("last")), "left_anti")
    return _without_replaced(rows, path)


def _without_replaced(rows: DataFrame, path: str) -> DataFrame:
    """The rows but for those whose minute was recomputed by a later batch."""
    noted = f"{path.rstrip('/')}/{REPLACEMENTS}"
    if not session.path_exists(rows.sparkSession, noted):
        return rows
    batches = [r["batch_id"] for r in rows.sparkSession.read.schema("batch_id long").parquet(noted).collect()]
    newest = rows.where(F.col("batch_id").isin(batches)).groupBy(
        F.col("symbol").alias("new_symbol"), F.col("window_start").alias("new_start")
    ).agg(F.max("batch_id").alias("new_batch"))
    same = F.col("symbol").eqNullSafe(F.col("new_symbol")) & (F.col("window_start") == F.col("new_start"))
    return rows.join(newest, same & (F.col("batch_id") < F.col("new_batch")), "left_anti")


def replace_minutes(rows: DataFrame, path: str, processed_at: dt.datetime | None = None) -> int:
    """Put enriched rows in place of all rows that the lake has for the same symbols and minutes.

    Other rows stay as they are. Rows that a stream writes later for one of these
    minutes are passed over too, so only minutes that it has closed should be given.
    Returns the new batch id, which is greater than any in the lake.
    """
    spark = rows.sparkSession
    last = _scan(spark, path).agg(F.max("batch_id")).first()[0] or 0
    batch_id = max(last + 1, FIRST_REPLACEMENT)
    write_lake(stamp_batch(rows, batch_id, processed_at), path)
    note = spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1)
    note.write.mode("append").parquet(f"{path.rstrip('/')}/{REPLACEMENTS}")
    return batch_id


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read the lake with its declared schema (partition values keep their types)."""
    return _restored(_stored(spark, path))


def read_symbol(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """One symbol's rows; the filter prunes the scan to that symbol's folders."""
    return _restored(_stored(spark, path, folder_symbol(F.lit(symbol))))


def symbol_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows and files of each symbol, named as in its folder."""
    return _sizes(_stored(spark, path))


def _sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file").alias("n_files"))


def compact_lake(spark: SparkSession, path: str, target: str, rows_per_file: int = 2_000_000) -> None:
    """Copy a lake into the new folder ``target`` with fewer files per symbol.

    A symbol gets one file for each ``rows_per_file`` rows, and never more files
    than it had. Its days are dealt over them, so a busy symbol is written by
    several tasks. The old lake is only read: an interrupted run loses nothing,
    and readers change to ``target`` once it is complete.
    """
    if session.path_exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    wanted = F.greatest(F.lit(1), F.least(F.col("n_files"), F.floor(F.col("n_rows") / rows_per_file)))
    rows = _stored(spark, path)
    sizes = _sizes(rows).select(F.col("symbol").alias("sized"), wanted.alias("parts"))
    day = F.xxhash64(F.to_date("window_start"))
    dealt = rows.join(sizes, F.col("symbol").eqNullSafe(F.col("sized"))).withColumn("part", F.pmod(day, F.col("parts")))
    _append(dealt, target, 0, "symbol", "part")
