"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session


#: Session setting: how many partitions each table's rows are dealt to when it is read.
SCAN_PARTITIONS = "spark.tidemark.scanPartitions"


def load(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the session prepared for UTC.

    ``partitions``, or else the session's ``spark.tidemark.scanPartitions``, deals the
    rows out anew. That is for tables whose files can't be split (one large row
    group, say) and would keep most cores idle. By default a table is read as it lies.
    """
    session.prepare(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    partitions = partitions or int(spark.conf.get(SCAN_PARTITIONS, None) or 0)
    return df.repartition(partitions) if partitions else df


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a small intermediate table that several parts of a job read, under the shared work folder, and read it back."""
    path = session.work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
