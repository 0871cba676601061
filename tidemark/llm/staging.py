"""Intermediate tables, kept where every executor and the driver can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark import session


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs at most the tasks that read
    the files again, never the work before them.
    """
    spark = df.sparkSession
    path = session.work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
