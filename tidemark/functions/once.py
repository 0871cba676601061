"""Evaluating expensive per-row expressions once.

The optimizer pushes filters below projections by copying the projected
expressions into the filter. For a JSON decode that means parsing every
message again in the filter, and a large classification expression can
also exceed the code generation limit and run interpreted, once per
reference. Producing the columns through a one-element ``inline`` (a
Generate) keeps filters above it: they read the decoded columns instead of
re-evaluating them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df.select(*columns)`` whose expressions later filters cannot copy; columns must be named."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def add_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with more columns, whose expressions later filters and windows cannot copy; columns must be named."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))
