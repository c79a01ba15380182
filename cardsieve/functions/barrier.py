"""Optimization barriers that prevent Spark from recomputing expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, struct


def optimization_barrier(column: Column | str) -> Column:
    """Wrap a column so that Spark does not inline its definition into other expressions.

    Spark inlines column definitions to push down filters or trace join keys. In a chain of projections
    that each reference the previous one several times, the expression grows exponentially.
    Inlining stops at a generator, so the value is passed through `explode` unchanged.
    """
    return explode(array(column))


def with_reusable_shuffle(df: DataFrame) -> DataFrame:
    """Add a shuffle that multiple branches of a query plan can reuse instead of recomputing `df`.

    Streaming DataFrames cannot be cached, but Spark reuses an exchange that is identical in all branches.
    Rows are shuffled as one opaque struct so that column pruning cannot make the exchanges differ.
    """
    shuffled = df.select(struct("*").alias("row")).repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    return shuffled.select(optimization_barrier("row").alias("row")).select("row.*")
