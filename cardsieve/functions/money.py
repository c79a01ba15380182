"""Decimal arithmetic for amounts, so that totals are independent of row order and partitioning.

An amount of magnitude 10^16 or more is bad data, and exceeds the exact integer range of a double.
To avoid failing the job, such amounts are summed separately as doubles in an *excess* column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType, DecimalType, DoubleType

# The scale far exceeds that of any currency, and the precision fits a sum of a billion maximum-size amounts.
MONEY = DecimalType(38, 12)

_LARGE_AMOUNT_THRESHOLD = 1e16


def parts(name: str, amount: Column | str = "amount") -> dict[str, Column]:
    """Split an amount into two columns to sum separately: a decimal matching its printed value, and its excess."""
    value = col(amount) if isinstance(amount, str) else amount
    excess = when(F.abs(value) >= _LARGE_AMOUNT_THRESHOLD, value).otherwise(0.0)
    return dict(zip(part_types(name), ((value - excess).cast(MONEY), excess)))


def part_types(name: str) -> dict[str, DataType]:
    """Return the names and data types of the columns produced by `parts`."""
    return {name: MONEY, f"{name}_excess": DoubleType()}


def combine_parts(name: str) -> Column:
    """Combine the columns produced by `parts`, or their sums, into one double."""
    exact, excess = map(col, part_types(name))
    return exact.cast("double") + excess


def total(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Aggregate the amounts matching `where` into an exact sum, returned as a double (0 if there are none)."""
    exact, excess = (
        F.sum(part if where is None else when(where, part))
        for part in parts("", amount).values()
    )
    return coalesce(exact.cast("double") + excess, lit(0.0))


def to_arithmetic_operand(df: DataFrame, name: str) -> Column:
    """Narrow a max-precision decimal column for `+` or `-`, where Spark would otherwise reduce the scale to fit the carry."""
    data_type = df.schema[name].dataType
    is_max_precision = (
        isinstance(data_type, DecimalType) and data_type.precision == MONEY.precision
    )
    return (
        col(name).cast(DecimalType(data_type.precision - 1, data_type.scale))
        if is_max_precision
        else col(name)
    )
