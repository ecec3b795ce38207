"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, explode, lit, transform


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if a lambda references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def compute_once(value: Column) -> Column:
    """Keep an expensive `withColumn` or `select` expression from being inlined into filters."""
    return explode(array(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def total(terms: Sequence[Column]) -> Column:
    """Sum one or more terms as a balanced tree, keeping planning fast with hundreds of terms."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return total(terms[:mid]) + total(terms[mid:])


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
