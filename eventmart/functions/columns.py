"""General column helpers: null handling, tie-breaking and totals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its quoted name, so that dots are not parsed as nested field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(column, F.lit(0))


def total(column: ColumnOrName) -> Column:
    """Aggregate function: sum ``column``, returning 0 instead of null for empty input."""
    return zero_if_null(F.sum(column))


def sum_if(condition: Column, column: ColumnOrName) -> Column:
    """Aggregate function: sum ``column`` over the rows that match ``condition``."""
    return total(F.when(condition, as_column(column)))


def isin_null_safe(column: ColumnOrName, values: Iterable[str | None]) -> Column:
    """Test membership like ``isin``, except that None in ``values`` matches null."""
    column, values = as_column(column), list(values)
    matches_value = column.isin([value for value in values if value is not None])
    return matches_value | column.isNull() if None in values else matches_value


def first_row(
    columns: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> Column:
    """Aggregate function: return a struct of ``columns`` from the group's first row by ``order_by``, nulls last.

    Partial aggregation runs before the shuffle, so a skewed group's rows are never all sent to one task.
    """
    sort_keys = [
        key for column in map(as_column, order_by) for key in (column.isNull(), column)
    ]
    return F.min_by(
        F.struct(*columns),
        F.struct(*(key.alias(f"part_{index}") for index, key in enumerate(sort_keys))),
    )
