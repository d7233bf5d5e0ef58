"""Column expressions that use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(col: ColumnLike) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(col) if isinstance(col, str) else col
