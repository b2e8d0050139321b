"""Output helpers for CLI commands."""

from pyspark.sql import DataFrame

_MAX_DISPLAY_ROWS = 50


def show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    """Print the first rows, or write all rows as Parquet to ``output_path``, which must not already exist."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)
