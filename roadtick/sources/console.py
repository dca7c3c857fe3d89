"""Console previews of DataFrames for monitoring a job."""

from pyspark.sql import DataFrame

DEFAULT_SHOW_ROWS = 20


def show(df: DataFrame, title: str, max_rows: int = DEFAULT_SHOW_ROWS) -> None:
    """Print a title and up to ``max_rows`` rows, untruncated and in no guaranteed order."""
    print(title)
    df.show(max_rows, truncate=False)
