"""Console previews for monitoring a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def preview(title: str, df: DataFrame, limit: int = PREVIEW_ROWS) -> None:
    """Print the first ``limit`` rows without truncation; print nothing if ``limit`` is 0.

    Streaming jobs use this too, because Spark's console sink first collects the entire batch to
    the driver.
    """
    if limit:
        print(title)
        df.show(limit, truncate=False)
