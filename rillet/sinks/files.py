"""Text folders, the console and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, column: str, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """One line per row of ``column``; parallel part files, or one file."""
    out = df.select(F.col(column).cast("string").alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def text_stream(df: DataFrame, column: str, path: str, checkpoint: str, trigger_seconds: float = 1.0):
    """Start a stream appending ``column`` as text files (the file sink only appends)."""
    return (
        df.select(F.col(column).cast("string").alias("value"))
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def console_stream(df: DataFrame, checkpoint: str, trigger_seconds: float = 1.0, truncate: bool = False):
    """Start a stream printing each micro-batch."""
    return (
        df.writeStream.format("console")
        .option("truncate", str(truncate).lower())
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def write_batch_table(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write a micro-batch to ``path/epoch=<id>``, replacing it on retry."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")
