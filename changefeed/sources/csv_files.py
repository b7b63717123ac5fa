"""Read and write the CSV dialect used for all published output: a header row, minimal quoting and untrimmed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so each file is read by a single task. Keep files moderately small.
_ROWS_PER_FILE = 2_000_000


def write_csv(
    df: DataFrame, output_dir: str, rows_per_file: int = _ROWS_PER_FILE
) -> None:
    """Append rows to a directory as CSV files. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file
    ).mode("append").csv(output_dir)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the requested columns as strings, matching them by header name. Empty fields are read as null.

    All files in a directory must have the same header; a mismatch fails the read instead of misaligning columns.
    """
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        path
    )
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{path} lacks the column(s) {', '.join(missing_columns)}; its header has {', '.join(df.columns)}"
        )
    return df.select(*columns)
