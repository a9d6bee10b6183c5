"""Readers of the raw source tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.sources.schemas import NOT_NULL, RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (Parquet source)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


#: Quotes inside a quoted field are doubled; outer blanks belong to the text.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: What an empty field without quotes is read as before it becomes NULL. Unicode keeps these two characters out of texts.
_NO_VALUE = "\ufffe\uffff"


def load_csv(spark: SparkSession, path: str, name: str, line_end: str | None = None) -> DataFrame:
    """Read comma-separated files with a header into the declared schema of table ``name``.

    An empty field is NULL, a quoted empty field an empty text. Texts such as ``null`` and ``NaN`` stay text,
    as do blanks, quotes and line breaks within quotes. A value that does not fit its column type, and a
    row with fields missing or left over, fails the read instead of becoming NULL. Fields may hold
    line breaks, so each file is read by one task: export large tables as many files. ``line_end`` is
    found out from each file unless given.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).options(**CSV_FORMAT).csv(
        path, lineSep=line_end, multiLine=True, mode="FAILFAST", nullValue=_NO_VALUE, enforceSchema=False
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as files that ``load_csv`` reads back unchanged; earlier files at ``path`` are replaced."""
    times = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    writer = df.write.mode("overwrite").options(**CSV_FORMAT, timestampNTZFormat=times)
    writer.csv(path, nullValue="", emptyValue='""', lineSep="\n")


def not_null_violation(name: str):
    """Column that is true for rows breaking a declared NOT NULL rule of table ``name``."""
    cols = NOT_NULL.get(name, ())
    if not cols:
        return F.lit(False)
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond
