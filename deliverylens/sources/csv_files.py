"""CSV exchange in the format of the raw exports: a header row, fields quoted
where needed with doubled quotes, line breaks (CR LF included) kept inside
quoted fields.  Reading binds columns by header name and applies declared
types, so a file with other column order or extra columns reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deliverylens.functions.columns import try_parse_timestamp
from deliverylens.sources.raw import schema_of

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV under ``path``, which must not exist yet."""
    writer = df.write.mode("errorifexists")
    for k, v in WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             timestamp_cols: tuple[str, ...] = ()) -> DataFrame:
    """Read header CSV, bind the declared columns by name and type them.

    Every field is read as text first: a typed CSV schema would bind by
    position, and a number written as '5.0' would silently become null in
    an int column.  Numbers are therefore cast from double; timestamps are
    parsed from 'YYYY-MM-DD HH:MM:SS'.
    """
    reader = spark.read
    for k, v in READ_OPTIONS.items():
        reader = reader.option(k, v)
    raw = reader.csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in timestamp_cols:
            cols.append(try_parse_timestamp(c).alias(field.name))
        elif field.dataType.typeName() in ("integer", "long", "short"):
            cols.append(c.cast("double").cast(field.dataType).alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_raw_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw marketplace export (CSV) as the raw table ``table``:
    columns bound by header name, numbers typed, timestamps kept as text
    (as the raw tables hold them), empty fields as null."""
    return read_csv(spark, path, schema_of(table))


def import_raw_exports(spark: SparkSession, exports: dict[str, str], out_dir: str) -> DataFrame:
    """Convert raw CSV exports, given as {table name: CSV path}, into the
    Parquet layout the jobs read (``out_dir/<table>.parquet``, which must not
    exist yet); returns the rows written per table."""
    counts = []
    for table, path in exports.items():
        target = f"{out_dir.rstrip('/')}/{table}.parquet"
        read_raw_export(spark, path, table).write.mode("errorifexists").parquet(target)
        counts.append((table, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
