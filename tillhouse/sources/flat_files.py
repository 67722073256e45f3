"""Read typed extracts and write rejected rows as delimited text files with a header."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.names import ColumnOrName

# Fields are double-quoted and embedded quotes are doubled. Surrounding whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WINDOWS_1252 = "windows-1252"
LATIN_1 = "iso-8859-1"

# Multiline CSV files are not splittable across tasks, so limit the size of each error file.
_ROWS_PER_ERROR_FILE = 500_000


def latin_1_to_windows_1252(column: ColumnOrName) -> Column:
    """Correct Windows-1252 text that was decoded as Latin-1.

    Spark decodes only the latter. The two differ in the bytes 0x80 to 0x9F alone.
    """
    char_map = {
        chr(byte): char
        for byte in range(0x80, 0xA0)
        if (char := bytes([byte]).decode(WINDOWS_1252, errors="ignore"))
    }
    return F.translate(column, "".join(char_map), "".join(char_map.values()))


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = "utf-8",
    **options: str,
) -> DataFrame:
    """Read delimited files, mapping columns to ``schema`` by position rather than header name.

    An empty field is null and a quoted empty field is an empty string. Booleans may be written as
    1 or 0, and timestamps as dates. A value that cannot be cast to its type fails the read.
    """
    is_windows_1252 = encoding.lower() == WINDOWS_1252
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    # Use a null marker that never occurs in text files, so Spark does not also read "" as null.
    reader = spark.read.schema(string_schema).options(
        **CSV_DIALECT, header=True, nullValue="\0"
    )
    raw_df = reader.options(
        encoding=LATIN_1 if is_windows_1252 else encoding, **options
    ).csv(path)

    def cast_field(field: StructField) -> Column:
        if not isinstance(field.dataType, StringType):
            return F.nullif(F.trim(field.name), F.lit("")).cast(field.dataType)
        return (
            latin_1_to_windows_1252(field.name)
            if is_windows_1252
            else F.col(field.name)
        )

    return raw_df.select(*[cast_field(field).alias(field.name) for field in schema])


def write_rejects(
    df: DataFrame,
    error_dir: str,
    run_date: date,
    by: Sequence[str] = (),
    gzip: bool = False,
) -> None:
    """Write rejected rows under ``run_date=<date>``, overwriting only that partition."""
    (
        df.write.mode("overwrite")
        .partitionBy(*by)
        .options(
            **CSV_DIALECT,
            header=True,
            lineSep="\n",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            compression="gzip" if gzip else "none",
            maxRecordsPerFile=_ROWS_PER_ERROR_FILE,
            partitionOverwriteMode="static",
        )
        .csv(f"{error_dir}/run_date={run_date}")
    )


def read_rejects(
    spark: SparkSession, error_dir: str, run_date: date, schema: StructType
) -> DataFrame:
    """Read back exactly the rows that :func:`write_rejects` wrote for ``run_date``."""
    path = f"{error_dir}/run_date={run_date}"
    df = read_delimited(spark, path, schema, multiLine="true", lineSep="\n")
    return df.select(F.lit(run_date).alias("run_date"), "*")
