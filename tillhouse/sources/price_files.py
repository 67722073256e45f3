"""Supplier price lists: Windows-1252 CSV files dropped in a folder.

Files travel as rows of ``file_name``, ``modified_at`` and ``file_bytes``, so that one parser
serves a folder, a stream of arriving files and an archive table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import with_column_once
from tillhouse.operators.routing import Split, split_by_reason, with_reject_reason
from tillhouse.sources.files import UNLIMITED_FILE_AGE_OPTIONS, Folder
from tillhouse.sources.flat_files import CSV_DIALECT, LATIN_1, latin_1_to_windows_1252

PRICE_FILE_PATTERN = "pricing_*.csv"

# CSV fields in column order, and their format constraints.
_FIELDS = ("supplier_id", "product_id", "unit_cost", "effective_date")
_MAX_ID_LENGTH = 50
_DECIMAL_REGEX = r"\A-?[0-9]{1,15}(\.[0-9]+)?\z"
_DATE_OR_TIMESTAMP_REGEX = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def land_files(files_df: DataFrame, directory: str) -> None:
    """Write each row of an archive table to ``directory`` as a file, byte for byte.

    Executors write in parallel. Each file is written to a temporary path and then renamed, so
    readers never see a partial file and task retries are idempotent.
    """
    target = Folder(files_df.sparkSession, directory)
    target.create()
    uri = target.uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"Not a file name: {name!r}")
                temp_path = f"{base_path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{base_path}/{name}")
            yield pa.record_batch({"landed": [batch.num_rows]})

    counts_df = files_df.select("file_name", "file_bytes").mapInArrow(
        write_batches, "landed long"
    )
    counts_df.write.format("noop").mode("overwrite").save()


def read_price_files(
    spark: SparkSession, directory: str, pattern: str = PRICE_FILE_PATTERN
) -> DataFrame:
    """Read the files in ``directory`` that match ``pattern``. An empty directory yields no rows."""
    return _select_file_columns(
        spark.read.format("binaryFile").load(directory, pathGlobFilter=pattern)
    )


def read_price_file_stream(
    spark: SparkSession,
    directory: str,
    pattern: str = PRICE_FILE_PATTERN,
    **options: str,
) -> DataFrame:
    """Stream files as they arrive in ``directory``, reading each file once."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
    )
    return _select_file_columns(
        reader.load(directory, pathGlobFilter=pattern, **options)
    )


def _select_file_columns(binary_df: DataFrame) -> DataFrame:
    return binary_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
        "content AS file_bytes",
    )


def is_price_file(pattern: str = PRICE_FILE_PATTERN) -> Column:
    """Return a predicate matching ``file_name`` against ``pattern``, where ``*`` is a wildcard."""
    regex = ".*".join(map(re.escape, pattern.split("*")))
    return F.col("file_name").rlike(rf"(?s)\A{regex}\z")


def validate_price_lines(
    files_df: DataFrame, pattern: str = PRICE_FILE_PATTERN
) -> DataFrame:
    """Return one typed row per non-empty line after the header, with a ``reason`` if invalid.

    Lines are repartitioned before parsing, so that one very large file does not bottleneck on a
    single task.
    """
    lines = F.split(F.decode("file_bytes", LATIN_1), r"\r?\n|\r\z")
    lines_df = (
        files_df.filter(is_price_file(pattern))
        .select("file_name", "modified_at", F.posexplode(lines).alias("_index", "line"))
        .filter("_index > 0 AND line <> ''")
        .repartition("file_name", "_index")
        .withColumn("line", latin_1_to_windows_1252("line"))
    )
    csv_schema = ", ".join(f"{name} string" for name in (*_FIELDS, "_misshapen"))
    record = F.from_csv(
        "line", csv_schema, {**CSV_DIALECT, "columnNameOfCorruptRecord": "_misshapen"}
    )
    supplier_id, product_id, raw_cost, raw_date = (
        F.trim(f"_record.{name}") for name in _FIELDS
    )
    typed_df = with_column_once(lines_df, "_record", record).withColumns(
        {
            "line_number": F.col("_index") + 1,
            "supplier_id": supplier_id,
            "product_id": product_id,
            "unit_cost": F.when(
                raw_cost.rlike(_DECIMAL_REGEX), raw_cost.try_cast("decimal(18,2)")
            ),
            "effective_date": F.regexp_extract(
                raw_date, _DATE_OR_TIMESTAMP_REGEX, 1
            ).try_cast("date"),
        }
    )
    invalid_id_template = (
        f"coalesce(length({{}}), 0) NOT BETWEEN 1 AND {_MAX_ID_LENGTH}"
    )
    rules = {
        "wrong_field_count": F.isnotnull("_record._misshapen"),
        "bad_supplier_id": F.expr(invalid_id_template.format("supplier_id")),
        "bad_product_id": F.expr(invalid_id_template.format("product_id")),
        "bad_unit_cost": F.isnull("unit_cost"),
        "bad_effective_date": F.isnull("effective_date"),
    }
    return with_reject_reason(typed_df, rules).drop("_index", "_record")


def split_price_lines(validated_df: DataFrame) -> Split:
    """Split validated lines into prices and rejected lines with their file name and line number."""
    accepted_df, rejected_df = split_by_reason(validated_df)
    return Split(
        accepted_df.select("file_name", "modified_at", *_FIELDS),
        rejected_df.select("file_name", "line_number", "line", "reason"),
    )


def parse_prices(files_df: DataFrame, pattern: str = PRICE_FILE_PATTERN) -> DataFrame:
    """Return the valid price lines from files matching ``pattern``, without deduplicating."""
    return split_price_lines(validate_price_lines(files_df, pattern)).accepted
