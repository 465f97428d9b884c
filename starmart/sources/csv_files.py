"""Read CSV exports and write rejected rows. A path may be one file or a directory of part files, each with a header."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from csv import reader as split_fields
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    bool_or,
    coalesce,
    col,
    concat,
    decode,
    explode,
    expr,
    from_csv,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    split,
    try_to_date,
    when,
)

from starmart.errors import HeaderMismatch, LoadError
from starmart.functions.csv_text import is_complete_record
from starmart.functions.text import blank_to_null
from starmart.model.table import Table, as_ddl
from starmart.runtime import files
from starmart.runtime.threads import run_concurrently
from starmart.sources.csv_records import (
    assemble_records,
    assemble_single_line_records,
    strip_carriage_return,
)
from starmart.sources.screening import screen_text

ISO_DATE = "yyyy-MM-dd"
_WIDE_DECIMAL_TYPE = "decimal(38,18)"


@dataclass(frozen=True)
class CsvFormat:
    """The CSV dialect of an export. Quotes are escaped by doubling, and empty fields are read as null.

    ``trim`` lists the columns to strip of spaces. ``multiline`` allows line breaks in quoted fields.
    When it is disabled, a line with an unclosed quote is malformed.
    """

    separator: str = ","
    quote: str = '"'
    encoding: str = "UTF-8"
    date_format: str = ISO_DATE
    header: bool = True
    multiline: bool = True
    trim: Collection[str] = ()

    @property
    def is_wide(self) -> bool:
        """Whether a newline is encoded as multiple bytes, as in UTF-16. Such files are read fully into memory."""
        return "\n".encode(self.encoding) != b"\n"

    @property
    def options(self) -> dict[str, object]:
        return {
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.quote,
            "charToEscapeQuoteEscaping": self.quote,
            "encoding": self.encoding,
            "dateFormat": self.date_format,
            "header": self.header,
            "multiLine": self.multiline or self.is_wide,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


STANDARD_CSV = CsvFormat()


def read_export(
    spark: SparkSession, path: str, table: Table, csv: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Read and validate one export, matching its columns to the table schema by name.

    All part files are checked before anything is written. A missing column or inconsistent headers raise
    ``HeaderMismatch``, and stray quotes that would merge rows raise ``LoadError``. The raw text of a record with
    invalid quoting or the wrong number of fields is preserved in ``line_text``.
    """
    raw_df = _read_text(spark, path, table, csv)
    raw_df = raw_df.withColumns(
        {name: blank_to_null(name) for name in csv.trim if name in table.types}
    )
    if csv.date_format != ISO_DATE:
        date_columns = [name for name, dtype in table.types.items() if dtype == "date"]
        raw_df = raw_df.withColumns(
            {
                name: coalesce(try_to_date(name, csv.date_format).cast("string"), name)
                for name in date_columns
            }
        )
    return screen_text(raw_df, table, malformed=col("line_text").isNotNull())


def read_exports(
    spark: SparkSession,
    folder: str,
    tables: Iterable[Table],
    suffix: str = "",
    csv: CsvFormat = STANDARD_CSV,
) -> dict[Table, DataFrame]:
    """Read and validate ``<table><suffix>.csv`` for each table, trying its staging name and then its source name."""
    tables = list(tables)
    file_names = files.list_child_names(spark, folder)

    def read_table(table: Table) -> DataFrame:
        for name in (f"{table.name}{suffix}.csv", f"{table.source_name}{suffix}.csv"):
            if name in file_names:
                return read_export(spark, f"{folder}/{name}", table, csv)
        raise LoadError(f"{folder} has no export {table.name}{suffix}.csv.")

    return dict(
        zip(
            tables,
            run_concurrently(spark, (partial(read_table, table) for table in tables)),
        )
    )


def read_inferred_export(
    spark: SparkSession, path: str, table: Table, csv: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Read an export with values in any format Spark recognises, failing if one does not fit its declared type.

    The format is inferred per value, because column-level inference could choose a double and lose precision on
    large ids. String columns are left unchanged, even if they look numeric.
    """
    record_check = assert_true(
        isnull("line_text"), concat(lit("Malformed line: "), "line_text")
    ).isNull()
    raw_df = _read_text(spark, path, table, csv).filter(record_check)
    return raw_df.select(
        *(_strict_cast(name, dtype, csv) for name, dtype in table.types.items())
    )


def read_csv(
    spark: SparkSession, path: str | list[str], ddl: str, csv: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any record that does not match it."""
    return (
        spark.read.schema(ddl)
        .options(**csv.options, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def write_csv(
    df: DataFrame, path: str, csv: CsvFormat = STANDARD_CSV, mode: str = "overwrite"
) -> None:
    """Write a directory of CSV part files with Unix line endings, leaving values unchanged."""
    df.write.options(**csv.options, lineSep="\n").csv(path, mode=mode)


def _read_text(
    spark: SparkSession, path: str, table: Table, csv: CsvFormat
) -> DataFrame:
    """Read columns as strings, plus ``line_text`` for malformed records. Files are always split across tasks."""
    header, has_incomplete_lines = _inspect_files(spark, path, table, csv)
    column_names = (
        _parse_header(header, path, table, csv) if csv.header else table.columns
    )
    schema = as_ddl((name, "string") for name in [*column_names, "line_text"])
    options = csv.options | {
        "multiLine": False,
        "columnPruning": False,
        "columnNameOfCorruptRecord": "line_text",
    }
    if not (has_incomplete_lines or csv.is_wide):
        return (
            spark.read.schema(schema)
            .options(**options)
            .csv(path)
            .select(*table.columns, "line_text")
        )

    lines = _read_lines(spark, path, csv, line_end="\n")
    records = (
        assemble_records(lines, csv.separator, csv.quote)
        if csv.multiline
        else assemble_single_line_records(lines)
    )
    text = strip_carriage_return("text")
    records = records.filter(
        (F.trim(text) != "") & ~(col("opens_file") & text.eqNullSafe(header))
    )
    values = from_csv(text, schema, options | {"encoding": "UTF-8"})
    parsed_df = records.select(text.alias("_record"), inline(array(values)))
    is_well_formed = isnull("line_text") & is_complete_record(
        col("_record"), csv.separator, csv.quote
    )
    return parsed_df.select(
        *table.columns, when(~is_well_formed, col("_record")).alias("line_text")
    )


def _inspect_files(
    spark: SparkSession, path: str, table: Table, csv: CsvFormat
) -> tuple[str | None, bool]:
    """Check that all part files share a header. Return it and whether any line is an incomplete record."""
    text = col("text")
    lines = _read_lines(spark, path, csv).filter(text != "")
    header = (
        (lines.filter("split = 0").select("text").first() or [""])[0]
        if csv.header
        else None
    )
    is_incomplete = text.contains(csv.quote) & ~is_complete_record(
        text, csv.separator, csv.quote
    )
    has_header_mismatch = ~F.min("line").eqNullSafe(
        F.min(when(text == header, col("line")))
    )
    file_checks = lines.groupBy(expr("if(split = 0, file, NULL) AS part")).agg(
        has_header_mismatch.alias("starts_otherwise"),
        bool_or(is_incomplete).alias("broken"),
    )
    mismatched_file = F.max(
        when(col("starts_otherwise") & lit(csv.header), col("part"))
    )
    mismatched_file, has_incomplete_lines = file_checks.agg(
        mismatched_file, bool_or("broken")
    ).first()
    if mismatched_file:
        _parse_header(header, path, table, csv)
        raise HeaderMismatch(
            f"{mismatched_file} does not start with the header of the other parts, {header!r}."
        )
    return header, bool(has_incomplete_lines)


def _read_lines(
    spark: SparkSession, path: str, csv: CsvFormat, line_end: str | None = None
) -> DataFrame:
    """Read each line's decoded ``text`` and position. Without ``line_end``, split on CRLF, CR or LF."""
    text = (
        col("value")
        if csv.encoding == "UTF-8"
        else decode(col("value").cast("binary"), csv.encoding)
    )
    if csv.is_wide:
        text = explode(split(text, line_end or "\r\n|\r|\n"))
    lines = spark.read.text(path, wholetext=csv.is_wide, lineSep=line_end).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        text.alias("text"),
    )
    return lines.withColumn("line", monotonically_increasing_id())


def _parse_header(header: str, path: str, table: Table, csv: CsvFormat) -> list[str]:
    """Validate the header and return its column names, with numbered placeholders for unused columns."""
    column_names = next(
        split_fields([header], delimiter=csv.separator, quotechar=csv.quote)
    )
    missing_columns = [name for name in table.columns if name not in column_names]
    if missing_columns:
        raise HeaderMismatch(
            f"{path} lacks the column(s) {', '.join(missing_columns)} of {table}."
        )
    names_by_index = {column_names.index(name): name for name in table.columns}
    return [
        names_by_index.get(index, f"_unused_{index}")
        for index in range(len(column_names))
    ]


def _strict_cast(name: str, sql_type: str, csv: CsvFormat) -> Column:
    text = col(name)
    if sql_type == "string":
        return text
    if sql_type == "date":
        value = coalesce(try_to_date(text, csv.date_format), text.try_cast("date"))
    else:
        decimal = text.try_cast(_WIDE_DECIMAL_TYPE)
        value = when(
            decimal.try_cast(sql_type).cast(_WIDE_DECIMAL_TYPE) == decimal,
            decimal.try_cast(sql_type),
        )
    error_message = concat(lit(f"Unreadable {name}: "), text)
    return (
        when(text.isNull() | value.isNotNull(), value)
        .otherwise(raise_error(error_message))
        .alias(name)
    )
