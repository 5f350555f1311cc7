"""Read and write standard CSV: comma-delimited, double-quoted, quotes escaped by doubling, empty fields as null."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registry_mart.functions.text import matches_fully, null_if_empty
from registry_mart.operators.relational import select_rename

# Spark's defaults would escape quotes with a backslash and trim values when writing.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the size of each output file.
ROWS_PER_FILE = 1_000_000

# Possessive quantifiers avoid backtracking on long fields. Only a quote at the start of a field is an opening quote.
QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'("{QUOTED_CONTENT_PATTERN}"|[^,]*+),'
UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT_PATTERN}'
)


def csv_scan(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    optional: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header row into string columns, one for each ``{column: header}`` entry.

    Headers are matched case-insensitively and in any order. A missing header raises an error unless its
    column is ``optional``, in which case the column is omitted. All files under ``path`` must have the same
    header; the read fails on a mismatch, where Spark's default would silently misalign the columns.

    By default each non-blank line is a row, so a stray quote affects only its own line and large files are
    splittable. With ``multiline``, quoted fields may contain line breaks. Each file is then read by one task,
    and an improperly closed quote raises an error, since it would pull the following lines into the field.
    """
    reader = spark.read.options(**CSV_OPTIONS, header=True, enforceSchema=False)
    if multiline:
        _require_closed_quotes(spark, path)
        reader = reader.options(multiLine=True, unescapedQuoteHandling="RAISE_ERROR")
    raw_df = reader.csv(path)
    column_indices = _find_headers(path, raw_df.columns, headers, optional)
    return select_rename(
        raw_df,
        {column: raw_df.columns[index] for column, index in column_indices.items()},
    )


def read_csv_lines(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Like :func:`csv_scan`, but return a row for every ``line`` of every ``file``, for reconciliation.

    The ``kind`` column is ``header``, ``blank``, ``broken`` (the line has an unclosed quote) or ``data``.
    """
    line = F.col("line")
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    is_blank = matches_fully(line, r"[\x00-\x20]*+")
    header_line, file_headers = lines_df.filter(~is_blank).select(
        line, F.transform(split_fields(line), unquoted)
    ).first() or ("", [])
    column_indices = _find_headers(path, file_headers, headers, optional)
    kind = (
        F.when(is_blank, "blank")
        .when(line == header_line, "header")
        .when(_has_unclosed_quote(line), "broken")
    )
    values = F.when(
        line.contains('"'), F.transform(split_fields(line), unquoted)
    ).otherwise(F.split(line, ","))
    # The generator stops Spark from duplicating the parsing expression for each column reference in downstream filters.
    parsed = F.inline(
        F.array(F.struct(kind.otherwise("data").alias("kind"), values.alias("values")))
    )
    columns = (
        null_if_empty(F.get("values", index)).alias(column)
        for column, index in column_indices.items()
    )
    return lines_df.select("file", "line", parsed).select(
        "file", "line", "kind", *columns
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def csv_sink(df: DataFrame, path: str, header: bool = False) -> None:
    """Overwrite ``path`` with a directory of CSV files. Sort order is preserved across files ordered by name."""
    writer = df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, header=header, lineSep="\n")


def read_report(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read a directory written by :func:`csv_sink`."""
    # Set lineSep explicitly: auto-detection would mistake a carriage return in the first value for the separator.
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema, header=header, multiLine=True, lineSep="\n", mode="FAILFAST"
    )


def _find_headers(
    path: str,
    file_headers: Sequence[str],
    headers: Mapping[str, str],
    optional: Collection[str],
) -> dict[str, int]:
    header_indices = {
        header.lower(): index for index, header in enumerate(file_headers)
    }
    column_indices = {
        column: header_indices[header.lower()]
        for column, header in headers.items()
        if header.lower() in header_indices
    }
    missing = [
        header
        for column, header in headers.items()
        if column not in column_indices and column not in optional
    ]
    if missing:
        raise ValueError(f"{path} lacks the headers {missing}")
    return column_indices


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & matches_fully(line, UNCLOSED_QUOTE_PATTERN)


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Raise if a file ends inside a quoted field, which Spark's parser silently accepts.

    Most lines containing a quote set the parser state (inside or outside a quoted field) regardless of the
    previous state. The rest, such as a lone quote, toggle it. A file's final state therefore follows from its
    last state-setting line and the parity of the toggles after it.
    """
    line = F.col("value")
    unclosed_from_outside = _has_unclosed_quote(line)
    unclosed_from_inside = _has_unclosed_quote(F.concat(F.lit('"'), line))
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    )
    quoted_lines_df = (
        spark.read.text(path).filter(line.contains('"')).select("value", "_metadata")
    )
    transitions_df = quoted_lines_df.withColumns(
        {
            "place": position,
            "opens": unclosed_from_outside,
            "settles": unclosed_from_outside == unclosed_from_inside,
        }
    )
    file_summary_df = transitions_df.groupBy("_metadata.file_path").agg(
        F.max(F.when(F.col("settles"), F.struct("place", "opens"))).alias("last"),
        F.collect_list(
            F.when(F.col("opens") & ~F.col("settles"), F.col("place"))
        ).alias("swaps"),
    )
    toggle_count = F.size(
        F.filter(
            "swaps", lambda toggle: F.isnull("last") | (toggle > F.col("last.place"))
        )
    )
    malformed_file = file_summary_df.filter(
        (toggle_count + F.zeroifnull(F.col("last.opens").cast("int"))) % 2 == 1
    ).first()
    if malformed_file:
        raise ValueError(f"{malformed_file.file_path} ends inside a quoted field")
