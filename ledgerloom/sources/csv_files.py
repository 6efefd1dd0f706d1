"""Read CSV files of any size in parallel splits, without dropping or misaligning records.

Spark's CSV parser either reads a file in one task or mishandles quoted line breaks, and it repairs malformed quoting
heuristically. This module instead reads files once, line by line, into a table of fields. It then uses the few
lines that open or close a quote to reassemble multiline records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.functions.text import (
    parse_csv_fields,
    has_unclosed_quote,
    is_csv_record,
)
from ledgerloom.operators.cleaning import with_pushdown_barrier
from ledgerloom.operators.ordered import prepare_ordered_scan
from ledgerloom.sources.scratch import materialize, materialize_summary

# A quote spanning more lines than this fails the job as unclosed, before a single task has to buffer them all.
MAX_RECORD_LINES = 100_000

_LINE_KEY = ["file", "line_no"]


class MalformedCsvError(ValueError):
    """Raised when a file has no header or has an unclosed quote."""


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into one string column per header field.

    Lines may end in LF or CRLF, and blank lines are skipped. Short records are padded with nulls. A quote within an
    unquoted field, as in `12" pipe`, is a literal. An unclosed quote, text after a closing quote or a record with more
    fields than the header fails the job with the file name and line number.
    """
    text_df = spark.read.text(path, lineSep="\n")
    header = _read_header(text_df, path)
    field_cols = [f"cell_{i}" for i in range(len(header))]
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("text"),
    )
    lines_df = _materialize_lines(
        _parsed(lines_df, field_cols).withColumns(_quote_flags()), field_cols
    )
    splits_df = materialize_summary(_split_offsets(lines_df), "csv-splits")
    records_df = lines_df.join(splits_df, ["file", "split"]).withColumn(
        "line_no", col("number") + col("shift")
    )
    if not splits_df.filter("has_open_quote").isEmpty():
        records_df = _merge_multiline_records(records_df, field_cols)
    return _validate_records(records_df, header, field_cols).toDF(
        *_column_names(header)
    )


def _read_header(text_df: DataFrame, path: str) -> list[str]:
    line = col("value")
    header_row = (
        text_df.filter(~_is_blank(line))
        .select(parse_csv_fields(_strip_carriage_return(line), loose=True))
        .first()
    )
    if not header_row or not header_row[0]:
        raise MalformedCsvError(f"{path} has no readable header")
    return header_row[0]


def _column_names(header: list[str]) -> list[str]:
    """Return the header names, suffixing empty or duplicate (case-insensitive) names with their index."""
    lowercased = [name.lower() for name in header]
    return [
        name if name and lowercased.index(name.lower()) == i else f"{name}_{i}"
        for i, name in enumerate(header)
    ]


def _is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r")) == ""


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _parsed(records_df: DataFrame, field_cols: list[str]) -> DataFrame:
    """Parse `text` into `field_cols` and add `width`: the field count, or null if it is not a complete record."""
    fields = parse_csv_fields(_strip_carriage_return(col("text")), loose=True)
    field_exprs = {name: get("fields", i) for i, name in enumerate(field_cols)}
    fields_df = with_pushdown_barrier(records_df.withColumn("fields", fields), "fields")
    return fields_df.withColumns({"width": array_size("fields"), **field_exprs}).drop(
        "fields"
    )


def _quote_flags() -> dict[str, Column]:
    """Return flags for whether a line is blank, `opens` a quote if none is open, and `closes` one if it is."""
    line = col("text")
    return {
        "is_blank": _is_blank(line),
        "opens": isnull("width") & has_unclosed_quote(line),
        "closes": line.contains('"')
        & is_csv_record(concat(lit('"'), _strip_carriage_return(line)), loose=True),
    }


def _materialize_lines(lines_df: DataFrame, field_cols: list[str]) -> DataFrame:
    """Materialize lines to a scratch table. To save space, `text` is rebuilt from its fields where possible."""
    text = col("text")
    is_reconstructible = (col("width") == len(field_cols)) & ~text.contains('"')
    line_ending = when(text.endswith("\r"), "\r").otherwise("")
    compact_df = lines_df.withColumns(
        {"text": when(is_reconstructible, None).otherwise(text), "ending": line_ending}
    )
    stored_df = materialize(compact_df, "csv", compact=True)
    return stored_df.withColumn(
        "text", coalesce(text, concat(concat_ws(",", *field_cols), "ending"))
    ).drop("ending")


def _split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset (`shift`) from row IDs to file line numbers, and the file's `header_no`."""
    split_stats_df = lines_df.groupBy("file", "split").agg(
        count("*").alias("lines"),
        F.max("number").alias("last"),
        F.min(when(~col("is_blank"), col("number"))).alias("first_filled"),
        bool_or("opens").alias("has_open_quote"),
    )
    file_window = Window.partitionBy("file")
    offsets_df = split_stats_df.withColumn(
        "shift", F.sum("lines").over(file_window.orderBy("split")) - col("last")
    )
    header_no = F.min(col("first_filled") + col("shift")).over(file_window)
    return offsets_df.select(
        "file", "split", "shift", header_no.alias("header_no"), "has_open_quote"
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` line of each multiline record; `last` is null if its quote is never closed.

    A line that only opens or only closes a quote sets the quote state. A line that can do both toggles it.
    """
    scan = prepare_ordered_scan(
        lines_df.filter("opens OR closes").select(*_LINE_KEY, "opens", "closes"),
        ["line_no"],
        ["file"],
    )
    toggle = (col("opens") & col("closes")).cast("int")
    toggle_count = col("flips")
    known_state = when(toggle == 0, col("opens").cast("int") + toggle_count)
    was_open = (zeroifnull("known_before") + toggle_count - toggle) % 2 == 1
    is_open = when(toggle == 0, col("opens")).otherwise(~was_open)
    states = scan.with_running_totals(flips=toggle).with_previous(
        known_before=known_state
    )
    starts_df = (
        states.with_next(last=when(~is_open, col("line_no")))
        .rows()
        .filter(is_open & ~was_open)
    )
    return starts_df.select("file", col("line_no").alias("first"), "last")


def _merge_multiline_records(lines_df: DataFrame, field_cols: list[str]) -> DataFrame:
    spans_df = materialize(_find_multiline_spans(lines_df), "csv-spans")
    unclosed = (
        spans_df.filter(f"last IS NULL OR last - first > {MAX_RECORD_LINES}")
        .orderBy("file", "first")
        .first()
    )
    if unclosed:
        raise MalformedCsvError(
            f"Line {unclosed['first']} of {unclosed.file} has an unclosed quote"
        )
    span_lines_df = spans_df.select(
        "file", "first", explode(sequence("first", "last")).alias("line_no")
    )
    text = array_join(
        sort_array(collect_list(struct("line_no", "text"))).getField("text"), "\n"
    )
    merged_df = (
        lines_df.join(span_lines_df, _LINE_KEY)
        .groupBy("file", "header_no", "first")
        .agg(text.alias("text"))
    )
    parsed_df = (
        _parsed(merged_df, field_cols)
        .withColumnRenamed("first", "line_no")
        .withColumn("is_blank", lit(False))
    )
    return (
        lines_df.join(span_lines_df, _LINE_KEY, "anti")
        .select(parsed_df.columns)
        .union(parsed_df)
    )


def _validate_records(
    records_df: DataFrame, header: list[str], field_cols: list[str]
) -> DataFrame:
    """Select `field_cols`, skipping blank lines and headers. A malformed record raises an error when read."""

    def raise_line_error(reason: str) -> Column:
        return raise_error(format_string(f"Line %d of %s {reason}", "line_no", "file"))

    is_header = col("line_no") == col("header_no")
    is_data = (
        when(col("is_blank"), False)
        .when(
            isnull("width"),
            raise_line_error("has broken quoting or a stray carriage return"),
        )
        .when(
            col("width") > len(header),
            raise_line_error("has more fields than its header"),
        )
        .when(
            is_header & (array(*field_cols) != lit(header)),
            raise_line_error("is not the header of the other files"),
        )
        .otherwise(~is_header)
    )
    # Use a generator to block predicate pushdown: Spark would push a filter, and later ones, below the multiline merge.
    return records_df.select(inline(when(is_data, array(struct(*field_cols)))))
