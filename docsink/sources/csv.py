"""Parse CSV into typed columns, with a reject reason for every invalid record.

Spark's CSV reader repairs stray quotes and validates only the columns that a query selects.
The loader must be exact about which records it rejects, so this module splits them by regex.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    get,
    left,
    length,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    trim,
    when,
)

from docsink.errors import LoadRefused
from docsink.functions.columns import evaluate_once
from docsink.functions.json_text import json_kind
from docsink.functions.timestamps import parse_time
from docsink.operators.ordering import RowOrder, with_offset
from docsink.sources.fields import Field, cast_or_reject
from docsink.sources.files import LINE_ORDER, read_lines
from docsink.storage import materialize

RECORD_ORDER = RowOrder("file_path", "record_no")

_LARGE_FILE_BYTES = 1024**2
_INTEGER_PATTERN = r"\A-?\d++\z"
_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


@dataclass(frozen=True)
class Dialect:
    """CSV format options.

    Attributes:
        escape: Character that escapes a quote inside a quoted field; by default another quote. Any
            other escape character also escapes itself inside quotes, and is literal outside them.
        trim_if_not_quoted: Trim a field's leading and trailing spaces, outside its quotes if any.
        allow_extra_columns: Ignore fields beyond the declared ones, if their quoting is valid.
        allow_optional_columns: Treat missing trailing fields as null.
    """

    delimiter: str = ","
    quote: str = '"'
    header_lines: int = 1
    true_values: Sequence[str] = ("1",)
    false_values: Sequence[str] = ("0",)
    escape: str | None = None
    trim_if_not_quoted: bool = False
    allow_extra_columns: bool = False
    allow_optional_columns: bool = False

    def __post_init__(self) -> None:
        chars = [
            self.delimiter,
            self.quote,
            *([] if self.doubles_quotes else [self.escape]),
        ]
        chars += [" "] * self.trim_if_not_quoted
        if any(len(char) != 1 for char in chars) or len(set(chars)) < len(chars):
            raise LoadRefused(
                "dialect",
                "delimiter, quote, escape and padding must be distinct single characters",
            )

    @property
    def doubles_quotes(self) -> bool:
        """Whether quotes are escaped by doubling them."""
        return self.escape in (None, self.quote)


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field],
    multiline: bool = False,
    **dialect,
) -> DataFrame:
    """Read and parse the CSV files at ``path``; ``dialect`` takes :class:`Dialect` options.

    Set ``multiline`` only if quoted fields contain line breaks, since it requires a shuffle.
    """
    parse = parse_csv_records if multiline else parse_csv_lines
    csv_dialect = Dialect(**dialect)
    return parse(read_lines(spark, path), fields, csv_dialect)


def parse_csv_lines(
    lines: DataFrame, fields: Sequence[Field], dialect: Dialect = Dialect()
) -> DataFrame:
    """Add ``reject_reason`` and the typed fields to rows that have ``line_no`` and ``raw_line``.

    Headers and empty lines are skipped. The reason is 'quoting', 'field_count' or 'bad_value'.
    An empty field is null, whether quoted or not.
    """
    is_data = (col("line_no") > dialect.header_lines) & ~_is_empty(col("raw_line"))
    return _parse_records(lines.where(is_data), fields, dialect)


def parse_csv_records(
    lines: DataFrame, fields: Sequence[Field], dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse records like :func:`parse_csv_files`, but from numbered lines, for files of any size.

    A line starts a record if an even number of quotes precedes it in its file. Quotes are counted
    per block, and no more than one record's lines are ever aggregated into a single row.
    """
    line, file_key = col("raw_line"), ["file_path"]
    n_quotes = regexp_count(
        regexp_replace(line, _escape_sequence_pattern(dialect), ""),
        lit(_regex_escape(dialect.quote)),
    )
    blocks_df = lines.withColumn("_block", LINE_ORDER.block())
    quotes_df = with_offset(
        blocks_df, "_quotes", n_quotes, file_key, "_block", ["line_no"]
    )
    starts_record = (col("_quotes") % 2 == 0).cast("int")
    offsets_df = with_offset(
        quotes_df, "_opened", starts_record, file_key, "_block", ["line_no"]
    )
    text = array_join(
        sort_array(collect_list(struct("line_no", line)))["raw_line"], "\n"
    )
    records_df = offsets_df.groupBy(
        *file_key, (col("_opened") + starts_record).alias("_number")
    ).agg(F.min("_block").alias("_block"), text.alias("raw_line"))
    is_data = (col("_number") > dialect.header_lines) & ~_is_empty(line)
    data_df = materialize(records_df.where(is_data), "records")
    numbered_df = with_offset(
        data_df, "_before", lit(1), file_key, "_block", ["_number"]
    )
    numbered_df = numbered_df.select(
        *file_key, (col("_before") + 1).alias("record_no"), line
    )
    return _parse_records(
        numbered_df.repartition(*RECORD_ORDER.columns), fields, dialect
    )


def parse_csv_files(
    files_df: DataFrame, fields: Sequence[Field], dialect: Dialect = Dialect()
) -> DataFrame:
    """Split each ``file_text`` into records and parse them as :func:`parse_csv_lines` does.

    A record ends at a line break outside of quotes. ``record_no`` numbers a file's data records
    from 1, and ``raw_line`` is the record's text. Parsing fields dominates the cost, so the records
    of large files are repartitioned across tasks first; those of small files are not shuffled.
    """
    is_large = octet_length("file_text") > _LARGE_FILE_BYTES
    repartitioned_df = _split_records(files_df.where(is_large), dialect).repartition(
        *RECORD_ORDER.columns
    )
    records_df = _split_records(files_df.where(~is_large), dialect).union(
        repartitioned_df
    )
    return _parse_records(records_df, fields, dialect)


def _split_records(files_df: DataFrame, dialect: Dialect) -> DataFrame:
    quote = _regex_escape(dialect.quote)
    escape = _regex_escape(dialect.escape or dialect.quote)
    escape_branch = (
        ""
        if dialect.doubles_quotes
        else f"|{_escape_sequence_pattern(dialect)}|{escape}"
    )
    quoted = f"{quote}(?:[^{quote}{escape}]++{escape_branch})*+{quote}?"
    record_pattern = (
        rf"\G((?:[^{quote}{escape}\n]++{escape_branch}|{quoted})*+)(?:\n|\z)"
    )
    data_records = F.filter(
        regexp_extract_all("file_text", lit(record_pattern), 1),
        lambda text, i: (i >= dialect.header_lines) & ~_is_empty(text),
    )
    return (
        files_df.select("*", posexplode(data_records).alias("record_no", "raw_line"))
        .withColumn("record_no", col("record_no").cast("long") + 1)
        .drop("file_text")
    )


def _parse_records(
    df: DataFrame, fields: Sequence[Field], dialect: Dialect
) -> DataFrame:
    line = col("raw_line")
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    tokenized_df = evaluate_once(
        evaluate_once(df, "_text", text), "_cells", _cells(dialect)
    )
    cells, n_cells = col("_cells"), size("_cells")
    too_many = lit(not dialect.allow_extra_columns) & (n_cells > len(fields))
    too_few = lit(not dialect.allow_optional_columns) & (n_cells < len(fields))
    parse_error = when(cells.isNull(), "quoting").when(
        too_many | too_few, "field_count"
    )
    contents = array(
        *[_unquote_cell(get(cells, i), dialect) for i in range(len(fields))]
    )
    tokenized_df = evaluate_once(tokenized_df, "_contents", contents)
    raw_cols = {
        f.name: nullif(col("_contents")[i], lit("")) for i, f in enumerate(fields)
    }
    typed_cols = {
        field.name: _typed(raw_cols[field.name], field, dialect) for field in fields
    }
    return cast_or_reject(tokenized_df, df.columns, parse_error, raw_cols, typed_cols)


def _cells(dialect: Dialect) -> Column:
    """Split a record into fields, keeping opening quotes; return null if quoting is malformed."""
    text = col("_text")
    quote = _regex_escape(dialect.quote)
    delimiter = _regex_escape(dialect.delimiter)
    escape = _regex_escape(dialect.escape or dialect.quote)
    escaped = (
        quote * 2
        if dialect.doubles_quotes
        else f"{_escape_sequence_pattern(dialect)}|{escape}"
    )
    quoted = f"{quote}(?:[^{quote}{escape}]++|{escaped})*+"
    unquoted = f"[^{quote}{delimiter}]*+"
    padding = " *+" if dialect.trim_if_not_quoted else ""
    record_pattern = (
        rf"\A(?:{padding}(?:{quoted}{quote}{padding}|{unquoted}){delimiter})*+\z"
    )
    cell_pattern = rf"\G{padding}({quoted}|{unquoted}){quote}?+{padding}{delimiter}"
    terminated = concat(text, lit(dialect.delimiter))
    return when(~text.contains(dialect.quote), split(text, delimiter)).when(
        terminated.rlike(record_pattern),
        regexp_extract_all(terminated, lit(cell_pattern), 1),
    )


def _unquote_cell(cell: Column, dialect: Dialect) -> Column:
    """Unquote and unescape a field returned by :func:`_cells`."""
    content = substr(cell, lit(2))
    if dialect.doubles_quotes:
        unescaped = replace(content, lit(dialect.quote * 2), lit(dialect.quote))
    else:
        escape = _regex_escape(dialect.escape)
        quote = _regex_escape(dialect.quote)
        unescaped = regexp_replace(content, f"{escape}([{quote}{escape}])", "$1")
    unquoted = trim(cell) if dialect.trim_if_not_quoted else cell
    return when(cell.startswith(dialect.quote), unescaped).otherwise(unquoted)


def _escape_sequence_pattern(dialect: Dialect) -> str:
    """Return a regex that matches an escaped quote or escape character."""
    escape = _regex_escape(dialect.escape or dialect.quote)
    return f"{escape}[{_regex_escape(dialect.quote)}{escape}]"


def _typed(cell: Column, field: Field, dialect: Dialect) -> Column:
    if field.type == "long":
        return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("long"))
    if field.type == "double":
        number = cell.try_cast("double")
        return when(
            cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if field.type == "boolean":
        is_true = cell.isin(*dialect.true_values)
        return when(is_true | cell.isin(*dialect.false_values), is_true)
    if field.type == "timestamp":
        return parse_time(cell, field.format, field.time_zone)
    return when(json_kind(cell) != "invalid", cell) if field.type == "json" else cell


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _regex_escape(character: str) -> str:
    return character if character.isalnum() else "\\" + character
