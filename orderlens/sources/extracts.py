"""Parse raw lines of monthly CSV export files into typed order lines.

Input rows are ``(file_id, line_no, text)``: line 1 of each file is its
header and the other lines are data. Files may order their columns
differently, add columns or lack one, so each data line is bound by its own
file's header. A data line is good when its header names all 21 source
columns and it has as many fields as the header; every other non-blank data
line is quarantined with its file, line number and text.

The CSV split is one regular expression evaluated by the JVM: a field is a
run of characters other than comma and quote, or quoted segments, so a comma
inside quotes never splits. Possessive quantifiers keep it linear. Headers
are reduced to one small row per file (the position of each source column),
which is joined to the data lines on ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.csv_files import SOURCE_COLUMNS, type_order_line_fields
from orderlens.tables import ORDER_LINE_COLUMNS

# Every field starts with a comma; the first one gets its comma before splitting.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'

TYPED_COLUMNS = ["file_id", "line_no"] + ORDER_LINE_COLUMNS


def strip_carriage_return(text: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(text, "\r\\z", "")


def split_fields(text: Column) -> Column:
    """The raw CSV fields of a line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A quoted field loses its outer quotes and each doubled quote becomes one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def header_names(header: Column) -> Column:
    """The column names of a header line."""
    return F.transform(split_fields(strip_carriage_return(header)), unquote)


def header_positions(header_lines: DataFrame, *more: str) -> DataFrame:
    """One row per file: its field count and the 1-based position of each source column (0 if absent)."""
    names = header_names(F.col("text"))
    return header_lines.select(
        "file_id",
        *more,
        F.size(names).alias("_header_size"),
        *[F.array_position(names, F.lit(c)).cast("int").alias(f"_pos{i}")
          for i, c in enumerate(SOURCE_COLUMNS)],
    )


def bind_fields(data: DataFrame) -> DataFrame:
    """Parse data lines that carry the positions of their file's header.

    Returns the typed columns of every non-blank line, whether it is ``quarantined``, and
    the ``text`` of those that are.
    """
    split = data.withColumn("_line", strip_carriage_return(F.col("text"))).where(F.col("_line") != "").withColumn(
        "_fields", split_fields(F.col("_line")))
    has_all = F.lit(True)
    for i in range(len(SOURCE_COLUMNS)):
        has_all = has_all & (F.col(f"_pos{i}") > 0)
    good = F.coalesce(has_all & (F.size("_fields") == F.col("_header_size")), F.lit(False))

    fields = {
        name: unquote(F.try_element_at(F.col("_fields"), F.when(F.col(f"_pos{i}") > 0, F.col(f"_pos{i}"))))
        for i, name in enumerate(ORDER_LINE_COLUMNS)
    }
    return split.withColumn("quarantined", ~good).select(
        "file_id", "line_no", *type_order_line_fields(fields),
        F.when(F.col("quarantined"), F.col("text")).alias("text"), "quarantined",
    )


def parsed_lines(lines: DataFrame, earlier_headers: DataFrame | None = None) -> DataFrame:
    """All non-blank data lines, parsed once: good and quarantined ones in one table.

    ``earlier_headers`` holds header lines ``(file_id, line_no, text)`` seen
    before, for data lines whose file header arrived in an earlier batch.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_id", "line_no", "text")
    if earlier_headers is not None:
        headers = headers.unionByName(earlier_headers.select("file_id", "line_no", "text")).distinct()
    data = lines.where(F.col("line_no") > 1).select("file_id", "line_no", "text")
    return bind_fields(data.join(header_positions(headers), "file_id", "left"))


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("quarantined")).select(TYPED_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("quarantined")).select("file_id", "line_no", "text")


def parse_extract_lines(lines: DataFrame, earlier_headers: DataFrame | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """Split export lines into typed good lines and quarantined bad lines.

    Returns ``(typed, quarantined)``; blank data lines are in neither.
    """
    parsed = parsed_lines(lines, earlier_headers)
    return good_lines(parsed), bad_lines(parsed)


def load_order_extracts(lines: DataFrame) -> DataFrame:
    """Typed order lines of all good export lines; re-sent files stay as separate rows."""
    return good_lines(parsed_lines(lines))


def quarantined_extract_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed, with their file, line number and text."""
    return bad_lines(parsed_lines(lines))


def write_parsed(parsed: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write parsed lines as Parquet and return the table as written.

    The text is parsed once: good lines go to ``quarantined=false`` in the folder and the
    others to ``quarantined=true``.
    """
    parsed.write.mode(mode).partitionBy("quarantined").parquet(folder)
    return parsed.sparkSession.read.schema(parsed.schema).parquet(folder)


def current_order_lines(typed: DataFrame) -> DataFrame:
    """The newest version of every order line, from all export files.

    Lines with the same row id are versions of one order line; the one in the highest file,
    and there in the highest line, replaces the others as a whole. A line without a row id is
    an order line of its own, keyed by its place, so such lines don't meet in one group.
    """
    own_place = [F.when(F.col("row_id").isNull(), F.col(c)).alias(f"_{c}") for c in ("file_id", "line_no")]
    newest = typed.groupBy("row_id", *own_place).agg(F.max(F.struct(
        "file_id", "line_no", *[c for c in ORDER_LINE_COLUMNS if c != "row_id"])).alias("_newest"))
    return newest.select("row_id", "_newest.*").select(TYPED_COLUMNS)
