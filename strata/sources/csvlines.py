"""Landed CSV files held as rows of (file_path, line_no, line), each file with its own header.

Each data line is split with Spark's CSV parser (``from_csv``: comma separator,
double-quote quoting, a doubled quote inside quotes is one quote, empty and
quoted-empty fields are null, other text kept as written).  Columns are matched
by name against the header of the line's own file, so files whose headers
differ (an added column) combine correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.frames import evaluate_once

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line as an array; missing fields are null."""
    parsed = F.from_csv(line, ", ".join(f"_c{i} string" for i in range(width)), CSV_OPTIONS)
    return F.transform(F.array(parsed), lambda p: F.array(*[p[f"_c{i}"] for i in range(width)]))[0]


def widest_header(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> int:
    """An upper bound of the number of columns in any file: the commas of its header, and one."""
    commas = F.length(line) - F.length(F.replace(F.col(line), F.lit(",")))
    return (lines.where(F.col(line_no) == 1).agg(F.max(commas)).first()[0] or 0) + 1


def file_headers(lines: DataFrame, width: int, file_col: str = "file_path", line_no: str = "line_no", line: str = "line") -> DataFrame:
    """(file, header names) from line 1 of every file."""
    return lines.where(F.col(line_no) == 1).select(
        F.col(file_col).alias("_hdr_file"),
        F.transform(_fields(F.col(line), width), lambda h: F.trim(h)).alias("_header"),
    ).dropDuplicates(["_hdr_file"])


def parse_csv_lines(lines: DataFrame, columns: list[str],
                    file_col: str = "file_path", line_no: str = "line_no", line: str = "line",
                    keep: list[str] | None = None) -> DataFrame:
    """One row per data line (line_no > 1) with ``keep`` columns and ``columns`` as strings.

    Lines are split into as many fields as the widest header has. A short row gives
    null for the missing fields; fields beyond its header are ignored; a column absent
    from a file's header is null for that file's rows.
    """
    keep = keep if keep is not None else [file_col, line_no]
    width = widest_header(lines, line_no, line)
    headers = file_headers(lines, width, file_col, line_no, line)
    schema = ", ".join(f"_c{i} string" for i in range(width))
    data = lines.where(F.col(line_no) > 1).select(*{*keep, file_col, line_no, line})
    fields = F.from_csv(F.col(line), schema, CSV_OPTIONS)
    # The header side has one small row per file; adaptive execution broadcasts it
    # when its measured size is under the broadcast threshold, else it is a shuffle join.
    joined = data.join(headers, data[file_col] == headers["_hdr_file"], "left").select(
        *keep, fields.alias("_f"), "_header")
    arr = F.array(*[F.col(f"_f._c{i}") for i in range(width)])
    out = []
    for name in columns:
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at(arr, pos)).alias(name))
    return evaluate_once(joined.select(*keep, *out))


def files_missing_columns(lines: DataFrame, required: list[str], file_col: str = "file_path",
                          line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Files whose header lacks one of ``required``, with the missing names."""
    headers = file_headers(lines, widest_header(lines, line_no, line), file_col, line_no, line)
    req = F.array(*[F.lit(c) for c in required])
    return headers.select(F.col("_hdr_file").alias(file_col),
                          F.array_except(req, F.col("_header")).alias("missing")).where(F.size("missing") > 0)
