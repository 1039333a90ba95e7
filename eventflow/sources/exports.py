"""Comma-separated exports: plain text lines, no quoting, optional header.

The exports these jobs consume are split on every comma, exactly like a
line-oriented ``split(',')``: there is no quoting, empty fields stay empty
strings, and a header line is skipped, never read for column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Date format of the exports: day-month-year without zero padding (e.g. 1-3-2025).
EXPORT_DATE_FORMAT = "d-M-yyyy"


def read_export(spark: SparkSession, pattern: str, schema: T.StructType,
                header: bool = False) -> DataFrame:
    """Read a comma-separated export into typed columns bound by position.

    Quoting is switched off so that a quote character is data. Text fields
    are kept as they are (edge spaces included) and an empty one is an empty
    string. Number and date fields may be padded with spaces; an empty one is
    NULL. A line with the wrong number of fields, or a field that does not
    parse as its column's type, fails the read, as the exports are expected
    to be clean typed dumps.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.option("header", header).option("quote", "")
           .option("escape", "").option("mode", "FAILFAST").option("columnPruning", False)
           .schema(as_text).csv(pattern))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(F.col(f.name), F.lit("")).alias(f.name))
            continue
        trimmed = F.btrim(F.col(f.name), F.lit(" "))
        present = F.when(trimmed != "", trimmed)
        if isinstance(f.dataType, T.DateType):
            cols.append(F.to_date(present, EXPORT_DATE_FORMAT).alias(f.name))
        else:
            cols.append(present.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_export(df: DataFrame, path: str, header: bool = False) -> None:
    """Write a table as a comma-separated export that ``read_export`` reads back.

    Values keep their edge spaces; NULL values become empty fields. The path
    must not exist yet.
    """
    (df.write.mode("errorifexists").option("header", header).option("quote", "")
     .option("escape", "").option("dateFormat", EXPORT_DATE_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "")
     .csv(path))


def parse_records(lines: DataFrame, fields: list[tuple[str, T.DataType | str]],
                  column: str = "value") -> DataFrame:
    """Split text lines on ',' and bind the fields by position.

    Integer fields are cast after removing edge spaces; a line with the wrong
    number of fields or a bad number fails, as with the typed reader.
    """
    parts = F.split(F.col(column), ",", -1)
    cols: list[Column] = []
    for i, (name, dtype) in enumerate(fields):
        if isinstance(dtype, str):
            dtype = T.DataType.fromDDL(dtype)
        field = parts[i]
        if isinstance(dtype, T.StringType):
            cols.append(field.alias(name))
        else:
            cols.append(F.btrim(field, F.lit(" ")).cast(dtype).alias(name))
    return lines.select(*cols)
