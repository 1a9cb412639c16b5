"""CSV sources and sinks that round-trip text exactly.

Spark's CSV defaults trim values on write, escape quotes with a backslash and
split quoted newlines on read. The options here keep leading and trailing
spaces, quotes, tabs and newlines, and tell an empty string from a null. Text
that starts with a backslash gets a second one on writing, which reading takes
off again, so that text never looks like the mark for a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescrub.operators.rules import qcol

# Written for a null value so that an empty string stays an empty string.
NULL_TOKEN = "\\N"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "nullValue": NULL_TOKEN}
_WRITE = {**_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": '""'}
_READ = {**_COMMON, "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(qcol(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else qcol(f.name) for f in df.schema])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = False,
    multi_line: bool = True,
    null_value: str = NULL_TOKEN,
) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` the columns get those types; otherwise ``infer`` asks the
    reader to infer types with an extra pass over the data (leave it off for
    large inputs), and without either every column is text. With another
    ``null_value`` than this module writes, text is taken as it stands.
    """
    reader = spark.read.options(**{**_READ, "multiLine": str(multi_line).lower(), "nullValue": null_value})
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if null_value != NULL_TOKEN:
        return df
    return _text_columns(df, lambda c: F.when(c.startswith("\\\\"), F.substring(c, 2, 1 << 30)).otherwise(c))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write CSV part files, each with one header line.

    ``mode="errorifexists"`` (the default) refuses to replace earlier output;
    ``"overwrite"`` replaces it. ``single_file`` shuffles everything into one
    part file with one header; use it only for small exports.
    """
    escaped = _text_columns(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    out = escaped.repartition(1) if single_file else escaped
    out.write.mode(mode).options(**_WRITE).csv(path)
