"""Headed, comma-separated text output that survives a round trip.

Writers quote fields that need it with doubled inner quotes and never trim
values. Readers take every column as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsift.sources.export import check_required

_COMMON = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


# No exported text holds this character, so only missing fields read as it.
_NO_VALUE = "\u0000"


def _as_text(df: DataFrame) -> DataFrame:
    """Cast every column to text; numbers keep plain decimal form.

    Zone-less times are cast as they are; formatting them would move those
    that the session's time zone skips.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = c.cast("decimal(38,18)")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed comma-separated text under ``path``, replacing it.

    Fields are quoted where they need it; NULL and empty text look alike.
    """
    (
        _as_text(df)
        .write.mode("overwrite")
        .options(**_COMMON)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def write_quoted(df: DataFrame, path: str) -> None:
    """As :func:`write_delimited`, with every value in quotes and NULL as nothing at all.

    Spark's CSV writer quotes either only where needed or NULL as well, so
    the lines are put together here; the first of each file carries the header.
    """
    def quoted(text):
        return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))

    header = F.concat_ws(",", *[quoted(F.lit(c)) for c in df.columns])
    values = F.concat_ws(",", *[F.coalesce(quoted(F.col(f"`{c}`")), F.lit("")) for c in df.columns])
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = _as_text(df).select(F.when(first, F.concat_ws("\n", header, values)).otherwise(values).alias("value"))
    lines.write.mode("overwrite").text(path)


def read_headed(spark: SparkSession, path: str, required=()) -> DataFrame:
    """Read headed text with the columns its header names, all as text; empty fields are NULL.

    Raises MissingColumnsError if a ``required`` column is not among them.
    """
    header = spark.read.options(**_COMMON).option("multiLine", True).csv(path).columns
    check_required(header, required)
    return read_delimited(spark, path, header)


def read_delimited(spark: SparkSession, path: str, columns, keep_empty: bool = False) -> DataFrame:
    """Read headed text written by the functions above, all columns as text.

    Missing fields are NULL; so are quoted empty ones unless ``keep_empty``.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("nullValue", _NO_VALUE if keep_empty else "")
        .csv(path)
    )
