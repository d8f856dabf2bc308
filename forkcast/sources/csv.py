"""Headed CSV exports of the ratings.

Two ways of reading matter for ratings exports. Read line by line (the
default), a review holding a line break ends the record early and the rest of
the review becomes a junk row; this is how the raw table came to have broken
rows. Read with ``multiline=True``, quoted line breaks stay inside the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# What the reader reports for an unquoted empty field when empty text must
# stay distinct from NULL; a quoted empty field then reads as ''.
NULL_MARKER = "\u0000forkcast:null\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
    keep_empty_text: bool | None = None,
) -> DataFrame:
    """Read a headed CSV file or folder.

    Without a schema, column types are inferred, which costs a full extra
    pass over the input; jobs pass a declared schema. ``multiline`` keeps
    quoted line breaks inside values (RFC 4180 quoting, ``""`` as an escaped
    quote). ``keep_empty_text`` (on by default for multi-line reads) reads an
    unquoted empty field as NULL and a quoted one (``""``) as the empty text,
    matching what ``write_csv`` writes.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    if multiline:
        reader = reader.option("multiLine", True).option("quote", '"').option("escape", '"')
    if keep_empty_text is None:
        keep_empty_text = multiline
    if keep_empty_text:
        reader = reader.option("nullValue", NULL_MARKER).option("emptyValue", "")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder that reads back value for value.

    Values are quoted with ``"`` and embedded quotes doubled. Surrounding
    white space is written as it is, NULL is written as an empty field and
    the empty text as ``""``, so the two stay distinct on the way back.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
