"""Column expressions and table helpers shared by the document operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import work_root

# The six ASCII white-space characters: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE = "\t\n\x0b\x0c\r "
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so lost executors cost no rework."""
    work_root(df.sparkSession)  # a local session without a checkpoint folder gets one here
    return df.checkpoint()


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(c: Column) -> Column:
    """``c`` with A-Z lower-cased and every other character untouched."""
    plain = F.octet_length(c) == F.char_length(c)  # all ASCII, where lower() changes A-Z only
    return F.when(plain, F.lower(c)).otherwise(F.translate(c, string.ascii_uppercase, string.ascii_lowercase))


def sha256(c: Column) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(F.encode(c, "UTF-8"), 256)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it.

    Inside lambda functions Spark evaluates an outer expression again for every
    element; a lambda variable is evaluated once.
    """
    return F.transform(F.array(value), body)[0]
