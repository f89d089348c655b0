"""Row identity, stored intermediates and text batches shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.plans.workspace import new_folder

#: Stands for a missing id in join keys, which must not be null.
NO_ID = -(2**63)


def id_key(id_column: str = "doc_id") -> Column:
    """The row's id as a join key that is never null."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))


def text_key(text: str = "text") -> Column:
    """Hash of the row's text. Together with the id it names a row; equal rows share one name."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as a table in the session's shared folder and read back.

    Later steps read the table instead of recomputing it, and a lost executor costs nothing but a reread.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each string of an Arrow column, null as empty, without decoding them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
