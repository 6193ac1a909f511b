"""Steps that several operators share: intermediate tables and blocks of rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str], list[Column]]:
    """``docs`` with its columns renamed to c0, c1 and so on, so that helper columns can't clash with them.

    Also returns the new name of each column, and the expressions that restore the old ones.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names, [F.col(new).alias(old) for old, new in names.items()]


def block_of(id_col: str, text_col: str, blocks: int) -> Column:
    """A stable block number per row; rows without an id are spread by their text."""
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    return F.pmod(key, F.lit(blocks)).cast("int")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, worked out once however often the body uses it.

    Spark may copy a column's definition into every place that uses the column;
    inside a loop that would repeat the work for each element.
    """
    return F.get(F.transform(F.array(value), body), 0)


def one_array(column: pa.ChunkedArray) -> pa.Array:
    """A column of an Arrow table as one array."""
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
