"""Column expressions shared across operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUM_BLOCK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a 128-bit hash key that identifies a row by both its ID and its text."""
    hex_id = null_to_empty(F.hex(F.col(id_column).cast("string")))
    return F.unhex(F.md5(F.concat_ws(":", hex_id, null_to_empty(text_column))))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same name."""
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Array functions would recompute it per use."""
    return F.transform(F.array(value), body)[0]


def _scan(numbers: Column, initial: Column) -> Column:
    return F.aggregate(
        numbers,
        F.array(initial.cast("long")),
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )


def running_sums(numbers: Column) -> Column:
    """Return the prefix sums of an array, starting with 0 and ending with the total.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def scan_blocks(values: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SUM_BLOCK_SIZE)),
            lambda start: _scan(F.slice(values, start, _SUM_BLOCK_SIZE), F.lit(0)),
        )

    def add_block_offsets(blocks: Column) -> Column:
        offsets = _scan(
            F.transform(blocks, lambda sums: F.element_at(sums, -1)), F.lit(0)
        )
        return F.zip_with(
            blocks,
            F.slice(offsets, 1, F.size(blocks)),
            lambda sums, offset: F.transform(
                F.slice(sums, 1, _SUM_BLOCK_SIZE), lambda x: x + offset
            ),
        )

    return F.flatten(let(let(numbers, scan_blocks), add_block_offsets))
