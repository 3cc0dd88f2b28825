"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    inline,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from radiocov.functions.sql import named_exprs, record
from radiocov.llm.arrays import counts_to_offsets, run_offsets
from radiocov.partitioning import get_input_bytes, salted_join
from radiocov.sources.scratch import Scratch

_SLICE_BYTES = 1 << 19
# Per-row overhead, which caps a slice of the default size at 2,048 rows.
_ROW_BYTES = 256
_MAX_BROADCAST_BYTES = 32 << 20
_SAMPLED_ONE_IN = 32
_MIN_HOT_SAMPLES = 3
_MAX_HOT_KEYS = 1 << 14


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or spaces."""
    return col(_quote_identifier(name))


def string_column(name: str) -> Column:
    return column(name).cast("string")


def id_column(name: str) -> Column:
    return column(name).cast("bigint")


def row_key(id_col: str, text_col: str) -> Column:
    """Hash the id and text to distinguish rows even when their ids are null or duplicated."""
    return xxhash64(id_column(id_col), string_column(text_col))


def wrap_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions with working columns."""
    columns = (value.alias(name) for name, value in working_cols.items())
    return docs.select(struct("*").alias("doc"), *columns)


def replace_text(rows: DataFrame, text_col: str) -> DataFrame:
    """Overwrite the ``text_col`` field of ``doc`` with the working column ``text``."""
    return rows.withColumn(
        "doc", col("doc").withField(_quote_identifier(text_col), col("text"))
    )


def unwrap_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten ``doc`` and append the result columns, which replace input columns of the same name."""
    replaced_cols = {name.lower() for name in result_cols}
    input_cols = [
        name
        for name in rows.schema["doc"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return rows.select(
        *(col("doc")[name].alias(name) for name in input_cols),
        *map(column, result_cols),
    )


def iter_slices(values: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a text or list array into slices of whole rows, to keep intermediate arrays small."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    offsets = counts_to_offsets(sizes.astype(np.int64) + _ROW_BYTES)[:-1]
    return (
        slice(start, stop) for start, stop in pairwise(run_offsets(offsets // size))
    )


def with_arrow_columns(
    rows: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow slices of the inputs.

    The first input, a text or list column, determines the slice size. Only the inputs leave the JVM.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    @arrow_udf(result_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0]):
                results = zip(
                    func(*(values[row_slice] for values in columns)),
                    fields,
                    strict=True,
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator expression so that a filter on its result does not evaluate it twice.
    outputs = inline(array(compute_columns(struct(*inputs))))
    return unwrap_columns(
        rows.select(struct("*").alias("doc"), outputs), *result_schema.names
    )


def _is_small(stored_df: DataFrame) -> bool:
    """Check if a table can be broadcast. Files may compress 100x, so its JSON size is checked too."""
    if get_input_bytes(stored_df) > _MAX_BROADCAST_BYTES:
        return False
    [(json_bytes,)] = stored_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()
    return json_bytes <= _MAX_BROADCAST_BYTES


def join_stored(
    rows: DataFrame,
    stored_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join rows containing text to a narrow lookup table that has been materialized to files.

    A lookup table of up to 32 MB is broadcast, to avoid shuffling the texts. Otherwise both sides
    are shuffled, with the hot keys salted.
    """
    if _is_small(stored_df):
        return rows.join(broadcast(stored_df), list(on), how)
    return salted_join(rows, stored_df, on, how, spread_by=spread_by)


def with_key_aggregates(
    stored_df: DataFrame,
    key: str,
    scratch: Scratch,
    *,
    sample_by: str,
    **aggregates: str,
) -> DataFrame:
    """Add aggregates over each row's 64-bit hash ``key``, in one shuffle instead of two.

    Sampling on ``sample_by`` finds the hottest keys, up to a fixed limit. Their aggregates are
    broadcast, and their rows are salted by that column. The remaining keys cause negligible skew.
    """
    sample_counts = (
        stored_df.where(f"pmod(hash({sample_by}), {_SAMPLED_ONE_IN}) = 0")
        .groupBy(key)
        .count()
    )
    hot_keys = sample_counts.where(f"count >= {_MIN_HOT_SAMPLES}").orderBy(
        desc("count"), key
    )
    hot_df = stored_df.join(broadcast(hot_keys.limit(_MAX_HOT_KEYS)), key, "left_semi")
    hot_df = scratch.keep(
        hot_df.groupBy(key).agg(*named_exprs(hot=record(**aggregates)))
    )
    salted_key = named_exprs(
        salted=f"IF(hot IS NULL, {key}, xxhash64({key}, {sample_by}))"
    )
    agg_exprs = {
        name: f"coalesce(hot.{name}, {expr} OVER (PARTITION BY salted))"
        for name, expr in aggregates.items()
    }
    salted_df = stored_df.join(broadcast(hot_df), key, "left").select("*", *salted_key)
    return salted_df.select(*stored_df.columns, *named_exprs(**agg_exprs))
