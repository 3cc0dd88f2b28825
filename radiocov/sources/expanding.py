"""An Arrow-based flat map, for the few formats that Spark cannot read natively."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from radiocov.schemas import Layout, to_ddl

# Pickle this module's functions by value, so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 256


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    output_schema: Layout,
    size_func: Callable[[tuple], int] = lambda result: 0,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_columns`` and emit one row per result.

    The input columns are replaced by those of ``output_schema``; all others are passed through.
    Output batches are split by size, as estimated by ``size_func``, however much one row expands.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    output_struct = StructType.fromDDL(to_ddl(output_schema))
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(output_struct)

    def build_batch(
        input_batch: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*results, strict=True)
        arrays = [
            input_batch[name].take(pa.array(row_indices)) for name in passthrough_names
        ]
        arrays += (
            pa.array(values, field.type) for values, field in zip(columns, arrow_schema)
        )
        return pa.record_batch(arrays, passthrough_names + arrow_schema.names)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for row_index, scalars in enumerate(
                zip(*(batch[name] for name in input_columns), strict=True)
            ):
                for result in func(*(scalar.as_py() for scalar in scalars)):
                    results.append((row_index, *result))
                    buffered_bytes += size_func(result) + _ROW_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_batch(batch, results)
                        results, buffered_bytes = [], 0
            if results:
                yield build_batch(batch, results)

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + output_struct.fields)
    )


def get_payload_size(result: tuple) -> int:
    """Return the size of the binary payload in a result's last field, or 0 if it is null."""
    return len(result[-1] or b"")
