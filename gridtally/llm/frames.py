"""DataFrame helpers for preserving input columns and running NumPy code on size-limited slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.llm.arrays import slice_by_size
from gridtally.operators.skew import fits_broadcast, salted_join, estimate_hot_keys

# Approximate input size that a task processes at a time. A larger row gets its own slice.
SLICE_BYTES = 2**20
# Maximum size of an Arrow batch sent to Python. Spark's default uses hundreds of megabytes of
# off-heap buffers per task, so these helpers apply this limit unless the session already sets one.
ARROW_BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The key columns added by `AliasedTable.keyed`.
DOCUMENT_KEY = ["rank", "tag"]

Columns = Mapping[str, Any]


class AliasedTable:
    """An input DataFrame with its columns aliased to avoid collisions with intermediate columns."""

    def __init__(self, df: DataFrame) -> None:
        self._names = {f"_in{i}": name for i, name in enumerate(df.columns)}
        self.rows = df.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        """Return the first input column with this name, ignoring case if none matches exactly."""
        matches = [
            alias
            for alias, original in self._names.items()
            if original.lower() == name.lower()
        ]
        if not matches:
            raise ValueError(f"the input needs a column {name}")
        return F.col(min(matches, key=lambda alias: self._names[alias] != name))

    @property
    def doc_id(self) -> Column:
        """The document's id as a bigint."""
        return self["doc_id"].cast("long")

    @property
    def text(self) -> Column:
        """The document's text."""
        return self["text"].cast("string")

    def keyed(self) -> DataFrame:
        """Add a composite key that orders and identifies documents, even with null or reused ids.

        ``rank`` is the id, with nulls last, and ``tag`` is a hash of the text and id. Rows with the
        same id and text therefore share a key, while different texts with the same id do not.
        """
        rank = F.coalesce(self.doc_id, F.lit(2**63 - 1))
        return self.rows.withColumns(
            {"rank": rank, "tag": F.xxhash64(self.text, self.doc_id)}
        )

    def restore(self, df: DataFrame, *names: str, **results: Column) -> DataFrame:
        """Select the input columns under their original names, followed by the result columns.

        A result with the same name as an input column replaces it at the same position.
        """
        results = {**{name: F.col(name) for name in names}, **results}
        pending, columns = dict(results), []
        for alias, original in self._names.items():
            if original.lower() in pending:
                columns.append(pending.pop(original.lower()).alias(original.lower()))
            elif original.lower() not in results:
                columns.append(F.col(alias).alias(original))
        return df.select(
            *columns, *(column.alias(name) for name, column in pending.items())
        )


def join_documents(docs: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join keyed documents to a materialised lookup table, unique by ``tag`` or by the full key.

    The lookup table is broadcast if it fits. Otherwise hot keys are salted to spread heavily
    duplicated rows across all tasks. A hot ``tag`` implies a hot id, so the texts are scanned for
    hot tags only if a hot id is found.
    """
    join_keys = [name for name in DOCUMENT_KEY if name in lookup.columns]
    if fits_broadcast(lookup):
        return docs.join(F.broadcast(lookup), join_keys, how)
    hot_ranks = estimate_hot_keys(docs, "rank")
    hot_tags = hot_ranks and estimate_hot_keys(
        docs.where(F.col("rank").isin(hot_ranks)), "tag"
    )
    return salted_join(docs, lookup, "tag", hot_tags, how, also_on=join_keys[:-1])


def apply_arrow_udf(
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF; selecting the result yields the columns of ``schema``."""
    spark_schema, arrow_schema = _prepare_arrow(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()

    input_struct = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    # Wrap the UDF in a generator so that Spark does not re-evaluate it to filter on its result.
    return F.inline(F.array(F.arrow_udf(compute_slices, spark_schema)(input_struct)))


def map_slices(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the column arrays of each slice. It may return any number of rows."""
    return map_partitions(
        df,
        lambda batches: (func(*batch.columns) for batch in batches),
        schema,
        slice_bytes,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_slices`, but ``func`` receives an iterator over a partition's slices."""
    spark_schema, arrow_schema = _prepare_arrow(schema)

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(_slice_batches(batches, slice_bytes)):
            yield _to_record_batch(columns, arrow_schema)

    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return positional_df.mapInArrow(compute_slices, spark_schema)


def per_group(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and concatenate its output. Each group must fit in memory."""
    spark_schema, arrow_schema = _prepare_arrow(schema)

    def compute_group(group: pa.Table) -> pa.Table:
        results = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches(
            [_to_record_batch(result, arrow_schema) for result in results], arrow_schema
        )

    return df.groupBy(key).applyInArrow(compute_group, spark_schema)


def to_byte_strings(strings: pa.Array) -> list[bytes]:
    """Convert string or binary values to Python bytes, treating nulls as empty."""
    return (
        strings.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _prepare_arrow(schema: str) -> tuple[StructType, pa.Schema]:
    """Set the session's Arrow batch size limit if unset, and return the Spark and Arrow schemas."""
    spark = SparkSession.active()
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = sum(
            map(_estimate_row_bytes, batch.columns), np.zeros(len(batch), np.int64)
        )
        yield from (
            batch[row_slice] for row_slice in slice_by_size(row_bytes, slice_bytes)
        )
    # Python workers are reused across tasks, and would otherwise retain peak memory while idle.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _estimate_row_bytes(column: pa.Array) -> np.ndarray | int:
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return 8 + pc.binary_length(column).fill_null(0).to_numpy()
    if pa.types.is_list(column.type):
        return 8 + 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
            np.int64
        )
    return 8
