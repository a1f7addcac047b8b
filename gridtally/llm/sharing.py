"""Find records with duplicate keys among a very large number of small records.

Deduplication emits a record for every few words, and most keys are unique. As individual rows they
would shuffle several times the corpus size, so they are packed into arrays, one row per key bucket.

The bucket count grows with the corpus, so eventually a task would hold only one record per bucket.
Above `FAN_OUT` buckets the shuffle is therefore multi-stage: records are first sent to a bucket
group and repacked there. This keeps packed rows large and reduces hot-key skew at every stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.llm.arrays import RaggedArray, mixed, is_run_start, find_runs
from gridtally.llm.frames import Columns, per_group, map_partitions
from gridtally.session import get_shuffle_partitions

# Number of records a task holds in memory at a time while packing or comparing.
RECORDS_IN_MEMORY = 500_000
# Fan-out per shuffle stage. One stage handles two billion records, and two handle eight trillion.
FAN_OUT = 4_096
# A key with at least this many records in a batch is a hot key and is salted to another bucket.
_FREQUENT = 8

Records = dict[str, np.ndarray]


def find_records_with_shared_key(
    df: DataFrame,
    make_records: Callable[..., Records],
    schema: str,
    expected_records: float,
) -> DataFrame:
    """Return the records that share their ``key`` with a different record, without the key column.

    ``make_records`` maps the column arrays of a batch of rows to a uniformly hashed unsigned 64-bit
    ``key`` and the integer columns of ``schema``. There are no false negatives, but a record may be
    returned more than once, and the false positive rate is about one in ten thousand.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    kinds = {"key": np.uint32} | {
        field.name: field.type.to_pandas_dtype() for field in arrow_schema
    }
    n_buckets = max(
        int(expected_records / RECORDS_IN_MEMORY),
        4 * get_shuffle_partitions(df.sparkSession),
    )

    full_key_kinds = kinds | {"key": np.uint64}
    n_groups = FAN_OUT
    while n_groups < n_buckets:
        df = _shuffle_by_group(
            _pack_partitions(df, make_records, full_key_kinds, n_buckets, n_groups),
            n_groups,
        )
        make_records = partial(_unpack_records, kinds=full_key_kinds)
        n_groups = n_groups * FAN_OUT
    packed_df = _pack_partitions(df, make_records, kinds, n_buckets, n_buckets)
    return per_group(
        packed_df, "bucket", partial(_find_shared_records, kinds=kinds), schema
    )


def _pack_partitions(
    df: DataFrame,
    make_records: Callable[..., Records],
    kinds: dict[str, type],
    n_buckets: int,
    n_groups: int,
) -> DataFrame:
    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for records in _buffer_records(make_records(*batch.columns) for batch in parts):
            yield _pack_bucket_groups(records, kinds, n_buckets, n_groups)

    schema = ", ".join(["bucket bigint", *(f"{name} binary" for name in kinds)])
    return map_partitions(df, pack, schema)


def _shuffle_by_group(parcels: DataFrame, n_groups: int) -> DataFrame:
    """Repartition packed rows by bucket group, salted to use all the session's shuffle partitions.

    Partitions are sorted on every column so that a retried task packs identical batches.
    """
    n_salts = 1 + 4 * get_shuffle_partitions(parcels.sparkSession) // n_groups
    salt = F.pmod(F.xxhash64("key"), F.lit(n_salts))
    return (
        parcels.repartition("bucket", salt)
        .sortWithinPartitions(parcels.columns)
        .drop("bucket")
    )


def _unpack_records(*columns: pa.Array, kinds: dict[str, type]) -> Records:
    return {
        name: RaggedArray.of_bytes(data, kinds[name]).values
        for name, data in zip(kinds, columns)
    }


def _buffer_records(parts: Iterator[Records]) -> Iterator[Records]:
    for first_batch in parts:
        buffer, n_records = [first_batch], len(first_batch["key"])
        while n_records < RECORDS_IN_MEMORY and (next_batch := next(parts, None)):
            buffer.append(next_batch)
            n_records += len(next_batch["key"])
        yield {
            name: np.concatenate([batch[name] for batch in buffer])
            for name in first_batch
        }


def _pack_bucket_groups(
    records: Records, kinds: dict[str, type], n_buckets: int, n_groups: int
) -> Columns:
    """Pack records into one row per bucket group.

    The upper 32 bits of a key select its bucket and are not needed within that bucket.

    Hot keys are rehashed with a per-batch salt, so their records still match within the batch. One
    representative is also sent under the original key to match records from other batches.
    """
    keys = records["key"]
    key_order = np.argsort(keys)
    starts, lengths = find_runs(keys[key_order])
    is_hot = lengths >= _FREQUENT
    representative_idx = key_order[starts[is_hot]]
    salted_idx = key_order[np.repeat(is_hot, lengths)]
    output_idx = np.append(np.arange(len(keys)), representative_idx)
    shuffle_keys = keys[output_idx]
    shuffle_keys[salted_idx] = mixed(keys[salted_idx] + keys.sum())

    buckets = (shuffle_keys >> np.uint64(32)).astype(np.int64) % n_buckets % n_groups
    bucket_order = np.argsort(
        buckets.astype(np.min_scalar_type(n_groups)), kind="stable"
    )
    buckets, output_idx = buckets[bucket_order], output_idx[bucket_order]
    columns = {
        name: shuffle_keys[bucket_order] if name == "key" else records[name][output_idx]
        for name in kinds
    }
    starts, lengths = find_runs(buckets)
    return {"bucket": buckets[starts]} | {
        name: RaggedArray.of_lengths(columns[name].astype(dtype), lengths).to_binary()
        for name, dtype in kinds.items()
    }


def _find_shared_records(
    parcels: pa.RecordBatch, kinds: dict[str, type]
) -> Iterator[Columns]:
    records = _unpack_records(*(parcels[name] for name in kinds), kinds=kinds)
    keys = records.pop("key")
    digests = np.zeros(len(keys), np.uint64)
    for column in records.values():
        digests = mixed(digests + column.astype(np.uint64))
    order = np.argsort(
        keys.astype(np.uint64) << np.uint64(32) | digests >> np.uint64(32)
    )
    distinct_idx = order[
        is_run_start(keys[order], *(column[order] for column in records.values()))
    ]
    _, lengths = find_runs(keys[distinct_idx])
    shared_idx = np.sort(distinct_idx[np.repeat(lengths > 1, lengths)])
    yield {name: column[shared_idx] for name, column in records.items()}
