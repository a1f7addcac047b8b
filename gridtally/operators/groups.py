"""Apply NumPy functions to groups of bounded size, for the few steps that SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.session import get_shuffle_partitions

Columns = dict[str, np.ndarray]


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[Columns], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to the columns of each group. Its output must match ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        columns = {name: group[name].to_numpy() for name in group.column_names}
        return pa.table(func(columns), schema=arrow_schema)

    return spread(df, keys).groupBy(*keys).applyInArrow(apply_to_group, spark_schema)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key to a fixed count so AQE won't coalesce small, compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
