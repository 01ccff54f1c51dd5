"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, octet_length, struct, to_json

from sectorwatch.filesystem import HadoopPath
from sectorwatch.operators.joins import broadcast_if_small
from sectorwatch.session import materialize

BROADCAST_THRESHOLD_BYTES = 256 * 1024 * 1024
HASH_ENTRY_BYTES = 32


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing existing columns of the same name.

    The struct is expanded by a generator, so a downstream filter on a field cannot cause Spark to
    evaluate it twice.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*(f"`{name}`" for name in passthrough_cols), fields)


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for joins. It is broadcast if its measured size allows, otherwise shuffled."""
    materialized = materialize(df)
    row_bytes = octet_length(to_json(struct("*"))) + HASH_ENTRY_BYTES
    return broadcast_if_small(
        materialized, materialized.agg(F.sum(row_bytes)).first()[0] or 0
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with fewer files than cores across all cores; otherwise return it as is."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return df
    total_bytes = sum(HadoopPath(spark, unquote(file)).size() for file in files)
    return df.repartition(num_cores) if total_bytes <= BROADCAST_THRESHOLD_BYTES else df


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
