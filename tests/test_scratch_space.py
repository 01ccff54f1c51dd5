from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from sectorwatch.session import materialize, materialize_result, scratch_space
from sectorwatch.streaming.base import StreamingJob
from tests.support import landed, line


def is_materialized(df: DataFrame) -> bool:
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_scratch_space_cleans_up_only_its_own_tables_on_error(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), scratch_space():
        inner_df = materialize(outer_df)
        raise InterruptedError
    assert [
        is_materialized(df) for df in (outer_df, inner_df, materialize(outer_df))
    ] == [True, False, True]


def test_result_outlives_intermediate_tables_but_not_enclosing_scope(spark):
    intermediate_dfs = []

    def job() -> DataFrame:
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].filter("id > 1")

    with scratch_space():
        result = materialize_result(job)
        assert result.count() == 3 and not is_materialized(intermediate_dfs[0])
    assert not is_materialized(result)


def test_streaming_job_cleans_up_tables_after_each_batch(spark, tmp_path):
    materialized_batches = []

    class MaterializingJob(StreamingJob):
        def take_batch(self, batch: DataFrame, batch_id: int) -> None:
            materialized_batches.append(materialize(batch))

        def read(self) -> DataFrame:
            return materialized_batches[-1]

    landed(spark, [line()]).write.parquet(str(tmp_path / "inbox"))
    job = MaterializingJob(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))
    job.catch_up()
    assert not is_materialized(job.read())
