"""Test scratch storage and concurrent jobs."""

from functools import partial
from unittest.mock import Mock

import pytest

from tillwatch.session import (
    run_concurrently,
    path_exists,
    scratch_path,
    scratch_scope,
    written,
)


def test_scratch_scope_deletes_only_tables_written_inside_it(spark):
    outer_df = written(spark.range(3), "before")
    with scratch_scope(spark) as retain:
        (scoped_df,) = run_concurrently(spark, [partial(written, outer_df, "inside")])
        scoped_files = scoped_df.inputFiles()
        retained_df = retain(scoped_df, "kept")
    assert scoped_files and not any(path_exists(spark, file) for file in scoped_files)
    assert outer_df.count() == retained_df.count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "any").startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "any")
