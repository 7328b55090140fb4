"""Test the lifetime and cleanup of intermediate tables."""

import pytest

from pricing_lake.sources.files import Folder
from pricing_lake.sources.scratch import (
    TempWorkspace,
    materialize,
    get_checkpoint_dir,
    short_lived,
)


def list_scratch_folders(spark):
    return set(Folder(spark, get_checkpoint_dir(spark)).names())


def test_workspace_drops_only_its_own_tables_on_error(spark):
    outer_df = materialize(spark.range(3), "kept")
    folders_before = list_scratch_folders(spark)
    with pytest.raises(OSError), TempWorkspace(spark, "work") as workspace:
        assert workspace.store(outer_df).count() == 3
        assert list_scratch_folders(spark) > folders_before
        raise OSError("the storage went away")
    assert list_scratch_folders(spark) == folders_before and outer_df.count() == 3


def test_short_lived_block_drops_materialized_tables_on_exit(spark):
    folders_before = list_scratch_folders(spark)
    with short_lived(spark):
        assert materialize(spark.range(3), "passing").count() == 3
    assert list_scratch_folders(spark) == folders_before
    assert materialize(spark.range(3), "later").count() == 3
