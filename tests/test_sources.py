"""Test input validation, scratch storage and small-file I/O."""

from types import SimpleNamespace

import pytest

from pricing_lake.schemas import BIGINT, DOUBLE, STRING, SchemaMismatchError, struct_of
from pricing_lake.sources.files import Folder
from pricing_lake.sources.inputs import read_parquet, stream_parquet
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.scratch import materialize, get_checkpoint_dir
from tests.builders import append_parquet_file
from tests.comparison import assert_same_rows

DECLARED_SCHEMA = struct_of(id=BIGINT, price=DOUBLE)


def test_declared_columns_are_read_by_name(spark, tmp_path):
    file_schema = struct_of(note=STRING, price=DOUBLE, id=BIGINT)
    path = append_parquet_file(
        tmp_path, file_schema, {"note": "extra", "price": 2.0, "id": 1}
    )
    assert_same_rows(read_parquet(spark, path, DECLARED_SCHEMA), [(1, 2.0)])


@pytest.mark.parametrize("read", [read_parquet, stream_parquet])
@pytest.mark.parametrize(
    ("stored", "complaint"),
    [
        (struct_of(id=BIGINT), "price is absent"),
        (struct_of(id=STRING, price=DOUBLE), "id is string"),
    ],
)
def test_rejects_missing_or_mistyped_columns(spark, tmp_path, read, stored, complaint):
    with pytest.raises(SchemaMismatchError, match=complaint):
        read(spark, append_parquet_file(tmp_path, stored, {}), DECLARED_SCHEMA)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert_same_rows(df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_create_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "records"))
    assert folder.names() == []
    folder.create("a", "première")
    with pytest.raises(FileExistsError):
        folder.create("a", "second")
    assert (folder.names(), folder.read("a")) == (["a"], "première")


def test_lake_rejects_path_traversal_and_invalid_names(spark, lake):
    with pytest.raises(ValueError):
        lake.table("../elsewhere")
    with pytest.raises(ValueError):
        Lake(spark, lake.location, "two words")
