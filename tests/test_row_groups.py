"""Table files can be split into small read tasks, regardless of how many rows one task wrote."""

import pyarrow.parquet as pq

from pricing_lake.sources.limits import MAX_TASK_INPUT_BYTES
from pricing_lake.sources.versioned_table import VersionedTable


def test_large_file_is_written_in_small_row_groups(spark, tmp_path):
    df = spark.range(0, 2_000_000, 1, 1).selectExpr("xxhash64(id) AS id")
    VersionedTable(spark, str(tmp_path / "things")).append(df)
    (metadata,) = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    sizes = [
        metadata.row_group(n).column(0).total_compressed_size
        for n in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 2_000_000 and max(sizes) < MAX_TASK_INPUT_BYTES / 2
