"""Build the ``features`` and ``label`` columns that MLlib trains on.

A dense vector is several times the size of its source row, so vectors are never persisted. Each
pass rebuilds them from the cached rows, one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricing_lake.models.price_model import ModelInput, get_feature_names, preprocess
from pricing_lake.models.scoring import to_list_array
from pricing_lake.schemas import DOUBLE, struct_of

_MATRIX_SCHEMA = struct_of(features=VectorUDT(), label=DOUBLE)
_BATCH_VALUES = 250_000

Batches = Iterable[pa.RecordBatch]


def matrix_of(train_df: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Return each row's preprocessed feature vector and price label, preserving row order."""
    input_df = train_df.selectExpr(
        *(f"`{name}`" for name in get_feature_names(inputs)), "double(price) price"
    )
    chunk_size = max(1, _BATCH_VALUES // len(inputs))
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                values = to_list_array(
                    preprocess(inputs, dict(zip(chunk.column_names, chunk.columns))).T
                )
                # VectorUDT encodes a dense vector as type 1, with null size and indices.
                vector_type = pa.array(np.ones(len(chunk), np.int8))
                null_arrays = (
                    pa.nulls(len(chunk), field.type) for field in fields[1:3]
                )
                field_arrays = [vector_type, *null_arrays, values.cast(fields[3].type)]
                vectors = pa.StructArray.from_arrays(field_arrays, fields=fields)
                yield pa.record_batch({"features": vectors, "label": chunk["price"]})

    return input_df.mapInArrow(vectorize, _MATRIX_SCHEMA)
