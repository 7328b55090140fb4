"""Test data builders for listings, updates and models."""

import math
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricing_lake.models.price_model import ModelInput, PriceModel, Tree
from pricing_lake.schemas import LISTING_UPDATES, LISTINGS
from pricing_lake.sources.inputs import from_records

NAN = math.nan


def day(number):
    return datetime(2021, 6, 1) + timedelta(days=number - 1)


def make_df(spark, ddl, *rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    return from_records(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def listing(key, **values):
    return {"id": key, "accommodates": 2.0, "price": 100.0, **values}


def update(update_id, batch_id, key, **values):
    metadata = {
        "update_id": update_id,
        "batch_id": batch_id,
        "changed_at": day(batch_id),
    }
    return metadata | listing(key, **values)


def listings(spark, *records):
    return from_records(spark, records, LISTINGS)


def updates(spark, *records):
    return from_records(spark, records, LISTING_UPDATES)


def append_parquet_file(directory, schema, *records):
    """Write a new Parquet file to a directory, and return the directory's path."""
    directory.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    pq.write_table(table, directory / f"part-{len(list(directory.iterdir()))}.parquet")
    return str(directory)


def split_node(input_pos, threshold, left_pos, right_pos):
    return dict(
        input_pos=input_pos, threshold=threshold, left_pos=left_pos, right_pos=right_pos
    )


def leaf(value):
    return {"leaf_value": float(value)}


def make_guest_count_model():
    """Build a model that predicts 50 for up to two guests or a missing count, and 150 otherwise."""
    tree = Tree.from_nodes([split_node(0, 2.0, 1, 2), leaf(50), leaf(150)])
    return PriceModel([ModelInput("accommodates", None, 1.0, 0.0, 1.0)], [tree])


def reference_predict(model, row):
    """Score one dict of features with a pure-Python reference implementation."""
    scaled_inputs = []
    for model_input in model.inputs:
        value = row.get(model_input.feature)
        if model_input.category is not None:
            x = float((value or "") == model_input.category)
        else:
            x = model_input.fill if value is None or math.isnan(value) else float(value)
        scaled_inputs.append((x - model_input.centre) / model_input.spread)
    total = model.intercept + sum(
        model_input.weight * z for model_input, z in zip(model.inputs, scaled_inputs)
    )
    for tree in model.trees:
        nodes = tree.to_nodes()
        node = nodes[0]
        while "input_pos" in node:
            goes_left = scaled_inputs[node["input_pos"]] <= node["threshold"]
            node = nodes[node["left_pos" if goes_left else "right_pos"]]
        total += node["leaf_value"] / len(model.trees)
    return total


def physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
