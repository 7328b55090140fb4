"""Generate dirty copies of the sample tables that still conform to their schemas.

All injected values, including the corrupted text and URIs, are synthetic test data.
"""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricing_lake.schemas import LISTING_COLUMNS, SIZE_COLUMNS, TEXT_FEATURES

TABLES = (
    "listings",
    "listing_updates",
    "update_batches",
    "price_labels",
    "score_requests",
    "experiment_runs",
    "run_params",
    "run_metrics",
    "model_versions",
    "registry_events",
    "saved_models",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "null",
    "it's \\ {odd} `text`\n${x}",
    "\U0001f3d5",
    "Ａ",
    "é",
)
EDGE_CASE_MODEL_URIS = (
    "models:/listing_pricing/0000000000000000000000003",
    "models:/listing_pricing/0",
    "models:/listing_pricing/3\n",
    "models:/listing_pricing/٣",
    "models:/listing_pricing/+3",
    "models:/listing_pricing/nOnE",
    "models://production",
    "MODELS:/listing_pricing/3",
    "runs://model",
    "runs:/unknown/model\n",
)
NOON = datetime(2021, 6, 20, 12)


def write_dirty_tables(source: Path, target: Path) -> None:
    """Copy tables from ``source`` to ``target``, injecting bad values, duplicates and key skew."""
    rng = random.Random(7)
    tables = {name: pq.read_table(source / f"{name}.parquet") for name in TABLES}
    rows = {name: table.to_pylist() for name, table in tables.items()}

    def inject_values(name, fraction, **choices):
        for row in rows[name]:
            for column, values in choices.items():
                if rng.random() < fraction:
                    row[column] = rng.choice(values)

    dedup_keys = {
        "listing_updates": "update_id",
        "price_labels": "label_id",
        "score_requests": "request_id",
        "registry_events": "event_id",
    }
    for name, key in dedup_keys.items():
        rows[name] = list({row[key]: row for row in rows[name]}.values())

    listings = rows["listings"]
    updates = rows["listing_updates"]
    listings[0]["id"], listings[1]["id"] = 0, -5
    hot_keys = [listings[2]["id"]]
    for name in ("listings", "listing_updates"):
        inject_values(
            name, 0.02, **dict.fromkeys(SIZE_COLUMNS, (None, math.nan, 0.0, -1.0))
        )
        inject_values(name, 0.02, **dict.fromkeys(TEXT_FEATURES, EDGE_CASE_TEXTS))
        inject_values(
            name, 0.02, latitude=(90.0, -90.5, math.nan), beds_na=(None, math.nan, 2.0)
        )
        inject_values(name, 0.02, price=(None, 0.0, -3.0))
    inject_values("listings", 0.01, price=[math.nan])
    inject_values(
        "listings",
        1,
        review_scores_checkin=(None, math.nan),
        minimum_nights=(None, 0.1),
    )
    inject_values("listings", 1, instant_bookable=(None, False))

    last_batch = max(row["batch_id"] for row in updates)
    for row in updates:
        if row["batch_id"] > last_batch - 3 and rng.random() < 0.55:
            row["id"] = hot_keys[0]
    inject_values("listing_updates", 0.1, changed_at=[NOON])
    inject_values("listing_updates", 0.03, batch_id=[last_batch + 1])
    for row, listing in zip(updates[-5:], listings[-5:]):
        row |= {column: listing[column] for column in LISTING_COLUMNS}

    inject_values("price_labels", 0.33, listing_id=hot_keys, observed_at=(None, NOON))
    inject_values("price_labels", 0.05, price=(None, math.nan))
    inject_values("score_requests", 0.33, listing_id=hot_keys)
    inject_values(
        "score_requests", 0.05, model_uri=EDGE_CASE_MODEL_URIS, listing_id=(None, 0, 1)
    )
    inject_values("experiment_runs", 0.5, experiment=("hot", "hot", "", "Hot"))
    inject_values(
        "run_metrics", 0.3, metric_value=(math.nan, 0.0, 0.9, -2.0), logged_at=[NOON]
    )
    for row in rows["model_versions"]:
        row["stage"] = rng.choice((str.lower, str.upper, str))(row["stage"])
    events = rows["registry_events"]
    events += [rng.choice(events) | {"event_id": event_id} for event_id in range(200)]
    inject_values(
        "registry_events", 0.3, event_at=[NOON], model_name=["listing_pricing"]
    )
    inject_values(
        "registry_events", 0.2, model_version=(None, 0, 1, 7, 9), run_id=(None, "r")
    )
    inject_values(
        "registry_events",
        0.1,
        event_type=("Register", "delete"),
        stage=(None, "none ", "NONE"),
    )

    for name in dedup_keys:
        rows[name] += rng.sample(rows[name][len(rows[name]) // 2 :], 25)
    for name, table in tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema), target / f"{name}.parquet"
        )
