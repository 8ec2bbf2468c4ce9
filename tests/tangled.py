"""Small synthetic tables with frequent ties, nulls, late-arriving rows and key collisions."""

import csv
import io
import json
import math
import random
from datetime import timedelta
from pathlib import Path

from shelfcast.columns import week_columns
from shelfcast.sources import schemas
from shelfcast.sources.range_contract import SCORING_RANGES
from tests.support import append_input_file, parse_utc

START_TIME = parse_utc("2019-12-01")
ITEMS = [
    "",
    " ",
    "NA",
    "(all)",
    "Rye",
    "RYE ",
    "rye",
    "CRÈME",
    "cre\N{COMBINING GRAVE ACCENT}me",
]
ITEMS += ['12" "thin", crust', "\N{BREAD}", "\N{FULLWIDTH LATIN CAPITAL LETTER A}"]
ITEMS += [f"ITEM {i}" for i in range(25)]
TIMESTAMP_FORMATS = [
    "%d/%m/%Y %H:%M",
    " %d-%m-%Y ",
    "%Y-%m-%d %H:%M:%S",
    "%m/%d/%Y",
    "soon",
]


def write_tables(data_dir: Path, seed: int) -> None:
    """Generate and write all six input tables."""
    rng = random.Random(seed)
    lifespans = {
        item: sorted([rng.randrange(0, 120, 5), rng.randrange(200)]) for item in ITEMS
    }
    sales = [_generate_sale(rng, lifespans) for _ in range(700)]
    waste = [_generate_adjustment(rng, lifespans) for _ in range(300)]
    requests = [_generate_request(rng, i) for i in range(150)]
    exports = [
        _generate_export_file(rng, f"{source}_{i}.csv", source, rows)
        for source, rows in ((schemas.MOVEMENT, sales), (schemas.ADJUSTMENTS, waste))
        for i in range(4)
    ]
    append_input_file(data_dir, schemas.MOVEMENT, sales + sales[:60])
    append_input_file(data_dir, schemas.ADJUSTMENTS, waste + waste[:30])
    append_input_file(data_dir, schemas.REQUESTS, requests + requests[:20])
    append_input_file(data_dir, schemas.EXPORT_FILES, exports)
    append_input_file(
        data_dir, schemas.LAUNCH_HISTORY, [_generate_launch(rng, i) for i in range(41)]
    )
    append_input_file(data_dir, schemas.MODEL_LEAVES, _generate_leaves(rng))


def _generate_event(rng, lifespans):
    item = rng.choice(ITEMS)
    event_time = START_TIME + timedelta(
        days=rng.randint(*lifespans[item]), minutes=rng.choice([0, 1439])
    )
    [timestamp_format] = rng.choices(TIMESTAMP_FORMATS, [40, 5, 5, 0.2, 1])
    delay = timedelta(days=rng.choice([0, 1, 1, 2, 4, 10, 70]))
    return item, event_time, event_time.strftime(timestamp_format), event_time + delay


def _inject_nulls(rng, row, delivered_at):
    retained_fields = {
        name: value for name, value in row.items() if rng.random() > 0.03
    }
    return {**retained_fields, "delivered_at": delivered_at}


def _generate_sale(rng, lifespans):
    item, event_time, raw_timestamp, delivered_at = _generate_event(rng, lifespans)
    item_number = ITEMS.index(item) + (rng.random() < 0.04)
    row = {
        "movement_id": rng.randrange(400),
        "sold_at": raw_timestamp,
        "item_number": item_number,
        "item_description": item,
        "family_name": "Zé"[item_number % 2],
        "category_name": ["Bread", "bread", ""][item_number % 3],
        "class_name": "(all)",
        "org_unit_number": rng.randrange(2),
        "quantity_sold": rng.choice(
            [0.0, -400.0, 400.0, 400.0, 800.0, 6000.75, math.nan]
        ),
        "weight_sold": rng.choice([0.0, math.nan]),
        "on_promotion": rng.choice([0, 0, 1]),
        "day_of_week": rng.choice([event_time.weekday(), 0]),
        "sale_month": event_time.month,
        "sale_year": event_time.year,
        "hrs": event_time.hour,
    }
    return _inject_nulls(rng, row, delivered_at)


def _generate_adjustment(rng, lifespans):
    item, _, raw_timestamp, delivered_at = _generate_event(rng, lifespans)
    amount = rng.choice([0.0, -0.0, 250.5, -250.5, math.nan])
    row = {
        "item_description": item,
        "adjusted_at": raw_timestamp,
        "adjustment_amount": amount,
    }
    return _inject_nulls(rng, row, delivered_at)


def _generate_export_file(rng, file_name, source, rows):
    all_fields = schemas.EXPORT_FIELDS[source]
    fields = rng.sample(all_fields, len(all_fields) - rng.randrange(2))
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(field.header for field in fields)
    for row in rng.sample(rows, 12):
        writer.writerow(
            [row.get(field.column) for field in fields][: rng.choice([2, 20, 20])]
        )
    return {
        "file_name": file_name,
        "source_name": source,
        "delivered_at": rng.choice(rows)["delivered_at"],
        "csv_text": buffer.getvalue(),
    }


def _generate_launch(rng, launch_id):
    values = [0.0, -0.5, 199.9, 300.0, 400.0, 500.9, 6000.9, 6001.0]
    features = {name: rng.choice(values) for name in week_columns(4)}
    constant_feature = {"adjustment_amount_week4": 300.0}
    keys_and_label = {
        "launch_id": launch_id,
        "item_description": rng.choice(ITEMS),
        "sales_success": launch_id % 4 // 3,
    }
    return features | constant_feature | keys_and_label


def _generate_request(rng, request_id):
    values = rng.choices(
        [300, "400", 500.9, 199, "lots", None], [30, 30, 3, 1, 1, 1], k=8
    )
    return {
        "request_id": request_id,
        "received_at": START_TIME
        + timedelta(hours=rng.randrange(60), seconds=-rng.randrange(2)),
        "channel": rng.choice(["api", "form"]),
        "payload": (
            json.dumps(dict(zip(SCORING_RANGES.ranges, values)))
            if request_id % 20
            else None
        ),
    }


def _generate_leaves(rng):
    trees = [
        (model_name, tree_no)
        for model_name in ("live", "candidate")
        for tree_no in (3, 8)
    ]
    for i, (model_name, tree_no) in enumerate(trees):
        split = {
            "input_no": rng.randint(1, 8),
            "threshold": rng.choice([0.0, 300.0, 400.0]),
        }
        for above in (False, True):
            yield {
                "leaf_id": 2 * i + above,
                "model_name": model_name,
                "tree_no": tree_no,
                "conditions": [{**split, "above": above}],
                "success_share": rng.choice([0.0, 0.25, 0.75, 1.0]),
            }
