"""Small raw tables that cover edge cases. All rows are synthetic test data.

One skewed series holds a third of the rows and repeats one time step eighty times. Keys are null,
empty, the literal "None", differ only in case or whitespace, or collide when concatenated. Time
steps have gaps and negative values, and some test rows overlap the training range. Numeric values
include null, NaN, infinities and negatives.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lagwright import schema
from lagwright.schema import RAW_FEATURES, SERIES_KEYS

SCHEMAS = {
    "panel_train": schema.TRAIN_SCHEMA,
    "panel_test": schema.TEST_SCHEMA,
    "panel_feed": schema.FEED_SCHEMA,
    "target_releases": schema.RELEASE_SCHEMA,
    "submission_lines": schema.SUBMISSION_LINE_SCHEMA,
    "submissions": schema.SUBMISSION_SCHEMA,
    "cv_folds": schema.FOLD_SCHEMA,
}

HOT_SERIES = ("hot", "s", "X", 3)
MISSING_VALUES = (None, np.nan, np.inf, -np.inf)
EDGE_CASE_IDS = (
    "",
    " padded ",
    'with "quotes"',
    "with,comma",
    "two\nlines",
    "cr\rlf\r\n",
    "#1",
    "\\N",
)
START = datetime(2024, 3, 9, 22, tzinfo=UTC)

# Maps each series key to its (training steps, test steps).
_SERIES = {
    HOT_SERIES: ([*range(-150, 241), *[180] * 80], [*range(241, 420), *[250] * 40]),
    ("A", "s", "X", 1): (range(120, 241), range(241, 280)),
    ("A", "s", "X", 10): (range(100, 241, 2), range(241, 300, 3)),
    ("A", "s", "Y", 3): ([*range(130, 170), *range(200, 241)], range(290, 300)),
    ("a", "s", "Y", 1): (range(150, 241), [160, 200, 200, 240, 241, 242]),
    ("A ", "", "Y", 0): (range(170, 230), range(241, 250)),
    ("p_q", "r", "X", 1): (range(165, 241), range(241, 246)),
    ("p", "q_r", "X", 1): (range(160, 236), range(241, 246)),
    (None, "s", "X", 1): (range(170, 225), range(241, 245)),
    ("None", "s", "X", 1): (range(175, 241), range(241, 245)),
    ("A", None, "Y", 1): (range(170, 225), range(241, 243)),
    ("A", "s", None, -2): (range(170, 225), range(241, 243)),
    (None, "keyless", None, 1): (range(176, 184), range(241, 243)),
    ("A", "s", "None", -2): (range(172, 228), []),
    ("\uffee", "constant", "Y", 10): (range(160, 241), range(241, 250)),
    ("\U0001f600", "weightless", "Y", 20): (range(180, 241), range(241, 245)),
    ("A", "unlabelled", "Z", 1): (range(200, 241), range(241, 244)),
    ("A", "single", "X", 1): ([7], []),
    ("new", "new", "W", 5): ([], range(241, 280)),
}


def _maybe_missing(
    rng: np.random.Generator, value: float, probability: float
) -> float | None:
    return (
        MISSING_VALUES[rng.integers(len(MISSING_VALUES))]
        if rng.random() < probability
        else value
    )


def _generate_row(rng: np.random.Generator, keys: tuple, step: int) -> dict:
    values = rng.normal(size=len(RAW_FEATURES))
    values[2:6] = rng.random() < 0.1, 4.0, rng.integers(3), 1e6 + values[5]
    target = 0.1 * values[0] - 0.05 * (values[1] > 0) + 0.02 * rng.normal()
    weight = rng.choice([0.0, -1.0, *rng.uniform(5, 80, 30)])
    return {
        "id": f"{rng.integers(1 << 40):x}",
        **dict(zip(SERIES_KEYS, keys)),
        "ts_index": step,
        **{
            name: _maybe_missing(rng, value, 0.001)
            for name, value in zip(RAW_FEATURES, values)
        },
        "y_target": {"constant": 0.1, "unlabelled": None}.get(
            keys[1], _maybe_missing(rng, target, 0.004)
        ),
        "weight": 0.0 if keys[1] == "weightless" else _maybe_missing(rng, weight, 0.01),
    }


def _generate_panel(rng: np.random.Generator, split_index: int) -> list[dict]:
    rows = [
        _generate_row(rng, keys, step)
        for keys, steps in _SERIES.items()
        for step in steps[split_index]
    ]
    rng.shuffle(rows)
    for row, edge_case_id in zip(rows, EDGE_CASE_IDS):
        row["id"] = edge_case_id
    return rows


def _generate_feed(rng: np.random.Generator, train: list[dict]) -> list[dict]:
    def make_update(row: dict) -> dict:
        new_row = _generate_row(
            rng, tuple(row[key] for key in SERIES_KEYS), row["ts_index"]
        )
        return new_row | {"id": row["id"]}

    changes = [make_update(row) for row in train[:25] + train[:5] + [train[30]] * 60]
    changes += [{"id": row["id"], "change_kind": "delete"} for row in train[20:40]]
    changes += [
        _generate_row(rng, keys, step)
        for keys in list(_SERIES)[::3]
        for step in (5, 180, 239)
    ]
    changes += [
        train[50],
        train[51] | {"sub_code": "moved"},
        train[52] | {"feature_a": 9.0},
    ]
    changes += [
        {"id": "never seen", "change_kind": "delete"},
        train[53] | {"weight": -np.inf},
    ]
    invalid_overrides = [
        {"id": None},
        {"horizon": None},
        {"ts_index": None},
        {"weight": -1.0},
    ]
    invalid_overrides += [{"change_kind": kind} for kind in (None, "UPSERT", "delete ")]
    changes += [make_update(train[60]) | override for override in invalid_overrides]
    deliveries = []
    for delivery_id, change in enumerate(changes):
        changed_at = START + timedelta(hours=5 * int(rng.integers(12)))
        delay = timedelta(
            microseconds=int(rng.choice([0, 3_600_000_000, 3_600_000_001, 1e11]))
        )
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        deliveries.append(
            {
                "delivery_id": delivery_id,
                "change_kind": "upsert",
                **timestamps,
                **change,
            }
        )
    return deliveries + deliveries[::7]


def _generate_releases(rng: np.random.Generator, test: list[dict]) -> list[dict]:
    regular_rows = [row for row in test if row["id"] not in EDGE_CASE_IDS]
    releases = [
        {
            "release_id": release_id,
            "id": row["id"],
            "y_target": _maybe_missing(rng, 0.1 * rng.normal(), 0.05),
            "weight": _maybe_missing(
                rng, rng.choice([0.0, -1.0, *rng.uniform(5, 80, 20)]), 0.05
            ),
            "released_at": START + timedelta(days=int(rng.integers(3))),
        }
        for release_id, row in enumerate(
            regular_rows[:200]
            + regular_rows[:60]
            + regular_rows[:1] * 80
            + [{"id": "other"}]
        )
    ]
    return releases + releases[::9]


def _generate_submission_lines(
    rng: np.random.Generator, test: list[dict]
) -> list[dict]:
    ids = [row["id"] for row in test if row["id"] not in EDGE_CASE_IDS]
    valid_lines = [
        "id,prediction",
        *(f"{row_id},{0.05 * rng.normal():.5f}" for row_id in ids),
    ]
    spreadsheet_lines = ['\ufeff"ID", "Prediction"\r']
    spreadsheet_lines += [f'"{row_id}",{rng.normal():.2E}\r' for row_id in ids]
    # Deliberately malformed lines (synthetic test data).
    predictions = [
        "1.",
        ".5",
        "+1e2",
        "-0",
        ".",
        "",
        "1e",
        "1e999",
        "NaN",
        "inf",
        "0x10",
        "1d",
        "1_0",
    ]
    predictions += [
        "1.2.3",
        "\u0661",
        " 1 ",
        "\t1",
        "1\n",
        '"1"',
        '""1""',
        '" 1"',
        '"',
        "9" * 2000,
    ]
    malformed_lines = [
        None,
        "",
        "   ",
        "\r",
        "\ufeff",
        "\ufeff\ufeff",
        "\t",
        "a;1",
        "a,1,",
        '"a,b",1',
        ",1",
    ]
    malformed_lines += [
        "\u0130d,prediction",
        "unknown,1",
        f"{ids[0].upper()}x,1",
        f"{ids[1]},1\r\r",
    ]
    malformed_lines += [
        f"{row_id},{prediction}" for row_id, prediction in zip(ids, predictions)
    ]
    malformed_lines += [f" {ids[40]} ,{index}" for index in range(600)]
    files = {
        1: valid_lines,
        2: spreadsheet_lines,
        3: malformed_lines,
        4: valid_lines[::-1],
    }
    files |= {5: valid_lines[:9], 99: valid_lines[:3]}
    lines = [
        (submission_id, text)
        for submission_id, file_lines in files.items()
        for text in file_lines
    ]
    return [
        {"line_id": line_id, "submission_id": submission_id, "line_text": text}
        for line_id, (submission_id, text) in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every raw table, keyed by table name."""
    rng = np.random.default_rng(seed)
    train = _generate_panel(rng, 0)
    test = _generate_panel(rng, 1)
    for row in test[10:20]:
        row["feature_a"] = 50.0 * rng.normal()
    # Two overlapping folds, one that precedes every complete row, and one with no rows to score.
    folds = [(1, 179, 0, 30), (7, 200, 5, 25), (3, -140, 0, 10), (4, 240, 0, 30)]
    return {
        "panel_train": train,
        "panel_test": test,
        "panel_feed": _generate_feed(rng, train),
        "target_releases": _generate_releases(rng, test),
        "submission_lines": _generate_submission_lines(rng, test),
        "submissions": [
            {"submission_id": submission_id} for submission_id in range(1, 7)
        ],
        "cv_folds": [dict(zip(schema.FOLD_SCHEMA.names, fold)) for fold in folds],
    }


def write_tables(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write the raw tables as Parquet files. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, table_schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
