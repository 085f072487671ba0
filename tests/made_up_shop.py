"""Generate a small, deliberately dirty synthetic shop dataset for tests.

It has nulls in all nullable columns, duplicate rows, malformed search terms, sessions without a
timestamp, a session id in both train and test, and skewed session, user, product and term keys.
"""

import random
from collections.abc import Collection
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.columns import LABELS, OBJECTIVES
from shelfrank.presets import FEATURES
from shelfrank.ranking.tree import Tree
from shelfrank.sources import schemas

WORDS = ["red", "rod", "old", "cold", "gear", "çanta", "Red"]
SEARCH_TERMS = [
    *WORDS,
    "",
    " ",
    "r.d",
    "(",
    "[a",
    "red|gear",
    "old gear",
    "2+1",
    "gear?",
    "🎒",
]

_START_TIME = datetime(2025, 6, 2)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_synthetic_shop(
    folder: Path,
    sessions: int = 100,
    missing: Collection[str] = (),
    empty: Collection[str] = (),
    layout: schemas.DatasetLayout = schemas.FLAT,
) -> str:
    """Write the tables and an ensemble. Skip ``missing`` tables; ``empty`` tables get no rows."""
    for table, path in layout.paths:
        if table.name not in missing:
            rows = [] if table.name in empty else _rows(table, sessions)
            write_rows(folder / path, table, rows)
    _write_trees(folder / "ranker_trees.parquet")
    fill_values = {
        "selling_price": 77.5,
        "user_age": 30.5,
        "content_ctr": None,
        "no_feature": 9.0,
    }
    fill_columns = {
        "feature": list(fill_values),
        "fill_value": list(fill_values.values()),
    }
    pq.write_table(pa.table(fill_columns), folder / "ranker_fill_values.parquet")
    return str(folder)


def write_rows(path: Path, table: schemas.Table, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def generate_random_tree(rng: random.Random, n_leaves: int, features=FEATURES) -> Tree:
    """Generate an unbalanced tree whose leaf values sum without floating-point error."""
    tree = Tree()
    thresholds = [-0.31, 0.013, 0.11, 0.5, 0.77, 1.5, 3.3, 12.5, 40.5, 130.7]
    for size in range(1, n_leaves):
        split = rng.randrange(size), rng.choice(features), rng.choice(thresholds)
        tree = tree.with_splits([split], [])
    return tree._replace(
        leaf_value=[rng.randint(-(2**20), 2**20) / 2**22 for _ in range(n_leaves)]
    )


def _rows(table: schemas.Table, sessions: int) -> list[dict]:
    rng = random.Random(table.name)
    if table.name.endswith("_sessions"):
        is_train = table is schemas.TRAIN_SESSIONS
        session_numbers = (
            range(sessions) if is_train else range(sessions - 1, sessions + 20)
        )
        rows = [
            row
            for n in session_numbers
            for row in _session(rng, n, n == session_numbers[1])
        ]
    elif table.name.endswith("_metadata"):
        key = next(iter(table.columns))
        return [_generate_row(rng, table) | {key: _id(n)} for n in range(27)]
    elif table is schemas.CONTENT_PRICE_REVIEWS:
        rows = [
            _generate_row(rng, table) | {"content_id_hashed": _id(n % 30)}
            for n in range(120)
        ]
    else:
        rows = [_generate_row(rng, table) for _ in range(400)]
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _session(rng: random.Random, session_number: int, is_hot: bool) -> list[dict]:
    base_row = _generate_row(rng, schemas.TEST_SESSIONS) | {
        "session_id": _id(session_number)
    }
    rows = []
    for _ in range(250 if is_hot else rng.choice([1, 2, 4, 7, 12, 18])):
        product = _sample_skewed(rng, range(30))
        positive_rate = 0.1 + 0.5 * (product % 3 == 1)
        labels = {
            name: rng.choice([None, *[int(rng.random() < positive_rate)] * 9])
            for name in LABELS
        }
        overrides = (
            _generate_row(rng, schemas.TEST_SESSIONS) if rng.random() < 0.05 else {}
        )
        ids = {"session_id": _id(session_number), "content_id_hashed": _id(product)}
        rows.append(base_row | overrides | ids | labels)
    return rows


def _generate_row(rng: random.Random, table: schemas.Table) -> dict:
    return {
        name: None if rng.random() < 0.08 else _generate_value(rng, name, dtype)
        for name, dtype in table.columns.items()
    }


def _generate_value(rng: random.Random, name: str, dtype: str):
    choices = {
        "user_gender": ["female", "male", "Female", "male ", "", "UNKNOWN"],
        "user_birth_year": [1900, 1979, 1980, 1990, 2000, 2001, 2031],
        "user_tenure_in_days": [0, 179, 180, 719, 720, 3000],
        "content_rate_avg": [0.0, 1.5, 3.25, 4.0, 4.01, 4.7],
        "total_order": [-1, 0, 0, 0, 1, 2],
    }
    if name in choices:
        return rng.choice(choices[name])
    if name.endswith("_id_hashed"):
        return _id(_sample_skewed(rng, range(30)))
    if name == "search_term_normalized":
        return _sample_skewed(rng, SEARCH_TERMS)
    if dtype == "string":
        return rng.choice(" , \t\n").join(rng.choices(WORDS, k=rng.randrange(5)))
    if dtype == "double":
        return rng.choice([0.0, 99_999.0, *[round(rng.uniform(5, 300), 2)] * 18])
    if dtype in ("int", "bigint"):
        return rng.choice([0, 0, 1, 2, 5, 40])
    days = rng.randint(-60, 5) if name == "content_creation_date" else rng.randrange(4)
    timestamp = _START_TIME + timedelta(days=days, hours=rng.choice([0, 9, 23]))
    return timestamp.date() if dtype == "date" else timestamp


def _sample_skewed(rng: random.Random, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _id(number: int) -> str:
    return f"{number * 0x9E3779B97F4A7C15 % 2**64:016x}"


def _write_trees(path: Path) -> None:
    rng, rows = random.Random("trees"), []
    for objective in OBJECTIVES:
        for member_no, n_rounds in enumerate([40 if objective == "click" else 6, 3], 1):
            for round_no in range(1, n_rounds + 1):
                tree = generate_random_tree(rng, rng.choice([1, 2, 5, 9]))
                tree_key = {
                    "objective": objective,
                    "member_no": member_no,
                    "round_no": round_no,
                }
                rows.append({"tree_id": len(rows), **tree_key, **tree._asdict()})
    int_list = pa.list_(pa.int32())
    float_list = pa.list_(pa.float64())
    types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.string())]
    schema = pa.schema(
        zip(rows[0], [*types, float_list, int_list, int_list, float_list])
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
