"""A small synthetic dataset covering the edge cases that the input tables allow.

Keys are skewed: one session has a third of the hits, one client has a third of the sessions, and
one session id is heavily duplicated. Nullable columns are often null, and values include ties,
duplicates and case-only differences.
"""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from leadcast import schemas
from leadcast.config import CATEGORICALS
from leadcast.models.store import MODEL_FEATURES_SCHEMA, MODEL_TREES_SCHEMA
from leadcast.schemas import BIGINT, build_schema
from tests.support import START_ACTION, TARGET_ACTION

LEVELS = [
    "a",
    "a",
    "a",
    "A",
    "b",
    " b",
    "",
    "(none)",
    "it's ${x}\\",
    "я",
    "😀",
    "ﬀ",
    None,
]
SOURCES = [
    "google",
    "google_poisk",
    "google_poisk_web",
    "Google",
    "vk",
    "mail",
    "a.b",
    "ab",
    "",
    None,
]
ITEMS = [
    "ab/cd",
    "ab/cd",
    "ab/ef",
    "AB/cd",
    "gh-ij",
    "gh-ij/k",
    "лада/веста",
    "ab/c6-allway",
    None,
]
ACTIONS = (
    ["view"] * 6
    + ["tap"] * 3
    + ["View", "", START_ACTION, TARGET_ACTION, f"{TARGET_ACTION} ", None]
)
RATES = [
    *(("source", name) for name in ("Google", "ab", "gone", "google", "mail")),
    *(("item", name) for name in ("ab/cd", "gh-ij", "лада/веста")),
    *(("brand", name) for name in ("ab", "gh-ij")),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    choice = rng.choice
    dates = [
        datetime.date(2024, 3, 30) + datetime.timedelta(n)
        for n in (0, 1, 2, 9, 31, 32, 63, 64)
    ]
    dates += [dates[4]] * 4 + [datetime.date(2024, 9, 1), None]
    ids = [f"{rng.randrange(110)}.{n}" for n in range(150)]

    def random_client_id(n: int) -> str | None:
        return choice(
            ["1.0000000001", f"{rng.randrange(40)}.17", f"2.{n:010}"] * 3 + [None]
        )

    sessions = [
        {
            "session_id": session_id,
            "client_id": random_client_id(n),
            "visit_date": choice(dates),
            "visit_time": choice(
                ["00:00:00", "23:59:59", "10:00:00", "24:00:00", "9:00", "", None]
            ),
            "visit_number": choice([1, 1, 2, 3, 9, 0, -1, None]),
            **{name: choice(LEVELS) for name in CATEGORICALS},
        }
        for n, session_id in enumerate(ids[:140] + ids[:15] + [ids[1]] * 60)
    ]

    def random_url() -> str | None:
        item = choice(ITEMS)
        source = choice(SOURCES + [f"once{rng.randrange(99)}"])
        path = f"x/cars/all/{item}" if item else choice(["x/", "X/", "x/cars/all/ab"])
        key = choice(["?", "?p=1&to=2&"]) + choice(["utm_source", "utm_source_1"])
        query = "" if source is None else f"{key}={source}"
        return choice([path + query] * 12 + ["", None])

    hits = [
        {
            "session_id": choice(
                [ids[0]] * 6 + [choice(ids[5:]) for _ in range(10)] + [ids[1], None]
            ),
            "hit_date": choice(dates),
            "hit_time": choice([None, 0.0, 1.5]),
            "hit_number": choice([1, 1, 2, 3, 4, 5, 63, 64, 65, -1, 2**31 - 1, None]),
            "hit_referer": choice([None, "r", "s"]),
            "hit_page_path": random_url(),
            "event_action": choice(ACTIONS),
        }
        for _ in range(700)
    ]
    hits += hits[:40] + hits[:1] * 30
    # The hot-key session converts late, so that scanning its hits spans many slices.
    for row in hits:
        if row["session_id"] == ids[0] and row["event_action"] in (
            START_ACTION,
            TARGET_ACTION,
        ):
            row["hit_number"] = choice([64, 65])

    run_times = [
        datetime.datetime(2024, m, 1, tzinfo=datetime.timezone.utc)
        for m in (6, 7, 8, 9)
    ]
    prediction_log = [
        {
            "session_id": choice(
                [ids[0], ids[0], choice(ids), choice(ids), choice(ids), "unknown", None]
            ),
            "prediction": choice([0, 0, 1, 1, 2, None]),
            "date_time": choice([*run_times, None]),
        }
        for _ in range(300)
    ]

    inputs = [
        ("numeric", "visit_number"),
        *(("category", name) for name in CATEGORICALS),
        *RATES,
    ]
    features, trees = [], []
    for model_name, model_inputs in (("last", inputs), ("previous", inputs[:-3])):
        for index, (family, name) in enumerate(model_inputs):
            features.append(
                {
                    "model_name": model_name,
                    "feature_no": index,
                    "feature_family": family,
                    "feature_name": name,
                }
            )
        for index in range(12):
            split_features = [
                choice(model_inputs[:4] + model_inputs[14:]) for _ in range(3)
            ]
            split_features[2] = choice(split_features)
            leaves = [rng.randint(-8, 8) / 8 for _ in range(8)]
            splits = [_random_tree_split(rng, *feature) for feature in split_features]
            trees.append(
                {
                    "model_name": model_name,
                    "tree_no": index,
                    "splits": splits,
                    "leaf_values": leaves,
                }
            )

    for name, rows, schema in (
        ("sessions", sessions, schemas.SESSIONS_SCHEMA),
        ("hits", hits, schemas.HITS_SCHEMA),
        ("prediction_log", prediction_log, schemas.PREDICTION_LOG_SCHEMA),
        (
            "model_features",
            features,
            build_schema(*build_schema(feature_id=BIGINT), *MODEL_FEATURES_SCHEMA),
        ),
        (
            "model_trees",
            trees,
            build_schema(*build_schema(tree_id=BIGINT), *MODEL_TREES_SCHEMA),
        ),
    ):
        keys = rng.sample(range(-50, 10**12, 997), len(rows))
        keyed_rows = [{schema.names[0]: key, **row} for key, row in zip(keys, rows)]
        pq.write_table(
            pa.Table.from_pylist(keyed_rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _random_tree_split(rng: random.Random, family: str, name: str) -> dict:
    split = {"feature_family": family, "feature_name": name}
    if family == "category":
        return {**split, "levels": rng.sample(LEVELS[2:-1], rng.randint(0, 4))}
    return {**split, "border": rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0])}
