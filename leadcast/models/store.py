"""Saving and loading models by name.

A model folder can contain two kinds of model. Exported models are stored in the ``model_features``
and ``model_trees`` tables. Models trained by this package are stored in ``<name>/v<number>/`` as
``model.json`` and ``scores.json``. Saving creates a new version and loading reads the latest complete
one, so updates are atomic: a scoring job never sees a missing or partially written model.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from leadcast import filesystem
from leadcast.config import DEFAULT_MODEL, FeatureRules
from leadcast.features.vocabulary import Feature
from leadcast.models.trees import Split, Tree, TreeModel
from leadcast.operators.bounded import collect_bounded
from leadcast.schemas import DOUBLE, INT, STRING, build_schema
from leadcast.sources.tables import table_path

MAX_EXPORTED_ROWS = 200_000

MODEL_FEATURES_SCHEMA = build_schema(
    model_name=STRING, feature_no=INT, feature_family=STRING, feature_name=STRING
)
_EXPORTED_SPLIT_SCHEMA = build_schema(
    feature_family=STRING, feature_name=STRING, border=DOUBLE, levels=ArrayType(STRING)
)
MODEL_TREES_SCHEMA = build_schema(
    model_name=STRING,
    tree_no=INT,
    splits=ArrayType(_EXPORTED_SPLIT_SCHEMA),
    leaf_values=ArrayType(DOUBLE),
)

_MODEL_NAME_PATTERN = re.compile(r"\w[\w.-]*")
_VERSION_PATTERN = re.compile(r"v[0-9]{6}")


class UnknownModelError(LookupError):
    """Raised when no model exists with the requested name."""


def load_model(
    spark: SparkSession, folder: str, name: str = DEFAULT_MODEL
) -> TreeModel:
    """Load the latest saved version of ``name`` from ``folder``, falling back to the exported tables."""
    version_path = _find_latest_version(spark, folder, name)
    if version_path:
        return _deserialize_model(
            json.loads(filesystem.read_text(spark, f"{version_path}/model.json"))
        )
    exported_models = {}
    if filesystem.exists(spark, table_path(folder, "model_trees")):
        exported_models = load_exported_models(spark, folder, only=name)
    if name not in exported_models:
        raise UnknownModelError(f"There is no model '{name}' in {folder}")
    return exported_models[name]


def load_exported_models(
    spark: SparkSession, folder: str, only: str | None = None
) -> dict[str, TreeModel]:
    """Load the exported models in ``folder`` that have at least one tree, keyed by name."""

    def read_rows_by_model(table: str, schema: StructType) -> dict[str, list[Row]]:
        df: DataFrame = spark.read.schema(schema).parquet(table_path(folder, table))
        if only is not None:
            df = df.filter(F.col("model_name") == only)
        rows_by_model: dict[str, list[Row]] = {}
        rows = collect_bounded(df, MAX_EXPORTED_ROWS, f"rows in {table}")
        for row in sorted(rows, key=lambda row: row[:2]):
            rows_by_model.setdefault(row.model_name, []).append(row)
        return rows_by_model

    features_by_model = read_rows_by_model("model_features", MODEL_FEATURES_SCHEMA)
    return {
        name: TreeModel(
            tuple(
                Feature(row.feature_family, row.feature_name)
                for row in features_by_model.get(name, [])
            ),
            tuple(_parse_exported_tree(row) for row in tree_rows),
        )
        for name, tree_rows in read_rows_by_model(
            "model_trees", MODEL_TREES_SCHEMA
        ).items()
    }


def save_model(
    spark: SparkSession,
    model: TreeModel,
    scores: Mapping,
    folder: str,
    name: str = DEFAULT_MODEL,
) -> None:
    """Save a model and its scores as a new version of ``name``."""
    validate_model_name(name)
    next_version = (
        max(
            (int(version[1:]) for version in _list_versions(spark, folder, name)),
            default=0,
        )
        + 1
    )
    version_path = f"{folder}/{name}/v{next_version:06d}"
    filesystem.create_text(
        spark, f"{version_path}/model.json", json.dumps(_serialize_model(model))
    )
    filesystem.create_text(
        spark, f"{version_path}/scores.json", json.dumps(dict(scores), indent=2)
    )
    filesystem.create_text(spark, f"{version_path}/{filesystem.SUCCESS_MARKER}", "")


def load_scores(spark: SparkSession, folder: str, name: str = DEFAULT_MODEL) -> dict:
    """Load the scores of the latest version of ``name``, or an empty dict if it was never saved."""
    version_path = _find_latest_version(spark, folder, name)
    return (
        json.loads(filesystem.read_text(spark, f"{version_path}/scores.json"))
        if version_path
        else {}
    )


def validate_model_name(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not a valid model name."""
    if not _MODEL_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"'{name}' is no model name; use letters, digits, '_', '.' and '-'"
        )


def _list_versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    if not _MODEL_NAME_PATTERN.fullmatch(name):
        return []
    return [
        v
        for v in filesystem.list_names(spark, f"{folder}/{name}")
        if _VERSION_PATTERN.fullmatch(v)
    ]


def _find_latest_version(spark: SparkSession, folder: str, name: str) -> str | None:
    paths = (
        f"{folder}/{name}/{version}"
        for version in reversed(_list_versions(spark, folder, name))
    )
    return next((path for path in paths if filesystem.is_complete(spark, path)), None)


def _build_split(
    feature: Feature, border: float | None, levels: list[str] | None
) -> Split:
    non_null_levels = (
        None
        if levels is None
        else tuple(level for level in levels if level is not None)
    )
    return Split(feature, border, non_null_levels)


def _parse_exported_tree(row: Row) -> Tree:
    splits = (
        _build_split(
            Feature(split.feature_family, split.feature_name),
            split.border,
            split.levels,
        )
        for split in row.splits
    )
    return Tree(row.tree_no, tuple(splits), tuple(row.leaf_values))


def _serialize_model(model: TreeModel) -> dict:
    """Convert a model to a dict, deduplicating shared splits because level lists can be long."""
    split_indices = {split: index for index, split in enumerate(model.splits)}
    return {
        "rules": asdict(model.rules),
        "features": model.features,
        "splits": [
            {"feature": s.feature, "border": s.border, "levels": s.levels}
            for s in split_indices
        ],
        "trees": [
            dict(
                number=tree.number,
                splits=[split_indices[s] for s in tree.splits],
                leaves=tree.leaves,
            )
            for tree in model.trees
        ],
    }


def _deserialize_model(document: dict) -> TreeModel:
    splits = [
        _build_split(Feature(*s["feature"]), s["border"], s["levels"])
        for s in document["splits"]
    ]
    trees = (
        Tree(
            tree["number"],
            tuple(splits[index] for index in tree["splits"]),
            tuple(tree["leaves"]),
        )
        for tree in document["trees"]
    )
    features = tuple(Feature(*feature) for feature in document["features"])
    return TreeModel(
        features, tuple(trees), FeatureRules.from_document(document.get("rules", {}))
    )
