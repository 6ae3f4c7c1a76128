from __future__ import annotations

from itertools import permutations, product

import pytest

from leadcast import (
    SchemaError,
    UnknownModelError,
    load_model,
    load_scores,
    save_model,
    schemas,
)
from leadcast.features.vocabulary import Feature
from leadcast.models import explain
from leadcast.models.scoring import score_features
from leadcast.models.trees import Split, Tree, TreeModel
from leadcast.schemas import BIGINT, INT, STRING, build_schema
from tests import by_hand
from tests.support import assert_same_rows, data_dir, to_records, table

NUMBER = Feature("numeric", "visit_number")
CITY = Feature("category", "geo_city")
ITEM = Feature("item", "it's-${a}")
BRAND = Feature("brand", "it's-${a}")

MODEL = TreeModel(
    (NUMBER, CITY, ITEM, BRAND),
    (
        Tree(0, (), (-1.0,)),
        Tree(
            1,
            (Split(NUMBER, -5.0), Split(CITY, levels=("(none)", "я\\"))),
            (0.0, 0.5, 1.0, -2.0),
        ),
        Tree(
            2,
            (
                Split(ITEM, 0.0),
                Split(BRAND, 0.5),
                Split(ITEM, 0.5),
                Split(CITY, levels=("", "я\\")),
            ),
            tuple(leaf * leaf % 7 / 4 for leaf in range(16)),
        ),
    ),
)


@pytest.fixture
def features(spark):
    rate_lists = [
        [],
        [(*BRAND, 1.0), (*ITEM, 0.5)],
        [(*ITEM, 0.75), ("item", "unknown", 1.0)],
    ]
    rows = product([None, -5, 3], [None, "", "я\\", "Я\\"], rate_lists)
    schema = build_schema(
        row_no=BIGINT, visit_number=INT, geo_city=STRING, rates=schemas.RATE_LIST_TYPE
    )
    return table(spark, schema, [(row_no, *row) for row_no, row in enumerate(rows)])


def test_scores_match_reference_implementation(features):
    scores = [
        by_hand.score(by_hand.input_values(row, MODEL), MODEL)
        for row in to_records(features)
    ]
    assert 0.0 in scores
    assert_same_rows(
        score_features(features, MODEL).select("row_no", "score", "prediction"),
        [(row_no, score, int(score > 0)) for row_no, score in enumerate(scores)],
    )


def test_shap_values_match_mean_marginal_contributions(features):
    orderings = list(permutations(MODEL.features))
    expected = []
    for row in to_records(features):
        row_values, contributions = by_hand.input_values(row, MODEL), dict.fromkeys(
            MODEL.features, 0.0
        )
        for ordering in orderings:
            values = by_hand.input_values({}, MODEL)
            for feature in ordering:
                previous_score = by_hand.score(values, MODEL)
                values[feature] = row_values[feature]
                contributions[feature] += by_hand.score(values, MODEL) - previous_score
        expected += [
            (row["row_no"], *f, total / len(orderings))
            for f, total in contributions.items()
            if total
        ]
    assert_same_rows(explain.compute_shap_values(features, MODEL, ["row_no"]), expected)


def test_schema_error_names_missing_feature_column(features):
    with pytest.raises(SchemaError, match="'geo_city' is missing"):
        score_features(features.drop("geo_city"), MODEL)


def test_save_model_is_atomic(spark, tmp_path):
    old_model = load_model(spark, data_dir("sf0.001"), "previous")
    model_dir = str(tmp_path)
    save_model(spark, old_model, {"f1_test": 0.25}, model_dir)
    # Simulate the partial output of an interrupted save.
    (tmp_path / "last" / "v000002").mkdir()
    (tmp_path / "last" / "v000002" / "model.json").write_text("{")
    assert (load_model(spark, model_dir), load_scores(spark, model_dir)) == (
        old_model,
        {"f1_test": 0.25},
    )

    save_model(spark, MODEL, {"f1_test": 0.5}, model_dir)
    assert (load_model(spark, model_dir), load_scores(spark, model_dir)) == (
        MODEL,
        {"f1_test": 0.5},
    )


def test_rejects_unknown_and_invalid_model_names(spark, tmp_path):
    for model_dir in (data_dir("sf0.001"), str(tmp_path / "absent")):
        with pytest.raises(UnknownModelError, match="no model 'Last'"):
            load_model(spark, model_dir, "Last")
    with pytest.raises(ValueError, match="no model name"):
        save_model(spark, MODEL, {}, str(tmp_path), "../elsewhere")
