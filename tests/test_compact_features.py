"""Trees read every one-hot block as one category; importances are still told by slot."""

import pytest

from farelens.ml.encoders import FeatureLayout
from farelens.ml.importances import slot_importances
from farelens.ml.models import TREE_FEATURES, make_regressor


@pytest.fixture(scope="module")
def prepared(spark):
    rows = [(i, float(i % 7), "abcd"[i % 4], "xyz"[i % 3], 2.0 * (i % 4 == 1) + 0.01 * (i % 7)) for i in range(600)]
    data = spark.createDataFrame(rows, "id int, n double, k string, m string, price_log double")
    layout = FeatureLayout(numeric=["n"], bucketed=[], categorical=["k", "m"])
    model = layout.pipeline().fit(data)
    return layout, model, model.transform(data).persist()


def test_compact_vector_tells_the_same_as_the_indicators(prepared):
    layout, model, rows = prepared
    sizes = [len(block) for block in layout.compact_slots(model)]
    assert sizes == [1, 4, 3]
    for r in rows.select("features", TREE_FEATURES).take(50):
        full, compact = r[0].toArray(), r[1].toArray()
        assert full[0] == compact[0] and len(compact) == 3
        assert full[1:5].argmax() == compact[1] and full[5:8].argmax() == compact[2]


def test_the_category_that_sets_the_fare_gets_the_importance(spark, prepared, tmp_path):
    layout, model, rows = prepared
    forest = make_regressor("random_forest", 5, tree_features=TREE_FEATURES).fit(rows)
    found = {r.feature: r.importance for r in slot_importances(spark, forest, layout.compact_slots(model), str(tmp_path / "forest")).collect()}
    assert sorted(found) == sorted(layout.slot_names(model)) and sum(found.values()) == pytest.approx(1)
    assert min(found.values()) >= 0 and found["k_b"] > 0.95
