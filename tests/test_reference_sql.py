"""Each query with reference SQL returns the same rows as DuckDB running that
SQL over the same tables, on the small panel and on the copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows
from panelcast.operators import evaluate, features, sites
from panelcast.plans import catalog

CASES = {
    "read_forecast_log": (catalog.read_forecast_log, evaluate.READ_FORECAST_LOG_SQL),
    "latest_forecasts": (catalog.latest_forecasts, evaluate.LATEST_FORECASTS_SQL),
    "label_actuals": (catalog.label_actuals, evaluate.LABEL_ACTUALS_SQL),
    "matched_decisions": (catalog.matched_decisions, evaluate.MATCHED_DECISIONS_SQL),
    "prediction_span": (catalog.prediction_span, evaluate.PREDICTION_SPAN_SQL),
    "go_accuracy": (catalog.go_accuracy, evaluate.GO_ACCURACY_SQL),
    "trailing_year_accuracy": (catalog.trailing_year_accuracy, evaluate.TRAILING_YEAR_ACCURACY_SQL),
    "accuracy_labels": (catalog.accuracy_labels, evaluate.ACCURACY_LABELS_SQL),
    "trailing_year_history": (catalog.trailing_year_history, evaluate.TRAILING_YEAR_HISTORY_SQL),
    "rate_rule_accuracy": (catalog.rate_rule_accuracy, evaluate.RATE_RULE_ACCURACY_SQL),
}
CASES.update({name: (getattr(catalog, name), sql) for name, sql in features.FEATURE_FAMILY_SQL.items()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    query, sql = CASES[name]
    root = os.path.join(data_root, folder)
    assert_same_rows(query(spark, root), sql, root)
