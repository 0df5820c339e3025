"""Test quality metrics against plain Python, and the label model against known accuracies."""

import numpy as np
import pyarrow as pa
import pytest
from tripmill.llm.quality import Rule, fit_label_model
from tripmill.llm.queries import document_quality


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = {
        f"v{i}": np.where(rng.random(len(labels)) < accuracy, labels, -labels)
        * rng.integers(2, size=len(labels))
        for i, accuracy in enumerate(accuracies)
    }
    metrics_df = spark.createDataFrame(
        pa.table({"text_hash": range(len(labels)), **votes})
    )
    model = fit_label_model(
        metrics_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in votes]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.04)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.06)
