"""Evaluate the models on held-out data."""

from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest

from billrelay.models import queries
from billrelay.plans.queries import catalogue_mapping


def test_fund_payment_model_beats_overall_ratio_baseline(spark, data_dir):
    receipts = queries.learned_fund_payment(spark, str(data_dir / "sf0.1")).collect()
    baseline_mae, model_mae = (
        mean(abs(receipt[column] - float(receipt.hifp_pay)) for receipt in receipts)
        for column in ("baseline_pay", "predicted_pay")
    )
    assert len(receipts) >= 1000
    assert model_mae <= 0.7 * baseline_mae


def test_charge_category_model_beats_majority_class_baseline(spark, data_dir):
    items = (
        queries.learned_charge_category(spark, str(data_dir / "sf0.1"))
        .dropna(subset="known_category")
        .collect()
    )
    train_counts = Counter(item.known_category for item in items if not item.held_out)
    held_out = [item for item in items if item.held_out]
    baseline_accuracy = mean(
        item.known_category == train_counts.most_common(1)[0][0] for item in held_out
    )
    assert (
        mean(item.known_category == item.predicted_category for item in held_out)
        >= baseline_accuracy + 0.3
    )
    assert {item.predicted_category for item in items} <= set(train_counts)
