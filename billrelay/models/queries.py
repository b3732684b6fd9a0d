"""Queries that train the models on part of a folder of extracts and score the held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from billrelay.models.catalogue_suggestions import suggest_entries
from billrelay.models.charge_category import ChargeCategoryModel, get_charged_items
from billrelay.models.fund_payment import FundPaymentModel, get_paid_receipts
from billrelay.runtime import materialize
from billrelay.sources.extracts import Extracts


def learned_fund_payment(
    spark: SparkSession, folder: str, split_day: date = date(2025, 6, 1)
) -> DataFrame:
    """Train on receipts before ``split_day`` and return actual and predicted fund payments for the rest."""
    receipts_df = materialize(get_paid_receipts(Extracts(spark, folder)))
    is_train = col("settled_at") < split_day.isoformat()
    model = FundPaymentModel.fit(receipts_df.filter(is_train))
    return model.predict(receipts_df.filter(~is_train)).select(
        "sjh", "zje", "hifp_pay", "baseline_pay", "predicted_pay"
    )


def learned_charge_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each inpatient item's category from its name. Codes ending in 0 or 5 are held out of training."""
    items_df = get_charged_items(Extracts(spark, folder)["inpatient_fees"])
    items_df = materialize(
        items_df.withColumn("held_out", right("item_code", lit(1)).isin("0", "5"))
    )
    return ChargeCategoryModel.fit(items_df.filter(~col("held_out"))).predict(items_df)


def suggest_catalogue_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to three catalogue entries, with evidence, for each charged item without a valid mapping."""
    return suggest_entries(Extracts(spark, folder))
