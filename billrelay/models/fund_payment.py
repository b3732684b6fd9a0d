"""Model the share of an outpatient receipt that the insurance fund pays.

The share depends on the scheme, the region and, through the deductible, the bill amount. A ridge
regression on those codes is fitted in one pass. Feature hashing keeps the model size fixed regardless
of cardinality and handles unseen codes without a special case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    nanvl,
    rtrim,
    sqrt,
)

from billrelay.operators.keyed import KEY, first_per_key
from billrelay.plans.settlements import outpatient_settlements
from billrelay.sources.extracts import Extracts

VISIT_CODES = ("insutype", "insuplc_admdvs", "med_type")

_HASHED_FEATURES = 512
_RIDGE = 1e-3

# Round shares so that predictions do not depend on floating-point summation order across tasks.
_SHARE_PLACES = 6


def get_paid_receipts(extracts: Extracts) -> DataFrame:
    """Return training examples: positive receipts with their visit codes and the fund payment ``hifp_pay``."""
    receipt_key = "rtrim(sjh)"
    visits_df = first_per_key(
        extracts.insurer("visit"), receipt_key, ["xh"], VISIT_CODES
    )
    payments_df = first_per_key(
        extracts.insurer("settlement"), receipt_key, ["xh"], ["hifp_pay"]
    )
    return (
        outpatient_settlements(extracts)
        .filter(isnotnull("settled_at") & (col("bill_total") > 0))
        .selectExpr(f"receipt AS {KEY}", "settled_at", "bill_total AS zje")
        .join(visits_df, KEY)
        .join(payments_df.filter(isnotnull("hifp_pay")), KEY)
        .withColumnRenamed(KEY, "sjh")
    )


def _build_features() -> dict[str, Column]:
    return {
        **{f"{code}_code": rtrim(code) for code in VISIT_CODES},
        "size_band": floor(log2("zje")).cast("string"),
    }


def _clamp_share(value: Column) -> Column:
    return least(greatest(nanvl(value, lit(0.0)), lit(0.0)), lit(1.0))


@dataclass(frozen=True)
class FundPaymentModel:
    """A fitted model of the fund's share, with ``overall_share`` as its baseline."""

    overall_share: float
    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> FundPaymentModel:
        """Fit on :func:`get_paid_receipts` output. Large bills get more weight because their errors cost more."""
        total_paid, total_billed = train_df.agg(F.sum("hifp_pay"), F.sum("zje")).first()
        if total_billed is None:
            return cls(0.0, None)
        features = _build_features()
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
        )
        regression = LinearRegression(
            weightCol="weight", regParam=_RIDGE, solver="normal", predictionCol="share"
        )
        share = col("hifp_pay").cast("double") / col("zje")
        labelled_df = train_df.withColumns(
            {**features, "label": _clamp_share(share), "weight": sqrt("zje")}
        )
        return cls(
            float(total_paid / total_billed),
            Pipeline(stages=[hasher, regression]).fit(labelled_df),
        )

    def predict(self, receipts_df: DataFrame) -> DataFrame:
        """Add ``baseline_pay`` (overall share times the bill) and ``predicted_pay`` (between 0 and the bill)."""
        if self.pipeline:
            scored_df = self.pipeline.transform(
                receipts_df.withColumns(_build_features())
            )
        else:
            scored_df = receipts_df.withColumn("share", lit(self.overall_share))
        bill_amount = col("zje").cast("double")
        return scored_df.select(
            *receipts_df.columns,
            (bill_amount * self.overall_share).alias("baseline_pay"),
            (bill_amount * _clamp_share(F.round("share", _SHARE_PLACES))).alias(
                "predicted_pay"
            ),
        )
