"""Predict at the time of sale which credit instalments will be settled early."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.reports import SETTLED_EARLY, has_status, sale_date
from cardrecon.operators.versions import (
    INSTALMENT_KEY,
    group_by_instalment,
    latest_struct,
)
from cardrecon.storage.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

FEATURES = [
    "identificacao_loja",
    "codigo_produto",
    "meio_captura",
    "log_term",
    "log_gross",
]

# Prior standard deviation of a store, product or channel effect on the log-odds.
_PRIOR_SPREAD = 0.4
_MIN_PROBABILITY = 1e-6


def credit_instalments(reports: DataFrame) -> DataFrame:
    """Return each credit instalment with its sale-time features and `settled_early` label.

    Term and amount are log-transformed and binned to reduce feature cardinality.
    """
    months_to_due = (
        F.greatest(F.datediff("data_vencimento_original", sale_date()), F.lit(1)) / 30
    )
    gross_in_hundreds = (
        F.greatest(F.col("valor_bruto_venda").cast("double"), F.lit(1.0)) / 100
    )
    sale = latest_struct(
        "tipo_produto",
        sale_date().alias("sale_date"),
        "identificacao_loja",
        "codigo_produto",
        "meio_captura",
        F.round(F.log(months_to_due), 1).alias("log_term"),
        F.round(F.log(gross_in_hundreds)).alias("log_gross"),
    )
    instalments = group_by_instalment(reports).agg(
        sale.alias("sale"), F.bool_or(has_status(SETTLED_EARLY)).alias("settled_early")
    )
    credit_rows = instalments.where(F.col("sale.tipo_produto") == "C")
    return credit_rows.select(*INSTALMENT_KEY, "settled_early", "sale.*").drop(
        "tipo_produto"
    )


def predict(reports: DataFrame, train_before: date) -> DataFrame:
    """Train on instalments sold before `train_before` and score the rest with a `probability`.

    The model is a logistic regression whose L2 penalty shrinks rare stores towards the mean.
    It is fitted on pre-aggregated instalment counts, so its iterations never rescan the reports.
    """
    is_training = F.col("sale_date") < train_before
    label = F.col("settled_early")
    instalments, metrics = materialize_with_metrics(
        credit_instalments(reports),
        "credit-instalments",
        training=F.count_if(is_training),
        early=F.count_if(is_training & label),
    )
    training_size = metrics["training"]
    early_count = metrics["early"]
    holdout = instalments.where(~is_training)

    if 0 < early_count < training_size:
        model = _fit(instalments.where(is_training), training_size)
        holdout = model.transform(_with_features(holdout))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((early_count + 1) / (training_size + 2))

    # Round off floating-point noise, which depends on the order in which task results are summed.
    probability = F.greatest(F.round(probability, 6), F.lit(_MIN_PROBABILITY))
    probability = F.least(probability, F.lit(1 - _MIN_PROBABILITY))
    return holdout.select(*INSTALMENT_KEY, label, probability.alias("probability"))


def _with_features(instalments: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=1 << 14
    )
    return hasher.transform(instalments)


def _fit(training_df: DataFrame, training_size: int) -> LogisticRegressionModel:
    label = F.col("settled_early").cast("double").alias("label")
    weighted_samples = materialize(
        training_df.groupBy(*FEATURES, label).count(), "training-cells"
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / (_PRIOR_SPREAD**2 * training_size),
        standardization=False,
        tol=1e-5,
    )
    # Save and reload to drop the training summary, which cannot always be serialized to executors.
    model_path = new_scratch_path(training_df.sparkSession, "early-settlement-model")
    estimator.fit(_with_features(weighted_samples)).save(model_path)
    return LogisticRegressionModel.load(model_path)
