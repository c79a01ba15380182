"""Cluster cards into segments by transaction volume, spend and burstiness."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log, log1p

from cardsieve.operators.velocity import CARD_PERIOD_KEYS, with_period
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.sources.storage import cached, materialize

SEGMENT_FEATURES = ("log_txns", "log_amount", "log_peak")


def compute_card_features(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each card's log transaction count, mean log amount and log peak count per period."""
    # Use decimals so equal amounts give equal means. Standardization would amplify floating-point noise.
    log_amount = log1p(F.abs("amount")).cast("decimal(18, 15)")
    return (
        with_period(txns.dropna(subset=["card_id", "purchase_ts"]), rules.period)
        .groupBy(*CARD_PERIOD_KEYS)
        .agg(count("*").alias("txns"), F.sum(log_amount).alias("log_amounts"))
        .groupBy("card_id")
        .agg(
            log(F.sum("txns")).alias("log_txns"),
            (F.sum("log_amounts") / F.sum("txns")).cast("double").alias("log_amount"),
            log(F.max("txns")).alias("log_peak"),
        )
    )


def fit_segments(
    features: DataFrame, path: str, n_segments: int = 6, n_restarts: int = 3
) -> None:
    """Standardize the features, fit k-means with several seeds, and save the lowest-cost pipeline to `path`."""
    if not any(
        features.agg(
            *(F.min(feature) < F.max(feature) for feature in SEGMENT_FEATURES)
        ).first()
    ):
        # Spark's k-means needs at least two distinct points.
        PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")]
        ).save(path)
        return
    assembler = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="traits")
    scaler = StandardScaler(inputCol="traits", outputCol="scaled", withMean=True).fit(
        assembler.transform(features)
    )
    k_means = KMeans(
        featuresCol="scaled",
        predictionCol="segment",
        k=n_segments,
        initSteps=5,
        tol=0.02,
        maxIter=100,
    )
    with cached(
        scaler.transform(assembler.transform(features)).select("scaled")
    ) as scaled_df:
        models = [
            k_means.fit(scaled_df, {k_means.seed: seed}) for seed in range(n_restarts)
        ]
    PipelineModel(
        [assembler, scaler, min(models, key=lambda model: model.summary.trainingCost)]
    ).save(path)


def assign_segments(features: DataFrame, path: str) -> DataFrame:
    """Add a `segment` column from the saved model's nearest centroid. Also works for unseen cards."""
    return (
        PipelineModel.load(path)
        .transform(features)
        .select(*features.columns, "segment")
    )


def segment_cards(
    txns: DataFrame, path: str, n_segments: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit a segmentation model on `txns`, save it to `path`, and return each card's features and segment."""
    features = materialize(compute_card_features(txns, rules))
    fit_segments(features, path, n_segments)
    return assign_segments(features, path)
