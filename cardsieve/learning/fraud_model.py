"""Train a fraud model on reviewed transactions and evaluate it on a time-based holdout set."""

from datetime import datetime
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    get,
    lit,
    try_divide,
    when,
)

from cardsieve.functions.predicates import is_flagged
from cardsieve.learning.features import FEATURES, compute_features
from cardsieve.operators.lookups import labels
from cardsieve.operators.screening import screen
from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.sources.storage import cached, materialize, write_table

_MIN_PARTITIONS = 8
_EXAMPLES_PER_PARTITION = 500_000
_SCORE_STEPS = 10_000


def get_labelled_as_of(
    features: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the transactions ingested and reviewed before `cutoff`, with their labels as of that time."""
    known_labels = labels(reviews.filter(col("reviewed_ts") < cutoff))
    return features.filter(col("ingest_ts") < cutoff).join(known_labels, "seq")


def train(examples: DataFrame, path: str) -> None:
    """Fit a random forest on features labelled with `is_fraud` and save it to `path`.

    Examples are first partitioned and sorted by `seq` so that training is reproducible on any cluster.
    If the training set is empty, the saved pipeline has no classifier and every transaction scores 0.
    """
    stages = [
        RegexTokenizer(inputCol="item", outputCol="item_words"),
        HashingTF(
            inputCol="item_words", outputCol="item_vector", numFeatures=128, binary=True
        ),
        VectorAssembler(inputCols=[*FEATURES, "item_vector"], outputCol="features"),
        RandomForestClassifier(
            numTrees=24,
            maxDepth=8,
            minInstancesPerNode=3,
            featureSubsetStrategy="0.4",
            seed=1,
        ),
    ]
    training_data = materialize(
        examples.select(
            "seq", "item", *FEATURES, col("is_fraud").cast("double").alias("label")
        )
    )
    num_examples = training_data.count()
    num_partitions = max(_MIN_PARTITIONS, ceil(num_examples / _EXAMPLES_PER_PARTITION))
    with cached(
        training_data.repartition(num_partitions, "seq").sortWithinPartitions("seq")
    ) as partitioned:
        Pipeline(stages=stages if num_examples else stages[:1]).fit(partitioned).save(
            path
        )


def load(path: str) -> PipelineModel:
    """Load a model saved by `train`."""
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return `seq`, `card_id` and a `fraud_score` between 0 and 1 for each transaction."""
    predictions = model.transform(features)
    # A model trained without fraud examples outputs no probability for the positive class.
    fraud_probability = (
        get(vector_to_array("probability"), 1)
        if "probability" in predictions.columns
        else lit(None)
    )
    return predictions.select(
        "seq", "card_id", coalesce(fraud_probability, lit(0.0)).alias("fraud_score")
    )


def evaluate_scores(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute ROC AUC, precision and recall of `fraud_score` against `is_fraud` for each `scorer`.

    Scores are grouped into bins of width 0.0001 to bound the number of points on the ROC curve.
    """
    positives = col("frauds")
    negatives = col("honest")
    is_predicted_fraud = col("step") >= threshold * _SCORE_STEPS
    score_bins = scores.groupBy(
        "scorer", floor(col("fraud_score") * _SCORE_STEPS).alias("step")
    ).agg(
        count_if("is_fraud").alias("frauds"), count_if(~col("is_fraud")).alias("honest")
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("scorer").orderBy("step"))
        - negatives / 2
    )
    true_positives = F.sum(when(is_predicted_fraud, positives).otherwise(0))
    return (
        score_bins.withColumn("outranked", negatives_below)
        .groupBy("scorer")
        .agg(
            F.sum(positives + negatives).alias("labelled"),
            F.sum(positives).alias("frauds"),
            try_divide(
                F.sum(positives * col("outranked")),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("auc"),
            try_divide(
                true_positives, F.sum(when(is_predicted_fraud, positives + negatives))
            ).alias("precision"),
            try_divide(true_positives, F.sum(positives)).alias("recall"),
        )
    )


def backtest(
    txns: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on the data available before `cutoff` and return scores for transactions ingested at or after it.

    Writes `model`, `scores` and `quality` under `output`. Scores come from the reloaded model, and
    the `quality` table compares the model with the fixed rules on the same holdout set.
    """
    features = materialize(compute_features(txns))
    train(get_labelled_as_of(features, reviews, cutoff), f"{output}/model")
    is_holdout = col("ingest_ts") >= cutoff
    scores = write_table(
        score(load(f"{output}/model"), features.filter(is_holdout)), f"{output}/scores"
    )
    model_scores = scores.select("seq", "fraud_score", lit("model").alias("scorer"))
    rule_scores = (
        screen(txns, rules)
        .filter(is_holdout)
        .select("seq", is_flagged().cast("double"), lit("fixed_rules"))
    )
    write_table(
        evaluate_scores(model_scores.union(rule_scores).join(labels(reviews), "seq")),
        f"{output}/quality",
    )
    return scores
