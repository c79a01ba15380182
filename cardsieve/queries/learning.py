"""Queries that train models on the first weeks of a dataset and apply them to the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.learning import fraud_model
from cardsieve.learning.features import compute_features
from cardsieve.learning.rule_discovery import discover_rules
from cardsieve.learning.segments import segment_cards
from cardsieve.queries.playback import replay_and_read_output
from cardsieve.sources.storage import scratch_path
from cardsieve.sources.tables import read_table, read_transactions
from cardsieve.streaming.scoring import start_scoring

TRAINING_CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on the data available at the cutoff, and score the later transactions."""
    txns = read_transactions(spark, data_dir)
    reviews = read_table(spark, data_dir, "txn_reviews")
    return fraud_model.backtest(
        txns, reviews, TRAINING_CUTOFF, scratch_path(spark, "fraud-model")
    )


def fraud_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud model, then use it to score the transaction stream from the cutoff onwards."""
    txns = read_transactions(spark, data_dir)
    reviews = read_table(spark, data_dir, "txn_reviews")
    model_path = scratch_path(spark, "fraud-model")
    training_features = compute_features(
        txns.filter(col("ingest_ts") < TRAINING_CUTOFF)
    )
    fraud_model.train(
        fraud_model.get_labelled_as_of(training_features, reviews, TRAINING_CUTOFF),
        model_path,
    )
    return replay_and_read_output(
        txns,
        lambda stream, score_log, run_config: start_scoring(
            stream, model_path, score_log, run_config, TRAINING_CUTOFF
        ),
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into six segments by volume, spend and burstiness."""
    return segment_cards(
        read_transactions(spark, data_dir), scratch_path(spark, "segments")
    )


def rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a short list of interpretable rules for fraud that the fixed rules miss, with holdout metrics."""
    return discover_rules(
        read_transactions(spark, data_dir),
        read_table(spark, data_dir, "txn_reviews"),
        TRAINING_CUTOFF,
    )
