"""Streaming fraud scoring for transactions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cardsieve.learning import features, fraud_model
from cardsieve.schemas import ARRIVAL_ORDER
from cardsieve.sources.batch_log import BatchLog
from cardsieve.streaming.runner import Run
from cardsieve.streaming.totals import RunningTotals


def start_scoring(
    txns: DataFrame,
    model_path: str,
    output: BatchLog,
    run: Run,
    score_from: datetime | None = None,
) -> StreamingQuery:
    """Append each transaction's score from the saved model. Rows ingested before `score_from` only update history."""
    model = fraud_model.load(model_path)

    def write_batch(totals_df: DataFrame, label: str) -> None:
        output.append(
            fraud_model.score(model, features.assemble_features(totals_df)), label
        )

    scoped_df = features.explode_scopes(txns)
    expires_at = features.history_expiry()
    should_score = lit(True)
    if score_from is not None:
        # 15-minute and daily windows that end by `score_from` contain no scored rows, so they need no state.
        scoped_df = scoped_df.filter(expires_at.isNull() | (expires_at > score_from))
        should_score = col("ingest_ts") >= score_from
    history_totals = RunningTotals(
        features.HISTORY_KEYS,
        ARRIVAL_ORDER,
        features.history_sum_columns(),
        features.has_history(),
        expires_at,
        due=should_score,
    )
    return history_totals.start(scoped_df, write_batch, run)
