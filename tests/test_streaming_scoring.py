from pyspark.sql.functions import col

from cardsieve.learning import fraud_model
from cardsieve.learning.features import compute_features
from cardsieve.queries.playback import create_batch_log, replay_table
from cardsieve.streaming.runner import read_state_at_batch
from cardsieve.streaming.scoring import start_scoring
from tests.support import at, frame, collect_sorted_tuples, make_txn


def test_warmup_stores_only_state_required_for_scoring(spark, monkeypatch):
    monkeypatch.setattr(fraud_model, "load", lambda path: None)
    monkeypatch.setattr(fraud_model, "score", lambda model, features_df: features_df)
    txns_df = frame(
        spark,
        [
            make_txn(minute, ingest_ts=at(f"10:{minute:02d}"), amount=float(minute))
            for minute in range(60)
        ],
    )
    score_log = create_batch_log(spark)
    score_from = at("10:50")
    run_config = replay_table(
        txns_df,
        lambda stream_df, run_config: start_scoring(
            stream_df, "model", score_log, run_config, score_from
        ),
    )
    assert collect_sorted_tuples(score_log.read()) == collect_sorted_tuples(
        compute_features(txns_df).filter(col("ingest_ts") >= score_from)
    )
    assert collect_sorted_tuples(
        score_log.read(), "seq", "card_txns", "txns_in_quarter_hour", "txns_in_day"
    )[0] == (50, 51, 6, 51)
    assert collect_sorted_tuples(
        read_state_at_batch(spark, run_config, 0).select("key.scope")
    ) == [("card",), ("country",), ("day",)]
