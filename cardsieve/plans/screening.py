"""Batch screening and sharding of stored transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardsieve.functions.predicates import missing_value_reason
from cardsieve.functions.sharding import jvm_string_hash, shard_for_hash
from cardsieve.operators.screening import DEFAULT_SHARDS, screen
from cardsieve.rules import DEFAULT_RULES, QUARANTINE_TOPIC, Rules
from cardsieve.schemas import TRANSACTION_SCHEMA, enforce_schema
from cardsieve.sources.storage import write_table


def screen_table(
    txns: DataFrame, output_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Screen typed transactions, write them to a new table at `output_path`, and return the written rows.

    The output is partitioned by route. In `route=quarantine`, `cause` identifies the missing field.
    """
    verdicts = screen(enforce_schema(txns, TRANSACTION_SCHEMA), rules)
    output_rows = verdicts.select(
        *TRANSACTION_SCHEMA.names,
        "route",
        "reason",
        missing_value_reason(rules).alias("cause"),
    )
    return write_table(output_rows, output_path, partition_by=["route"])


def shard_table(
    txns: DataFrame, output_path: str, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Shard transactions by card ID into `shards/shard=<n>` under `output_path`, and return the sharded rows.

    Rows with a null card ID go to `quarantine`. There is no shuffle: each task writes its own part of every
    shard, so writes for a hot card are spread across all tasks.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    is_missing_card = col("card_id").isNull()
    write_table(
        txns.filter(is_missing_card).withColumn("cause", lit("missing_card")),
        f"{output_path}/{QUARANTINE_TOPIC}",
    )
    sharded = (
        txns.filter(~is_missing_card)
        .withColumn("card_hash", jvm_string_hash("card_id"))
        .withColumn("shard", shard_for_hash(col("card_hash"), num_shards))
    )
    return write_table(sharded, f"{output_path}/shards", partition_by=["shard"])
