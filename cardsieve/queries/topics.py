"""Streaming jobs over raw topic records. Results are decoded from the jobs' output topics."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, TimestampType

from cardsieve.functions.clock import validated_ingest_ts
from cardsieve.operators import codec
from cardsieve.operators.screening import DEFAULT_SHARDS
from cardsieve.queries import common_sql as sql
from cardsieve.queries.playback import (
    feed_all_with_restart,
    create_batch_log,
    create_available_now_run,
    replay_table,
    create_long_running_run,
)
from cardsieve.queries.records import TYPED_COLUMNS
from cardsieve.reports.feeds import reconcile_daily_counts
from cardsieve.rules import (
    ACCEPTED_TOPIC,
    AS_CODED_RULES,
    FLAGGED_TOPIC,
    INVALID,
    OK,
    QUARANTINE_TOPIC,
    STAGING_TOPIC,
    VELOCITY,
)
from cardsieve.schemas import READ_ORDER, RECORD_POSITION
from cardsieve.sources.replay import compute_delivery_boundaries, replayed
from cardsieve.sources.storage import scratch_path
from cardsieve.sources.tables import read_table, stream_records, stream_table
from cardsieve.sources.topics import FileTopicStore, infer_partition_count
from cardsieve.streaming.audit import start_audit
from cardsieve.streaming.ingest import start_ingest
from cardsieve.streaming.screening import Clock, Screening

_AS_CODED_SCREENING = Screening(AS_CODED_RULES, Clock.ARRIVAL, shards=DEFAULT_SHARDS)
_RECORD_COLUMNS = (
    *RECORD_POSITION,
    "msg_key",
    "card_id",
    "amount",
    "purchase_ts",
    "country",
)
_SCREENED_COLUMNS = (*_RECORD_COLUMNS, "txn_count", "route", "reason")


def _create_scratch_topics(spark: SparkSession) -> FileTopicStore:
    return FileTopicStore(spark, scratch_path(spark, "topics"))


def _read_topic_records(
    topics: FileTopicStore, *routes: str, **extra_columns: DataType
) -> DataFrame:
    outputs = (
        topics.read(route, **extra_columns).withColumn("route", lit(route))
        for route in routes
    )
    return reduce(DataFrame.unionByName, outputs)


def _read_topic_transactions(
    topics: FileTopicStore, *routes: str, **extra_columns: DataType
) -> DataFrame:
    return codec.decode_trusted(_read_topic_records(topics, *routes, **extra_columns))


def _screened(
    spark: SparkSession, data_dir: str, job: Screening, table: str = "txn_records"
) -> FileTopicStore:
    topics = _create_scratch_topics(spark)
    replay_table(
        read_table(spark, data_dir, table),
        lambda records, run: job.start(records, topics, run),
        job.order[0],
    )
    return topics


def _run_staging(spark: SparkSession, data_dir: str) -> FileTopicStore:
    topics = _create_scratch_topics(spark)
    _AS_CODED_SCREENING.start_stage_one(
        stream_records(spark, data_dir), topics, create_available_now_run(spark)
    ).awaitTermination()
    return topics


def _ingest_typed_rows(decoded: DataFrame) -> DataFrame:
    spark = decoded.sparkSession
    typed_log = create_batch_log(spark)
    start_ingest(
        decoded,
        typed_log,
        create_batch_log(spark, QUARANTINE_TOPIC),
        create_available_now_run(spark),
    ).awaitTermination()
    return typed_log.read().select(*TYPED_COLUMNS)


def source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topic from the earliest offset into a typed table."""
    return _ingest_typed_rows(
        codec.decode_transactions(stream_records(spark, data_dir))
    )


def source_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging topic from the earliest offset into a typed table, decoding it as stage two does."""
    return _ingest_typed_rows(
        codec.decode_with_card(
            stream_records(spark, data_dir, "staged_records"), codec.TRANSACTION_FIELDS
        )
    )


SOURCE_STAGED_SQL = f"""
WITH {sql.decoded("staged_records")}
SELECT {", ".join(TYPED_COLUMNS)} FROM decoded WHERE flaw IS NULL AND card_id IS NOT NULL"""


def screen_full_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the raw stream in AS_CODED mode, counting by arrival time."""
    return _read_topic_transactions(
        _screened(spark, data_dir, _AS_CODED_SCREENING), FLAGGED_TOPIC, ACCEPTED_TOPIC
    ).select(*_SCREENED_COLUMNS)


_AS_CODED_OUTPUTS_CTE = f"""{sql.decoded()},
{sql.verdicts("usable", "arrival_quarter", "ingest_ms, partition_id, msg_offset", curfew="false")},
outputs AS (
    SELECT * REPLACE (coalesce(n, txn_count) AS txn_count) FROM verdicts
    UNION ALL SELECT * REPLACE ('time_of_day' AS reason) FROM verdicts WHERE NOT banned AND NOT curfew)"""

SCREEN_FULL_AS_CODED_SQL = f"""
WITH {_AS_CODED_OUTPUTS_CTE} SELECT {", ".join(_RECORD_COLUMNS)}, txn_count, {sql.ROUTE_EXPR} AS route, reason FROM outputs"""


def sink_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and all eight fields of each record that AS_CODED screening writes to the flagged topic."""
    return _read_topic_transactions(
        _screened(spark, data_dir, _AS_CODED_SCREENING), FLAGGED_TOPIC
    ).select(*TYPED_COLUMNS)


SINK_FLAGGED_SQL = f"WITH {_AS_CODED_OUTPUTS_CTE} SELECT {', '.join(TYPED_COLUMNS)} FROM outputs WHERE reason <> 'ok'"


def sink_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that AS_CODED screening writes to the accepted topic, with `txn_count` populated."""
    return _read_topic_transactions(
        _screened(spark, data_dir, _AS_CODED_SCREENING), ACCEPTED_TOPIC
    ).select(*TYPED_COLUMNS)


SINK_PROCESSED_SQL = f"WITH {_AS_CODED_OUTPUTS_CTE} SELECT {', '.join(TYPED_COLUMNS)} FROM outputs WHERE reason = 'ok'"


def screen_full_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the raw stream by purchase time, including late-arriving records."""
    return _read_topic_transactions(
        _screened(spark, data_dir, Screening()), FLAGGED_TOPIC, ACCEPTED_TOPIC
    ).select(*_SCREENED_COLUMNS)


SCREEN_FULL_STREAM_SQL = f"""
WITH {sql.decoded()},
timed AS (SELECT *, CASE WHEN ingest_ms - purchase_ms > 86400000 THEN row_number() OVER () END AS alone FROM usable),
{sql.verdicts("timed", "quarter, alone", "ingest_ms, partition_id, msg_offset")}
SELECT {", ".join(_RECORD_COLUMNS)}, coalesce(n, txn_count) AS txn_count, {sql.ROUTE_EXPR} AS route, reason FROM verdicts"""


def screen_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen in AS_CODED mode by processing time (`read_ts`), so a backlog counts as a burst."""
    topics = _screened(spark, data_dir, Screening(AS_CODED_RULES, Clock.WALL))
    return _read_topic_transactions(
        topics, FLAGGED_TOPIC, ACCEPTED_TOPIC, read_ts=TimestampType()
    ).select(*_SCREENED_COLUMNS, "read_ts")


def screen_lagging_partition_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen records in read order, handling lagging partitions and incorrect producer timestamps."""
    job = Screening(clock=Clock.CHECKED, order=READ_ORDER)
    read_columns = {"read_id": LongType(), "read_ts": TimestampType()}
    topics = _screened(spark, data_dir, job, "lagged_records")
    quarantined = topics.read(QUARANTINE_TOPIC, **read_columns).select(
        *read_columns, "ingest_ts", lit(INVALID).alias("reason")
    )
    outputs = _read_topic_transactions(
        topics, FLAGGED_TOPIC, ACCEPTED_TOPIC, **read_columns
    ).unionByName(quarantined, allowMissingColumns=True)
    validated_ts = validated_ingest_ts(job.lateness)
    return outputs.select(
        "read_id",
        "card_id",
        "amount",
        "store_id",
        validated_ts.alias("clock_ts"),
        (validated_ts != col("ingest_ts")).alias("restamped"),
        when(col("reason").isin(OK, VELOCITY), col("txn_count")).alias("txn_count"),
        "reason",
    )


SCREEN_LAGGING_PARTITION_STREAM_SQL = f"""
WITH {sql.decoded("lagged_records")},
clocked AS (
    SELECT * REPLACE (cause IS NULL AND banned AS banned, cause IS NOT NULL AS incomplete),
        if(epoch_ms(read_ts) - ingest_ms BETWEEN 0 AND 86400000, ingest_ms, epoch_ms(read_ts)) AS clock
    FROM decoded),
{sql.verdicts("clocked", "clock // 900000", "read_ts, read_id")}
SELECT read_id, if(incomplete, NULL, card_id) AS card_id, if(incomplete, NULL, amount) AS amount,
    if(incomplete, NULL, store_id) AS store_id, epoch_ms(clock) AS clock_ts, clock <> ingest_ms AS restamped,
    n AS txn_count, reason
FROM verdicts"""


def screen_stateless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only stage one in AS_CODED mode: flag by country and time, and stage allowed-country records by card."""
    return _read_topic_transactions(
        _run_staging(spark, data_dir), FLAGGED_TOPIC, STAGING_TOPIC
    ).select(*_SCREENED_COLUMNS, "shard")


SCREEN_STATELESS_SQL = f"""
WITH {sql.decoded()}, {sql.card_hashes_cte("usable")},
outputs AS (
    SELECT *, CASE WHEN banned THEN 'banned_country' ELSE 'staged' END AS reason FROM usable
    UNION ALL SELECT *, 'time_of_day' FROM usable WHERE NOT banned AND NOT curfew)
SELECT {", ".join(_RECORD_COLUMNS)}, txn_count, {sql.ROUTE_EXPR} AS route, reason,
    CASE WHEN reason = 'staged' THEN (abs(card_hash) % 12)::INT END AS shard
FROM outputs LEFT JOIN hashes USING (card_id)"""


def sink_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, all eight fields and the shard of each record that stage one writes to the staging topic."""
    return _read_topic_transactions(
        _run_staging(spark, data_dir), STAGING_TOPIC
    ).select(*TYPED_COLUMNS, "shard")


SINK_STAGED_SQL = f"""
WITH {sql.decoded()}, {sql.card_hashes_cte("usable")}
SELECT {", ".join(TYPED_COLUMNS)}, (abs(card_hash) % 12)::INT AS shard
FROM usable JOIN hashes USING (card_id) WHERE NOT banned"""


def screen_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only stage two: count staged records by arrival time and route them by the velocity threshold."""
    topics = _create_scratch_topics(spark)
    staged = read_table(spark, data_dir, "staged_records")
    replay_table(
        staged,
        lambda records, run: _AS_CODED_SCREENING.start_stage_two(records, topics, run),
    )
    return (
        _read_topic_transactions(topics, FLAGGED_TOPIC, ACCEPTED_TOPIC)
        .select(*_SCREENED_COLUMNS)
        .drop("country", "reason")
    )


SCREEN_VELOCITY_SQL = f"""
WITH {sql.decoded("staged_records")}
SELECT partition_id, msg_offset, msg_key, card_id, amount, purchase_ts, n AS txn_count,
    CASE WHEN n > 15 THEN 'illegal-trans' ELSE 'processed' END AS route
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY card_id, arrival_quarter ORDER BY ingest_ms, partition_id, msg_offset)::INT AS n
    FROM decoded WHERE flaw IS NULL AND card_id IS NOT NULL)"""


def screen_two_stage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages, connected only by the staging topic, and reconcile their daily output record counts."""
    topics = _create_scratch_topics(spark)
    with replayed(read_table(spark, data_dir, "txn_records")) as replay:
        start_stage_one = partial(
            _AS_CODED_SCREENING.start_stage_one,
            replay.stream,
            topics,
            create_long_running_run(spark),
        )
        start_stage_two = partial(
            _AS_CODED_SCREENING.start_stage_two,
            topics.stream(STAGING_TOPIC),
            topics,
            create_long_running_run(spark),
        )
        feed_all_with_restart([replay], [start_stage_one, start_stage_two])
    return reconcile_daily_counts(
        _read_topic_records(
            topics, QUARANTINE_TOPIC, STAGING_TOPIC, FLAGGED_TOPIC, ACCEPTED_TOPIC
        )
    )


SCREEN_TWO_STAGE_LEDGER_SQL = f"""
WITH {_AS_CODED_OUTPUTS_CTE},
events AS (
    SELECT ingest_day, reason FROM outputs
    UNION ALL SELECT ingest_day, 'received' FROM decoded
    UNION ALL SELECT ingest_day, 'quarantined' FROM decoded WHERE cause IS NOT NULL)
SELECT ingest_day, count(*) FILTER (reason = 'received') AS received,
    count(*) FILTER (reason = 'quarantined') AS quarantined, count(*) FILTER (reason = 'banned_country') AS banned,
    count(*) FILTER (reason IN ('ok', 'velocity')) AS staged, count(*) FILTER (reason = 'time_of_day') AS time_flagged,
    count(*) FILTER (reason = 'velocity') AS velocity_flagged, count(*) FILTER (reason = 'ok') AS processed,
    count(*) FILTER (reason IN ('banned_country', 'time_of_day', 'velocity')) AS illegal
FROM events GROUP BY ingest_day"""


def screen_shared_staging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen records through a staging topic shared with existing producers.

    New records are sharded using the topic's inferred partition count. Records from both sources are counted
    together within each partition.
    """
    topics = _create_scratch_topics(spark)
    existing_records = read_table(spark, data_dir, "staged_records")
    new_records = read_table(spark, data_dir, "txn_records")
    num_shards = max(infer_partition_count(existing_records) or 1, 1)
    job = replace(
        _AS_CODED_SCREENING,
        shards=num_shards,
        order=("ingest_ts", "source", *RECORD_POSITION),
        counted_per=("held_in",),
    )
    boundaries = compute_delivery_boundaries(existing_records.unionByName(new_records))
    stage_one_run = create_available_now_run(spark)
    stage_two_run = create_available_now_run(spark)
    with (
        replayed(
            existing_records, boundaries=boundaries, into=topics.log(STAGING_TOPIC)
        ) as existing_replay,
        replayed(new_records, boundaries=boundaries) as new_replay,
    ):
        # Run the stages sequentially: stage two must not read a batch until both producers have written it.
        for delivery in new_replay.deliveries:
            existing_replay.deliver(delivery)
            new_replay.deliver(delivery)
            job.start_stage_one(
                new_replay.stream, topics, stage_one_run
            ).awaitTermination()
            job.start_stage_two(
                topics.stream_shared(STAGING_TOPIC), topics, stage_two_run
            ).awaitTermination()
    counted = _read_topic_records(
        topics,
        FLAGGED_TOPIC,
        ACCEPTED_TOPIC,
        source=StringType(),
        held_in=IntegerType(),
    )
    return codec.decode_trusted(
        counted.filter(col("reason").isin(OK, VELOCITY))
    ).select(
        "source",
        *RECORD_POSITION,
        "card_id",
        lit(num_shards).alias("shard_count"),
        col("held_in").alias("shard"),
        "txn_count",
        "route",
    )


SCREEN_SHARED_STAGING_STREAM_SQL = f"""
WITH {sql.decoded("(SELECT *, 'existing' AS source FROM staged_records UNION ALL SELECT *, 'new' FROM txn_records)")},
{sql.card_hashes_cte("decoded")},
staged AS (
    SELECT *, (SELECT greatest(max(partition_id) + 1, 1) FROM staged_records)::INT AS shard_count,
        if(source = 'new', abs(card_hash), partition_id) AS place
    FROM decoded JOIN hashes USING (card_id) WHERE if(source = 'new', cause IS NULL AND NOT banned, flaw IS NULL))
SELECT source, partition_id, msg_offset, card_id, shard_count, (place % shard_count)::INT AS shard,
    (row_number() OVER card)::INT AS txn_count, if(row_number() OVER card > 15, 'illegal-trans', 'processed') AS route
FROM staged
WINDOW card AS (
    PARTITION BY place % shard_count, card_id, arrival_quarter ORDER BY ingest_ms, source, partition_id, msg_offset)"""


def audit_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every raw record, undecoded, with its topic, partition and offset."""
    table = create_batch_log(spark)
    records = stream_table(spark, data_dir, "txn_records")
    start_audit(
        records,
        create_batch_log(spark, "audit"),
        create_available_now_run(spark),
        table,
    ).awaitTermination()
    return table.read()
