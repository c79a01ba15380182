"""Topic health reports: completeness, partition assignment, skew, lateness and schema drift."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    length,
    lit,
    map_keys,
    map_values,
    min_by,
    reverse,
    rtrim,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType

from cardsieve.functions import strict_json
from cardsieve.functions.barrier import optimization_barrier
from cardsieve.functions.clock import (
    DAY,
    WEEK,
    validated_ingest_ts,
    to_millis,
    millis_between,
    period_index,
    period_start,
    utc_day,
)
from cardsieve.functions.predicates import null_as_false, is_stageable
from cardsieve.functions.sharding import jvm_string_hash, shard_for_card, shard_for_hash
from cardsieve.operators import codec
from cardsieve.operators.running import (
    WindowFrame,
    SkewAwareWindow,
    max_of,
    previous,
    running,
    sum_of,
)
from cardsieve.operators.velocity import CARD_PERIOD_KEYS, with_period
from cardsieve.rules import (
    ACCEPTED_TOPIC,
    BANNED_COUNTRY,
    DEFAULT_RULES,
    FLAGGED_TOPIC,
    QUARANTINE_TOPIC,
    STAGING_TOPIC,
    TIME_OF_DAY,
    VELOCITY,
    Rules,
)
from cardsieve.schemas import ARRIVAL_ORDER, READ_ORDER, RECORD_POSITION
from cardsieve.sources.storage import materialize


def reconcile_daily_counts(output_records: DataFrame) -> DataFrame:
    """Reconcile record counts per ingest day across both stages' output topics, identified by `route`.

    Once stage two has caught up, received = quarantined + banned + velocity_flagged + processed.
    """
    route, reason = col("route"), col("reason")
    count_conditions = {
        "received": route.isin(QUARANTINE_TOPIC, STAGING_TOPIC)
        | (reason == BANNED_COUNTRY),
        "quarantined": route == QUARANTINE_TOPIC,
        "banned": reason == BANNED_COUNTRY,
        "staged": route == STAGING_TOPIC,
        "time_flagged": reason == TIME_OF_DAY,
        "velocity_flagged": reason == VELOCITY,
        "processed": route == ACCEPTED_TOPIC,
        "illegal": route == FLAGGED_TOPIC,
    }
    return output_records.groupBy(utc_day("ingest_ts").alias("ingest_day")).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )


def _build_offset_bitmaps(records: DataFrame, *keys: str) -> DataFrame:
    """Aggregate offsets into a bitmap (`bits`) and a row count (`rows`) per key and 64-offset `word`.

    Adjacent offsets are stored together, so this reduces the row count up to 64-fold before any shuffle.
    """
    return records.groupBy(*keys, shiftright("msg_offset", 6).alias("word")).agg(
        bit_or(expr("shiftleft(1L, int(msg_offset & 63))")).alias("bits"),
        count("*").alias("rows"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each partition's offset range and its counts of missing and redelivered offsets."""
    # A word's binary string starts at its highest offset. Runs of zeros between ones are gaps.
    bit_string = F.bin("bits")
    trimmed_bits = rtrim(bit_string, lit("0"))
    last_offset = col("word") * 64 + (length(bit_string) - 1)
    first_offset = last_offset - (length(trimmed_bits) - 1)
    bitmaps = running(
        materialize(_build_offset_bitmaps(records, "partition_id")),
        ["partition_id"],
        ["word"],
        last_before=previous(last_offset),
    )
    inner_gaps = transform(
        split(trimmed_bits, "1+"), lambda zeros: length(zeros).cast("long")
    )
    gap_before = coalesce(first_offset - col("last_before") - 1, lit(0))
    distinct_offset_count = F.sum(bit_count("bits"))
    return (
        bitmaps.withColumn("gap_lengths", array_append(inner_gaps, gap_before))
        .groupBy("partition_id")
        .agg(
            F.min(first_offset).alias("first_offset"),
            F.max(last_offset).alias("last_offset"),
            distinct_offset_count.alias("records"),
            (F.sum("rows") - distinct_offset_count).alias("redelivered"),
            F.sum(size(array_remove("gap_lengths", 0))).alias("gaps"),
            (
                F.max(last_offset) - F.min(first_offset) - distinct_offset_count + 1
            ).alias("missing_offsets"),
            F.max(array_max("gap_lengths")).alias("longest_gap"),
        )
    )


def compute_partition_backlogs(
    reads: DataFrame,
    period: timedelta = DEFAULT_RULES.period,
    allowed_lag: timedelta = WEEK,
) -> DataFrame:
    """Count arrived records, consumed records and the end-of-period backlog per partition and period.

    Records are deduplicated, keeping the first read. An ingest time later than the read time, or more than
    `allowed_lag` before it, is treated as invalid and replaced with the read time.
    """
    first_read = F.min(struct(*READ_ORDER, "ingest_ts")).alias("first")
    arrival_ts = validated_ingest_ts(allowed_lag)
    current_period = col("period")
    # Pre-aggregate by arrival period and read period before exploding the range between them.
    cohorts = (
        reads.groupBy(*RECORD_POSITION)
        .agg(first_read)
        .select("partition_id", "first.*")
        .withColumns(
            {
                "came": period_index(arrival_ts, period),
                "went": period_index("read_ts", period),
            }
        )
        .groupBy("partition_id", "came", "went")
        .agg(count("*").alias("records"), F.min(arrival_ts).alias("earliest"))
    )

    def count_records(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    is_pending = current_period < col("went")
    return (
        cohorts.withColumn("period", explode(sequence("came", "went")))
        .groupBy(
            "partition_id", period_start(current_period, period).alias("period_start")
        )
        .agg(
            count_records(current_period == col("came")).alias("arrived"),
            count_records(~is_pending).alias("consumed"),
            count_records(is_pending).alias("backlog"),
            F.max(
                when(
                    is_pending,
                    millis_between(
                        "earliest", period_start(current_period + 1, period)
                    ),
                )
            ).alias("oldest_wait_ms"),
        )
    )


def find_first_invalid_records(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each partition's first invalid record, where strict screening would halt, and the resulting backlog."""
    # One row per partition. Materializing gives Spark the size statistics it needs to broadcast it.
    first_invalid = materialize(
        codec.get_invalid_records(codec.decode_transactions(records, rules))
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("halt_offset"),
            min_by("cause", "msg_offset").alias("cause"),
        )
    )
    is_blocked = null_as_false(col("msg_offset") >= col("halt_offset"))
    positions = (
        records.select(*RECORD_POSITION)
        .join(first_invalid, "partition_id", "left")
        .withColumn("blocked", is_blocked)
    )

    def count_distinct_records(condition: Column) -> Column:
        return F.sum(when(condition, bit_count("bits")).otherwise(0))

    return (
        _build_offset_bitmaps(positions, *first_invalid.columns, "blocked")
        .groupBy(*first_invalid.columns)
        .agg(
            count_distinct_records(~col("blocked")).alias("records_passed"),
            count_distinct_records(col("blocked")).alias("records_blocked"),
        )
    )


def find_mispartitioned_cards(
    staged: DataFrame, num_partitions: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find cards with records staged in the wrong partition, and the flags that per-partition counts would miss."""

    def count_flags(record_count: Column) -> Column:
        return greatest(record_count - rules.threshold, lit(0))

    decoded = codec.decode_with_card(staged, codec.TRANSACTION_FIELDS)
    valid_txns = with_period(codec.usable(decoded), rules.period, "ingest_ts")
    counts = materialize(valid_txns.groupBy(*CARD_PERIOD_KEYS, "partition_id").count())
    missed_flags = (
        counts.groupBy(*CARD_PERIOD_KEYS)
        .agg(
            (count_flags(F.sum("count")) - F.sum(count_flags(col("count")))).alias(
                "missed"
            )
        )
        .groupBy("card_id")
        .agg(F.sum("missed").alias("missed_flags"))
    )
    card_partition_stats = (
        counts.groupBy("card_id", "partition_id")
        .agg(F.sum("count").alias("count"))
        .groupBy(
            "card_id",
            shard_for_card("card_id", num_partitions).alias("expected_partition"),
        )
        .agg(
            F.sum("count").alias("records"),
            F.sum(
                when(
                    col("partition_id") != shard_for_card("card_id", num_partitions),
                    col("count"),
                )
            ).alias("misplaced"),
            count("*").cast("int").alias("partitions"),
        )
    )
    return card_partition_stats.filter(col("misplaced") > 0).join(
        missed_flags, "card_id"
    )


def compute_shard_loads(
    txns: DataFrame,
    shard_counts: Sequence[int] = (3, 12, 64, 256),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the load on each staging shard, in total and from its hottest card, for each shard count."""
    shard_count = explode(lit(list(shard_counts))).alias("shard_count")
    loads = (
        txns.filter(is_stageable(rules))
        .groupBy("card_id")
        .count()
        .select(jvm_string_hash("card_id").alias("card_hash"), "count")
        .select("*", shard_count)
        .groupBy(
            "shard_count",
            shard_for_hash(col("card_hash"), col("shard_count")).alias("shard"),
        )
        .agg(
            F.sum("count").alias("txns"),
            count("*").alias("cards"),
            F.max("count").alias("top_card_txns"),
        )
    )
    all_shards = (
        txns.sparkSession.range(1, numPartitions=1)
        .select(shard_count)
        .withColumn("shard", explode(sequence(lit(0), col("shard_count") - 1)))
    )
    return all_shards.join(loads, all_shards.columns, "left").fillna(0)


def compute_daily_delays(txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count late and out-of-order transactions and compute the exact median delay per ingest day."""
    delay = col("delay")
    txns_with_delay = txns.withColumns(
        {
            "ingest_day": utc_day("ingest_ts"),
            "delay": millis_between("purchase_ts", "ingest_ts"),
        }
    )
    max_prior_purchase_ts = max_of(col("purchase_ts"), WindowFrame.BEFORE)
    counts = (
        running(
            txns_with_delay,
            ["card_id"],
            ARRIVAL_ORDER,
            col("card_id").isNotNull(),
            newest_before=max_prior_purchase_ts,
        )
        .groupBy("ingest_day")
        .agg(
            count("*").alias("txns"),
            count_if(delay.isNull()).alias("undated"),
            count_if(delay < 0).alias("early"),
            count_if(delay > to_millis(timedelta(minutes=15))).alias("over_15_minutes"),
            count_if(delay > to_millis(DAY)).alias("over_24_hours"),
            count_if(
                period_index("purchase_ts", rules.period)
                != period_index("ingest_ts", rules.period)
            ).alias("other_period"),
            count_if(col("purchase_ts") < col("newest_before")).alias("out_of_order"),
        )
    )
    return counts.join(
        _compute_median_delays(txns_with_delay.filter(delay.isNotNull())),
        "ingest_day",
        "left",
    )


def _compute_median_delays(txns_with_delay: DataFrame) -> DataFrame:
    """Compute each day's lower median delay from a cumulative histogram, so no task holds a whole day."""
    histogram = txns_with_delay.groupBy("ingest_day", "delay").count()
    cumulative_counts = SkewAwareWindow(
        txns_with_delay, ["ingest_day"], ["delay"]
    ).running(
        histogram,
        up_to=sum_of(col("count")),
        all=sum_of(col("count"), WindowFrame.WHOLE),
    )
    upper_half = cumulative_counts.filter(col("up_to") * 2 >= col("all"))
    return upper_half.groupBy("ingest_day").agg(F.min("delay").alias("median_delay_ms"))


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Profile top-level payload fields by name and JSON type, including fields the decoder ignores."""
    payload_schema = MapType(StringType(), StringType())
    field_names = col("names")
    parsed_payloads = (
        records.withColumn(
            "parsed",
            strict_json.parse_with_end_marker(
                strict_json.tag_scalars(codec.payload_text()), payload_schema
            ),
        )
        .select(
            "ingest_ts",
            optimization_barrier(
                strict_json.extract_single_object(col("parsed"), payload_schema)
            ).alias("members"),
        )
        .select(
            "ingest_ts",
            # A parsed map keeps duplicate keys. Reverse the entries so a lookup finds the last occurrence.
            reverse(map_keys("members")).alias("names"),
            reverse(map_values("members")).alias("values"),
        )
    )
    field_value = element_at(
        "values", array_position(field_names, col("field_name")).cast("int")
    )
    return (
        parsed_payloads.withColumn("field_name", explode(array_distinct(field_names)))
        .withColumn("value", field_value)
        .groupBy("field_name", strict_json.json_type(col("value")).alias("json_type"))
        .agg(
            col("field_name")
            .isin([field.name for field in codec.TRANSACTION_FIELDS])
            .alias("known"),
            count("*").alias("records"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )
