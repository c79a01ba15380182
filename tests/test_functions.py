import re
import struct
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardsieve.functions import money
from cardsieve.functions.clock import utc_day, utc_week
from cardsieve.functions.content import content_digest, normalize_text
from cardsieve.functions.sharding import jvm_string_hash, shard_for_card
from tests.support import at, frame, collect_sorted_tuples, make_txn

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluated(spark, texts, *expressions) -> dict:
    df = frame(spark, [make_txn(i, text) for i, text in enumerate(texts)])
    aliased_columns = [
        expression.alias(f"value_{i}") for i, expression in enumerate(expressions)
    ]
    return {
        text: tuple(values)
        for text, *values in collect_sorted_tuples(
            df.select("card_id", *aliased_columns)
        )
    }


def test_known_hashes_and_shards(spark):
    expected = {
        None: (None, None),
        "": (0, 0),
        "a": (97, 1),
        "Aa": (2112, 0),
        "BB": (2112, 0),
        "é😀": (1996812, 0),
        "polygenelubricants": (-(2**31), 2),
    }
    assert (
        evaluated(
            spark, expected, jvm_string_hash("card_id"), shard_for_card("card_id", 3)
        )
        == expected
    )


@few_examples
@given(st.lists(st.text(), min_size=50, max_size=50))
def test_jvm_string_hash_matches_polynomial_hash_of_utf16_code_units(spark, texts):
    for text, (actual,) in evaluated(spark, texts, jvm_string_hash("card_id")).items():
        code_units = [
            unit for (unit,) in struct.iter_unpack(">H", text.encode("utf-16-be"))
        ]
        assert (
            actual % 2**32
            == sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
            % 2**32
        )


@few_examples
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x36F) | st.sampled_from("ẞỆK\u212b≠한")),
        min_size=50,
        max_size=50,
    )
)
def test_normalize_text_matches_unicode_decomposition(spark, texts):
    for text, (actual,) in evaluated(spark, texts, normalize_text("card_id")).items():
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if not unicodedata.category(c).startswith("M")
        )
        assert actual == re.sub("[^a-z]+", " ", unaccented.lower()).strip()


def test_day_and_week_boundaries_use_utc(spark):
    times = ["1969-12-31 23:59:59.999", "2024-03-10 23:59:59.999", "2024-03-11 00:00"]
    df = frame(spark, [make_txn(i, time=time) for i, time in enumerate(times)])
    actual = collect_sorted_tuples(
        df.select(
            utc_day("purchase_ts").alias("day"), utc_week("purchase_ts").alias("week")
        )
    )
    assert [(str(day), str(week)) for day, week in actual] == [
        ("1969-12-31", "1969-12-29"),
        ("2024-03-10", "2024-03-04"),
        ("2024-03-11", "2024-03-11"),
    ]


def test_amounts_sum_without_precision_loss(spark):
    df = frame(
        spark,
        [
            make_txn(i, amount=amount)
            for i, amount in enumerate([1e20, 0.1, 0.2, -1e20])
        ],
    )
    assert collect_sorted_tuples(
        df.agg(money.total().alias("all"), money.total(where=lit(False)).alias("none"))
    ) == [(0.3, 0.0)]


def test_digest_depends_only_on_content(spark):
    duplicate_rows = [
        make_txn(1, amount=0.0),
        make_txn(2, amount=-0.0, msg_key="k", txn_count=3, ingest_ts=at("12:00")),
    ]
    distinct_rows = [
        make_txn(3, item=None, zip_code="x"),
        *(make_txn(4, item=item) for item in ("x", "", None, "null")),
    ]
    assert frame(spark, duplicate_rows).select(content_digest()).distinct().count() == 1
    assert frame(spark, distinct_rows).select(
        content_digest()
    ).distinct().count() == len(distinct_rows)
