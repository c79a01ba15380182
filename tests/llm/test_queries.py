"""Test the built-in corpus queries on sample data against their SQL or a simple reference implementation."""

import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from cardsieve.llm import queries, statements
from cardsieve.llm.tokenizing import tokenizer_path
from tests.llm import brute_force
from tests.support import (
    collect_dicts,
    sort_rows,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def texts(small_data) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.bm25_search, statements.BM25_SEARCH_SQL),
        (queries.lm_scores, statements.UNIGRAM_SCORES_SQL),
        (queries.substring_dedup, statements.SUBSTRING_DEDUP_SQL),
        (queries.jaccard_join, statements.JACCARD_JOIN_SQL),
        (queries.decontamination, statements.DECONTAMINATION_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{small_data}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    assert collect_sorted_tuples(query(spark, small_data), *expected.columns) == [
        tuple(
            pytest.approx(value, rel=1e-5) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_rows(expected.fetchall())
    ]


def test_suffix_array_dedup(spark, small_data, texts):
    assert collect_sorted_tuples(queries.suffix_array_dedup(spark, small_data)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, (deduplicated, size, spans) in brute_force.deduplicate_byte_spans(
            texts, 100
        ).items()
    ]


def test_pii_spans(spark, small_data, texts):
    actual = collect_sorted_tuples(queries.pii_spans(spark, small_data))
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        expected = brute_force.pattern_spans(texts[doc_id])
        formatted_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in formatted_spans
        ] == formatted_spans


def test_best_fit_packing(spark, small_data, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start:][:2048]),
                    zlib.crc32(ids[start:][:2048]),
                )
            )
    actual = collect_sorted_tuples(queries.best_fit_packing(spark, small_data))
    assert [row[:5] for row in actual] == expected
    assert (
        len({row[5] for row in actual}) <= 1.02 * sum(row[3] for row in actual) / 2048
    )


def test_license_scan(spark, medium_data):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    assert dict(
        collect_sorted_tuples(
            queries.license_scan(spark, medium_data), "doc_id", "licenses"
        )
    ) == {
        row["doc_id"]: ",".join(
            name
            for notice, name in license_by_notice.items()
            if notice.lower() in row["text"].lower()
        )
        for row in read_table_rows(medium_data, "documents")
    }


def test_toxicity_scores_predict_held_out_labels(spark, medium_data):
    data_dir = str(Path(medium_data).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = collect_dicts(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    outcomes = [
        (row["predicted"], labels.get(row["doc_id"])) for row in rows if row["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives > 0.85 * (true_positives + outcomes.count((0, 1)))
