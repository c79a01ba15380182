import random

import numpy as np
import pytest

from cardsieve.llm.suffix_dedup import remove_repeated_bytes
from cardsieve.llm.suffix_index import (
    SuffixIndexFamily,
    entry_dtype,
    build_suffix_array,
    build_suffix_keys,
)
from tests.llm.brute_force import deduplicate_byte_spans
from tests.llm.corpora import (
    generate_edge_case_corpus,
    collect_by_doc_id,
    documents,
    with_odd_ids,
)


def build_suffix_entries(doc_id: int, text: bytes, depth: int = 8) -> np.ndarray:
    starts = np.arange(len(text) - depth + 1)
    entries = np.ones(len(starts), entry_dtype(depth))
    entries["key"] = build_suffix_keys(text, starts, depth, starts, starts + depth)
    entries["doc_id"], entries["start"] = doc_id, starts
    return entries


@pytest.mark.parametrize(("window", "rows"), [(100, with_odd_ids), (13, dict)])
def test_remove_repeated_bytes_matches_brute_force(spark, window, rows):
    texts = generate_edge_case_corpus(window)
    result_df = remove_repeated_bytes(documents(spark, rows(texts)), window)
    assert collect_by_doc_id(
        result_df, "kept", "n_bytes", "spans"
    ) == deduplicate_byte_spans(texts, window)


def test_match_requires_full_window_within_one_document(spark):
    text = random.Random(0).randbytes(100).hex()
    texts = {
        1: text,
        2: f"<{text[:99]}>",
        3: f"[{text[50:150]}]",
        4: text[:60],
        5: text[60:120],
        6: "é" * 51,
    }
    actual = collect_by_doc_id(
        remove_repeated_bytes(documents(spark, texts, partitions=1)), "spans"
    )
    assert actual == {
        1: ([],),
        2: ([],),
        3: ([(1, 101)],),
        4: ([],),
        5: ([],),
        6: ([(2, 102)],),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, {})).count() == 0


def test_suffix_array_is_sorted_and_deduplicated():
    text = bytes(random.Random(1).choices(b"\x00a\xff", k=300))
    suffix_array, duplicates = build_suffix_array(build_suffix_entries(0, text))
    assert [text[start : start + 8] for start in suffix_array["start"]] == sorted(
        {text[i : i + 8] for i in range(293)}
    )
    assert sorted(duplicates["start"]) == [
        i for i in range(293) if text.index(text[i : i + 8]) < i
    ]


def test_index_compacts_levels_and_is_independent_of_batch_order():
    rng = random.Random(2)
    batches = [
        build_suffix_entries(doc_id, bytes(rng.choices(b"abcd", k=70)))
        for doc_id in range(100)
    ]
    expected_array, expected_matches = build_suffix_array(np.concatenate(batches))
    for _ in range(2):
        family, matches = SuffixIndexFamily(entry_dtype(8)), []
        for batch in rng.sample(batches, len(batches)):
            matches += family.add(batch).tolist()
            size_tiers = [len(level).bit_length() for level in family.levels]
            assert size_tiers == sorted(set(size_tiers), reverse=True)
        assert sorted(matches) == sorted(expected_matches.tolist()) != []
        assert family.drain().tolist() == expected_array.tolist()
