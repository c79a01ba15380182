import pytest

from cardsieve.llm.corpus import Corpus
from cardsieve.llm.de_bruijn import remove_repeated_passages, find_repeated_paths
from tests.llm.brute_force import deduplicate_word_spans
from tests.llm.corpora import (
    generate_edge_case_corpus,
    collect_by_doc_id,
    documents,
    with_odd_ids,
)
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(("window", "rows"), [(20, with_odd_ids), (3, dict)])
def test_removed_words_match_brute_force(spark, window, rows):
    texts = generate_edge_case_corpus(window)
    result_df = remove_repeated_passages(documents(spark, rows(texts)), window)
    assert collect_by_doc_id(
        result_df, "text", "n_words", "n_removed", "spans"
    ) == deduplicate_word_spans(texts, window)


def test_repeated_paths_are_split_at_junctions(spark):
    texts = {1: "x a b c d e f y", 2: "a b c d e f", 3: "z c d e f z"}
    paths_df = find_repeated_paths(Corpus.of(documents(spark, texts)), window=3)
    assert collect_sorted_tuples(paths_df) == [
        (2, 0, 4, 1, 1),
        (2, 2, 6, 1, 3),
        (3, 1, 5, 1, 3),
    ]


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "too short", 3: "too short"}], ids=["empty", "no_window"]
)
def test_removes_nothing_without_a_full_window(spark, texts):
    result_df = remove_repeated_passages(documents(spark, texts))
    assert collect_by_doc_id(
        result_df, "text", "n_words", "n_removed", "spans"
    ) == deduplicate_word_spans(texts, 20)
