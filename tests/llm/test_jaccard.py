import random

from cardsieve.llm import jaccard
from cardsieve.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.corpora import (
    generate_edge_case_corpus,
    collect_by_doc_id,
    documents,
    with_odd_ids,
)
from tests.support import collect_sorted_tuples


def test_groups_match_all_pairs_comparison(spark):
    texts = generate_edge_case_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, with_odd_ids(texts)), shingle_words=3, threshold=0.9
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id"
    ) == cluster_by_jaccard(texts, 3, "0.9")


def test_salting_preserves_components_of_densely_overlapping_sets(
    spark, tiny_pieces, monkeypatch
):
    monkeypatch.setattr(jaccard, "_MEMBERS_PER_SALT", 7)
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghijklmnop", rng.randint(4, 9)))
        for doc_id in range(400)
    }
    expected = cluster_by_jaccard(texts, 1, "0.8")
    assert expected != cluster_by_jaccard(texts, 1, "0.801")
    assert (
        collect_by_doc_id(
            find_near_duplicate_groups(documents(spark, texts), 1, 0.8),
            "n_shingles",
            "component_id",
        )
        == expected
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, f"{text} more"),
        (None, text),
        (1, None),
        (2, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, text.upper()),
    ]
    assert collect_sorted_tuples(deduplicated_df, "row") == [("theirs",)] * 3


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, {})).count() == 0
