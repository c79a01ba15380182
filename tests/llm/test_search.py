import random

import numpy as np
import pytest

from cardsieve.llm import search
from cardsieve.llm.search import SearchIndex
from cardsieve.llm.wand import BM25, InvertedIndex, ShardSearcher
from tests.llm.brute_force import compute_bm25_scores
from tests.llm.corpora import (
    generate_edge_case_corpus,
    documents,
    generate_words,
    with_odd_ids,
)
from tests.support import collect_sorted_tuples


def assert_top_k(
    hits: list[tuple[int, float]], scores: dict[int, float], k: int
) -> None:
    """Assert that hits match the top-k scores up to quantization error, with exact ties broken by ascending id."""
    expected = sorted(scores.values(), reverse=True)[:k]
    assert [score for _, score in hits] == pytest.approx(expected, rel=1e-4)
    assert [scores[doc_id] for doc_id, _ in hits] == pytest.approx(expected, rel=1e-5)
    assert hits == sorted(set(hits), key=lambda hit: (-hit[1], hit[0]))
    for doc_id, _ in hits[-1:]:
        assert {
            other
            for other in scores
            if scores[other] == scores[doc_id] and other < doc_id
        } <= dict(hits).keys()


def test_hits_match_brute_force_regardless_of_sharding(spark, monkeypatch):
    monkeypatch.setattr(search, "_LISTS_PER_MERGE", 3)
    texts = generate_edge_case_corpus()
    queries = dict(list(texts.items())[::7]) | {
        2000: "unheard of",
        2001: None,
        2002: "H, h; ONE",
    }
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    docs_df = documents(spark, with_odd_ids(texts))
    actual = collect_sorted_tuples(
        SearchIndex(docs_df, shard_bytes=8000).search(queries_df, k=5)
    )
    assert actual == collect_sorted_tuples(SearchIndex(docs_df).search(queries_df, k=5))
    for query_id, scores in compute_bm25_scores(texts, queries).items():
        rows = [row for row in actual if row[0] == query_id]
        assert [row[1] for row in rows] == list(range(1, min(5, len(scores)) + 1))
        assert_top_k([row[2:] for row in rows], scores, 5)


@pytest.mark.parametrize("k", [1, 10, 200])
def test_pruning_skips_blocks_and_preserves_top_k(k):
    rng = random.Random(k)
    texts = {
        doc_id: " ".join(generate_words(rng, int(200 ** rng.random())))
        for doc_id in rng.sample(range(9000), 3000)
    }
    queries = {
        query_id: " ".join(generate_words(rng, rng.choice([1, 3, 30])))
        for query_id in range(40)
    }
    index, query_index = (
        InvertedIndex.of(np.array(list(t)), [*map(str.encode, t.values())])
        for t in (texts, queries)
    )
    bm25 = BM25(len(texts), index.lengths.mean(), 1.2, 0.75)
    doc_freqs = dict(zip(index.terms, index.sizes))
    searcher = ShardSearcher(index, bm25)
    scores, doc_ids = searcher.search(
        query_index,
        bm25.weights(np.array([doc_freqs.get(t, 0) for t in query_index.terms])),
        k,
    )
    expected = compute_bm25_scores(texts, queries)
    for query_id, hit_ids, hit_scores in zip(
        query_index.doc_ids, doc_ids.tolist(), scores.tolist()
    ):
        assert_top_k(
            [hit for hit in zip(hit_ids, hit_scores) if hit[1]], expected[query_id], k
        )
    assert searcher.skipped > (searcher.evaluated / 2 if k <= 10 else 0)


def test_score_thresholds_prune_blocks_and_preserve_qualifying_hits():
    rng = random.Random(5)
    texts = [
        " ".join(generate_words(rng, int(300 ** rng.random()))).encode()
        for _ in range(1500)
    ] * 2
    index = InvertedIndex.of(np.arange(3000), texts)
    query_index = InvertedIndex.of(np.arange(100), texts[:100])
    bm25 = BM25(len(texts), index.lengths.mean(), 1.2, 0.75)
    weights = bm25.weights(index.sizes[np.searchsorted(index.terms, query_index.terms)])
    baseline_searcher = ShardSearcher(index, bm25)
    threshold_searcher = ShardSearcher(index, bm25)
    scores, doc_ids = baseline_searcher.search(query_index, weights, 10)
    filtered_scores, filtered_ids = threshold_searcher.search(
        query_index, weights, 10, floors=scores[:, 2]
    )
    meets_threshold = scores >= scores[:, [2]]
    assert np.array_equal(filtered_scores, scores * meets_threshold)
    assert np.array_equal(filtered_ids[meets_threshold], doc_ids[meets_threshold])
    assert threshold_searcher.evaluated < baseline_searcher.evaluated
    assert threshold_searcher.skipped > 10 * threshold_searcher.evaluated


def test_later_stages_reuse_score_thresholds_and_break_ties_by_id(spark, monkeypatch):
    rng = random.Random(6)
    merge_inputs = []
    original_merge = search._merged
    monkeypatch.setattr(
        search,
        "_merged",
        lambda hits, *args: merge_inputs.append(hits) or original_merge(hits, *args),
    )
    monkeypatch.setattr(search, "_STAGE_GROWTH", 3)
    texts = dict(
        zip(
            range(400, 0, -1),
            [" ".join(generate_words(rng, 40)) for _ in range(50)] * 8,
        )
    )
    queries = dict(list(texts.items())[:10])
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    index = SearchIndex(
        documents(spark, texts), shard_bytes=sum(map(len, texts.values())) // 24
    )
    actual = collect_sorted_tuples(index.search(queries_df, k=2))
    for query_id, scores in compute_bm25_scores(texts, queries).items():
        assert_top_k([row[2:] for row in actual if row[0] == query_id], scores, 2)
    assert len(merge_inputs) == 3
    n_shards, n_hits = (
        merge_inputs[-1].selectExpr("count(DISTINCT shard)", "sum(size(hits))").first()
    )
    assert n_hits < n_shards * len(queries)


def test_empty_inputs_and_texts_without_terms_return_no_hits(spark):
    def make_queries_df(texts: dict):
        return documents(spark, texts).withColumnRenamed("doc_id", "query_id")

    no_terms_index = SearchIndex(documents(spark, {1: None, 2: "?!"}))
    assert (
        no_terms_index.search(make_queries_df({1: "a"})).count()
        == no_terms_index.search(make_queries_df({})).count()
        == 0
    )
    assert (
        SearchIndex(documents(spark, {})).search(make_queries_df({1: "a"})).count() == 0
    )
