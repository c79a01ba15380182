"""PII detection and redaction tests. All addresses and numbers are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardsieve.llm.bilstm_crf import Network
from cardsieve.llm.pii import find_pii, fit_tagger, redact_pii
from cardsieve.llm.pii_patterns import find_pattern_spans
from cardsieve.llm.pii_tagger import PiiTagger
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import read_table_rows, collect_sorted_tuples

FRAGMENTS = [
    *"a@._+-( )é٣",
    "b.c",
    "1",
    "255",
    "256",
    "0007",
    "1.2.3",
    "4111 1111",
    "1111-1111",
    "+1 555",
]


@pytest.fixture(scope="module")
def corpus(medium_data) -> list[str]:
    return list(
        dict.fromkeys(row["text"] for row in read_table_rows(medium_data, "documents"))
    )


@pytest.fixture(scope="module")
def tagger(corpus) -> PiiTagger:
    return PiiTagger.fit([(text, find_pattern_spans(text)) for text in corpus[::2]])


def make_small_network() -> Network:
    rng = np.random.default_rng(0)
    shapes = (
        parameter.shape for parameter in vars(Network.initial(5, 3, 2, 3, rng)).values()
    )
    return Network(*(rng.normal(size=shape) for shape in shapes))


def compute_path_score(
    network: Network, scores: np.ndarray, tags: tuple[int, ...]
) -> float:
    path = [0, *tags, 0]
    return (
        scores[np.arange(len(tags)), tags].sum()
        + network.transitions[path[:-1], path[1:]].sum()
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == brute_force.pattern_spans(text)


def test_patterns_take_linear_time_on_long_runs():
    assert find_pattern_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1") == []


def test_loss_matches_brute_force_and_gradients_match_finite_differences():
    network = make_small_network()
    symbols = np.array([[0, 3, 1, 4]]).T
    tags = np.array([[0, 1, 2, 2]]).T
    scores = network.emissions(symbols)[:, :, 0]
    path_scores = [
        compute_path_score(network, scores, path)
        for path in product(range(3), repeat=4)
    ]
    loss, gradients = network.gradients(symbols, tags)
    assert loss == pytest.approx(
        np.logaddexp.reduce(path_scores)
        - compute_path_score(network, scores, (0, 1, 2, 2))
    )
    for parameter, gradient in zip(vars(network).values(), vars(gradients).values()):
        for index in np.ndindex(parameter.shape):
            parameter[index] += 1e-6
            assert (network.gradients(symbols, tags)[0] - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            parameter[index] -= 1e-6


def test_decoding_finds_highest_scoring_path_per_sequence():
    network = make_small_network()
    rng = np.random.default_rng(1)
    lengths = [5, 0, 1, 6, 3] * 6
    scores = rng.normal(size=(sum(lengths), 3)) + [[9, 0, 0]] * (
        rng.random((sum(lengths), 1)) < 0.3
    )
    starts = np.cumsum([0, *lengths[:-1]])
    tags = network.best_tags(scores.T, starts)
    for start, length in zip(starts, lengths):
        paths, sequence_scores = (
            list(product(range(3), repeat=length)),
            scores[start : start + length],
        )
        best_path = (
            max(
                paths,
                key=lambda path: compute_path_score(network, sequence_scores, path),
            )
            if length
            else ()
        )
        assert tuple(tags[start : start + length]) == best_path


def test_network_detects_held_out_spans_with_few_false_positives(corpus, tagger):
    held_out = corpus[1::2]
    expected = {
        (i, span)
        for i, text in enumerate(held_out)
        for span in find_pattern_spans(text)
    }
    predicted = {
        (i, span) for i, spans in enumerate(tagger.spans(held_out)) for span in spans
    }
    assert len(predicted & expected) >= 0.9 * len(expected) > 20
    # Ignore card false positives: a number that fails the Luhn check still looks like a card to the network.
    assert len(
        {i for i, span in predicted - expected if span.kind != "card"}
    ) <= 0.01 * len(held_out)


def test_detects_spans_across_window_boundaries(corpus, tagger):
    prose = next(
        text
        for text in corpus
        if len(text) > 700 and text.split()[0].strip(".,").isalpha()
    )
    texts = [
        f"{prose[:offset]} (555) 201-7788 {prose[:60]}" for offset in range(230, 270)
    ]
    predicted = tagger.spans(texts)
    assert all(
        ("phone", offset + 1, offset + 15) in spans
        for offset, spans in zip(range(230, 270), predicted)
    )
    assert predicted[7] == tagger.spans([texts[7]])[0]


def test_find_pii_combines_pattern_and_network_spans_over_full_text(
    spark, corpus, tagger
):
    filler = " ".join(
        random.Random(0).choices(
            [word for word in corpus[0].split() if word.isalpha()], k=30_000
        )
    )
    texts = {-1: f"💳 {filler} ann@example.com or 555-201-7788 at 10.0.0.1"} | dict(
        enumerate(EDGE_CASE_TEXTS)
    )
    actual = collect_by_doc_id(find_pii(documents(spark, texts), tagger), "spans")
    assert [
        (kind, texts[-1][start:end], from_pattern)
        for kind, start, end, from_pattern in actual.pop(-1)[0]
    ] == [
        ("email", "ann@example.com", True),
        ("ip", "10.0.0.1", True),
        ("phone", "555-201-7788", False),
    ]
    assert actual == dict.fromkeys(range(len(EDGE_CASE_TEXTS)), ([],))


def test_redaction_preserves_all_rows_and_columns(spark):
    rows = [(1, "é a@1.2.3.4, +1 555 201 7788!"), (None, "clean"), (2, None), (2, None)]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(-1))
    redacted_df = redact_pii(docs_df, PiiTagger(None))
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (None, "clean", -1),
        (1, "é [EMAIL], [PHONE]!", 19),
        (2, None, -1),
        (2, None, -1),
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == expected


def test_empty_input_skips_training_and_returns_no_rows(spark):
    docs_df = documents(spark, {})
    assert fit_tagger(docs_df) == PiiTagger(None)
    assert find_pii(docs_df, PiiTagger(None)).count() == 0


def test_training_handles_texts_containing_only_pii():
    texts = ["a@b.c", "x" * 300 + "@b.c"]
    assert PiiTagger.fit(
        [(text, find_pattern_spans(text)) for text in texts], steps=3
    ).spans(["", ""]) == [[], []]
