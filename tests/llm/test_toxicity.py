"""Tests for toxicity scoring and filtering. The texts and their mild insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardsieve.llm.corpus import to_utf8
from cardsieve.llm.sampling import bounded_sample
from cardsieve.llm.string_kernel import SubsequenceKernel
from cardsieve.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from cardsieve.llm.toxicity_model import ToxicityModel, fit_svm
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_tuples

INSULTS = ["blockhead", "nincompoop", "dimwit", "numbskull"]


def generate_text_with_insults(seed: int, insults: list[str], n_words: int = 60) -> str:
    rng = random.Random(seed)
    words = [
        word + rng.choice([""] * 7 + ["."]) for word in generate_words(rng, n_words)
    ]
    for insult in insults:
        words.insert(rng.randrange(len(words)), f"you {insult} you")
    return " ".join(words) + " you"


def labelled(seeds: range) -> dict[int, str]:
    """Generate texts keyed by seed. A text is toxic if its seed is divisible by four."""
    return {
        i: generate_text_with_insults(
            i,
            random.Random(i).choices(INSULTS, k=0 if i % 4 else 2 + i % 3),
            20 + i % 90,
        )
        for i in seeds
    }


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = labelled(range(400))
    label_rows = [(i, int(i % 4 == 0)) for i in texts] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
        (400, 0),
        (2, 7),
    ]
    docs_df = documents(
        spark, [*texts.items(), (400, None), (None, "x"), (0, texts[0])]
    )
    return fit_toxicity(docs_df, labels(spark, label_rows))


def test_kernel_sums_over_all_shared_subsequences():
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for i, j in combinations(range(len(padded)), 2):
            weights[padded[i] + padded[j]] += 0.5 ** (j - i - 1)
        return weights

    def dot(a: str, b: str) -> float:
        return sum(
            weight * extract_features(b)[pair]
            for pair, weight in extract_features(a).items()
        )

    landmarks = ["cat", "banana", "é"]
    words = ["cart", "cat", "", "nanny", "xyzéa", "tac"]
    expected = [
        [(dot(w, m) / math.sqrt(dot(w, w) * dot(m, m))) ** 3 for m in landmarks]
        for w in words
    ]
    kernel = SubsequenceKernel(landmarks, decay=0.5, degree=3)
    assert kernel.matrix(words) == pytest.approx(np.array(expected), abs=1e-5)


def test_svm_maximizes_margin():
    weights, bias = fit_svm(
        np.array([[0.0], [1.0], [3.0], [9.0]]),
        np.array([-1.0, -1.0, 1.0, 1.0]),
        cost=1e4,
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.01)


def test_classifies_held_out_texts(model):
    texts = labelled(range(1000, 1400))
    assert (model.scores(text.encode() for text in texts.values()) >= 0.7).tolist() == [
        i % 4 == 0 for i in texts
    ]


@pytest.mark.parametrize(
    "disguised",
    [
        ["B.L.O.C.K.H.E.A.D", "dim-wit!!"],
        ["d i m w i t", "n u m b s k u l l"],
        ["d1mw1t", "bl0ckh3ad"],
        ["blocxkhead", "nincompooop", "numbsskull", "dimmwit"],
    ],
)
def test_detects_obfuscated_insults(model, disguised):
    assert model.scores([generate_text_with_insults(1, disguised).encode()])[0] >= 0.7


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [text.encode() for text in labelled(range(1000, 1200)).values()]
    assert model.scores(texts)[:20] == pytest.approx(
        [model.scores([text])[0] for text in texts[:20]], abs=1e-12
    )


def test_scores_full_text_of_every_row(spark, model):
    long_text = generate_text_with_insults(0, [], 20_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} {' '.join(INSULTS * 2)}"),
        (None, "you"),
        *((3, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = documents(spark, rows)
    scores = collect_sorted_tuples(score_toxicity(docs_df, model))
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [2]
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == collect_sorted_tuples(
        docs_df.filter(~col("doc_id").eqNullSafe(2))
    )
    assert score_toxicity(documents(spark, {}), model).count() == 0


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4), ([(0, 1), (4, 1)], 3 / 4)],
)
def test_score_is_constant_when_a_class_is_missing(spark, known, score):
    model = fit_toxicity(documents(spark, labelled(range(5))), labels(spark, known))
    assert model.scores([b"", b"dimwit"]) == pytest.approx([score, score])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def sample_texts(num_partitions: int) -> list[bytes]:
        docs_df = documents(
            spark, {i: str(i % 50) * 10 ** (i % 5) for i in range(100)}, num_partitions
        )
        return bounded_sample(
            docs_df.select(to_utf8().alias("text")), max_rows=20, max_bytes=3000
        )["text"].to_pylist()

    texts = sample_texts(1)
    assert texts == sample_texts(4)
    assert 5 < len(set(texts)) == len(texts) <= 20
    assert sum(map(len, texts)) <= 3000
