import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardsieve.llm.decontamination import Benchmark, decontaminate, find_contamination
from cardsieve.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import compute_contamination
from tests.llm.corpora import generate_edge_case_corpus, collect_by_doc_id, documents
from tests.support import get_physical_plan, collect_sorted_tuples

WORD_LISTS = st.lists(st.sampled_from("abc"), max_size=12)
# A synthetic benchmark question.
QUESTION = "How many apples does Ann have if she buys two and eats one?"


def items(spark, rows: list[tuple]):
    return documents(spark, rows, partitions=1).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(WORD_LISTS, max_size=6),
    st.lists(st.sampled_from("aaabbbccd"), max_size=40),
    st.integers(1, 5),
)
def test_automaton_finds_all_matching_windows_and_items(texts, words, window):
    automaton = SuffixAutomaton(texts, window)
    actual = {
        (start, end, i)
        for start, end, window_id in automaton.windows_in(words)
        for i in automaton.items_with(window_id)
    }
    assert actual == {
        (start, start + length, i)
        for i, item in enumerate(texts)
        if (length := min(window, len(item)))
        for start in range(len(words) - length + 1)
        if "".join(words[start : start + length]) in "".join(item)
    }


@pytest.mark.parametrize(
    "portion_bytes", [1 << 20, 500], ids=["one_portion", "several"]
)
def test_contamination_matches_brute_force(spark, portion_bytes):
    texts = generate_edge_case_corpus()
    excerpts = [text[:400] for text in list(texts.values())[3:130:30]]
    rows = [
        *enumerate(excerpts, 8),
        (9, excerpts[0].upper()),
        (None, "one, two!"),
        (2, "É é x"),
        (3, None),
        (4, "?"),
    ]
    result_df = find_contamination(
        documents(spark, texts),
        Benchmark(items(spark, rows), portion_bytes=portion_bytes),
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "spans", "item_ids"
    ) == compute_contamination(texts, rows, 10)


def test_removes_passages_and_drops_mostly_contaminated_documents(spark, capsys):
    filler = "Ünrelated  words,\n" * 8
    rows = [
        (1, f"{filler}{QUESTION.upper()} End."),
        (2, f"Well: {QUESTION}"),
        (3, filler),
        (3, filler),
        (None, None),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(-1))
    cleaned_df = decontaminate(docs_df, Benchmark(items(spark, [(1, QUESTION)])))
    cleaned_text = f"{filler}[removed]? End."
    assert cleaned_df.dtypes == docs_df.dtypes
    assert get_physical_plan(cleaned_df, capsys).count("Exchange") == get_physical_plan(
        docs_df, capsys
    ).count("Exchange")
    expected = [
        (None, None, -1),
        (1, cleaned_text, len(cleaned_text)),
        (3, filler, -1),
        (3, filler, -1),
    ]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_chars") == expected


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, {}), Benchmark(items(spark, [(1, QUESTION)]))
        ).count()
        == 0
    )
    assert collect_sorted_tuples(
        find_contamination(
            documents(spark, {1: QUESTION}), Benchmark(items(spark, []))
        ),
        "n_hit",
    ) == [(0,)]
