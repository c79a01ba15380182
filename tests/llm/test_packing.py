import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import desc, lit
from tokenizers import Tokenizer

from cardsieve.llm import tokenizing
from cardsieve.llm.packing import assemble_sequences, best_fit, pack_pieces
from cardsieve.llm.queries import TOKENIZER
from cardsieve.llm.tokenizing import Encoder, tokenize_into_pieces, tokenizer_path
from tests.llm.corpora import generate_edge_case_corpus, documents, with_odd_ids
from tests.support import collect_dicts, collect_sorted_tuples

FRAGMENTS = [*" \n\x0b\xa0\u0301'İa1.,", "'s", "ΟΔΟΣ", "<|", "<|startoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def tokenizer(request) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(request.param))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer)


def get_validated_sequence_lengths(placements: list[dict], capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within `capacity`."""
    end_offsets = defaultdict(int)
    for piece in sorted(placements, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


def make_pieces_df(spark, lengths: list[int]):
    return spark.createDataFrame(
        [(i, 0, n) for i, n in enumerate(lengths)],
        "doc_id long, piece int, length long",
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map("".join)
)
def test_word_cache_preserves_token_ids(tokenizer, encoder, text):
    for texts in ([text, ""], [""], [text.upper(), text]):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_word_cache_eviction_preserves_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 150)
    encoder = Encoder(tokenizer)
    for text in filter(None, generate_edge_case_corpus(long_words=500).values()):
        actual = np.frombuffer(
            encoder.encode(pa.array([text]))[0].as_py(), "<u4"
        ).tolist()
        assert actual == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit([6, 5, 7, 3, 4, 5, 1], capacity=10)
    assert list(zip(bins, offsets)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
        (1, 5),
        (3, 0),
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = generate_edge_case_corpus() | {2001: "a " * 511, 2002: "a " * 512}
    pieces_df = tokenize_into_pieces(
        documents(spark, with_odd_ids(texts)), tokenizer_path(TOKENIZER), max_length=512
    )
    placements_df = pack_pieces(pieces_df.drop("ids"), capacity=512)
    assembled = collect_dicts(assemble_sequences(pieces_df, placements_df))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in assembled
    }
    placements = sorted(collect_dicts(placements_df), key=lambda piece: piece["piece"])
    tokens_by_doc = defaultdict(list)
    for piece in placements:
        assert (
            piece["start"]
            == len(tokens_by_doc[piece["doc_id"]])
            == 512 * piece["piece"]
        )
        tokens_by_doc[piece["doc_id"]] += sequences[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]].tolist()
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    assert tokens_by_doc == {
        i: [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for i, text in texts.items()
    }
    assert sorted(get_validated_sequence_lengths(placements, 512)) == sorted(
        map(len, sequences.values())
    )


def test_tree_merge_combines_underfilled_sequences_across_groups(spark):
    lengths = [int(60 ** random.Random(i).random()) for i in range(600)]
    pieces_df = make_pieces_df(spark, lengths).withColumns(
        dict.fromkeys(["offset", "group", "row", "bin"], lit("theirs"))
    )
    placements_df = pack_pieces(pieces_df, capacity=200, group_size=16, fan_in=4)
    assert collect_sorted_tuples(placements_df, "doc_id", "length", "group") == [
        (i, length, "theirs") for i, length in enumerate(lengths)
    ]
    # Without merging, each of the 38 groups would waste half a sequence.
    assert (
        len(get_validated_sequence_lengths(collect_dicts(placements_df), 200))
        <= math.ceil(sum(lengths) / 200) + 4
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    pieces_df = make_pieces_df(spark, [5, 5, 3, 3] * 10)
    assert collect_sorted_tuples(pack_pieces(pieces_df, 8)) == collect_sorted_tuples(
        pack_pieces(pieces_df.orderBy(desc("doc_id")), 8)
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="from 1 to 8"):
        pack_pieces(make_pieces_df(spark, [9]), capacity=8)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, {}), tokenizer_path(TOKENIZER))
        ).count()
        == 0
    )
