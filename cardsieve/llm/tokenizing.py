"""Tokenise documents into pieces of token ids, using a `tokenizers` vocabulary file."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from cardsieve.llm.arrays import concat_ranges
from cardsieve.llm.blocks import slice_batches
from cardsieve.llm.corpus import Corpus
from cardsieve.llm.exchange import (
    Batches,
    Columns,
    map_columns,
    pack_arrays,
    unpack_arrays,
)

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
# Larger tasks get a higher hit rate from the word cache.
_TASK_BYTES = 256 << 20
_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 256
_TEXTS_PER_CALL = 64
_KNOWN_RUNS = pa.schema({"run": pa.string(), "ids": pa.binary()})


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, falling back to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split the result into pieces of at most `max_length` tokens.

    A null or empty text produces only `end_id`. See `Corpus` for how null and duplicate ids are handled. The
    vocabulary file is read on the driver and does not need to exist on the executors.

    Returns:
        One row per piece: `doc_id`, `piece` (zero-based), `start` (token offset within the document),
        `length`, and `ids` as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        encoder = Encoder(Tokenizer.from_str(tokenizer_json))
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield _pieces(
                batch["doc_id"].to_numpy(),
                encoder.encode(batch["text"]),
                max_length,
                end_id,
            )

    corpus = Corpus.of(docs)
    n_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, corpus.n_bytes // _TASK_BYTES
    )
    texts = corpus.texts.withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    ).coalesce(n_partitions)
    return map_columns(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _pieces(
    doc_ids: np.ndarray, encoded: pa.Array, max_length: int, end_id: int
) -> Columns:
    ids, doc_offsets = unpack_arrays(encoded, ID_TYPE)
    ids = np.insert(ids, doc_offsets[1:], end_id)
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    n_pieces = -(-np.diff(doc_offsets) // max_length)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_offsets = np.append(
        np.repeat(doc_offsets[:-1], n_pieces) + piece_indices * max_length, len(ids)
    )
    piece_columns = {
        "piece": piece_indices,
        "start": piece_indices * max_length,
        "length": np.diff(piece_offsets),
    }
    return {
        "doc_id": np.repeat(doc_ids, n_pieces),
        **piece_columns,
        "ids": pack_arrays(ids, piece_offsets),
    }


class Encoder:
    """Encodes texts as packed token ids.

    If the tokenizer uses an end-of-word suffix and ignores whitespace and case, a text's ids are the
    concatenation of its words' ids. Each distinct word is then tokenised once and cached, which is
    many times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = _KNOWN_RUNS.empty_table()
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    i
                    for token, i in tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        probe = pa.array([" It's A\tTest,\r\nof  2\x0b\x0cspaces. "])
        self._is_by_word = bool(suffix) and self._by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return self._by_word(texts) if self._is_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(
            encode(chunk.to_pylist()) for chunk in _iter_chunks(texts, _TEXTS_PER_CALL)
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._of_words(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Most are alphabetic and share cached ids, ignoring ASCII case and a trailing period or comma."""
        has_punctuation = pc.or_(pc.ends_with(words, "."), pc.ends_with(words, ","))
        stripped = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(words, 0, -1), words
        )
        is_alpha = pc.utf8_is_alpha(stripped)
        alpha_words = pc.if_else(
            is_alpha, pc.ascii_lower(stripped), None
        ).dictionary_encode()
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(words, -1), ""
        )
        remainder = pc.if_else(is_alpha, punctuation, words).dictionary_encode()
        alpha_ids = (
            self._remembered(alpha_words.dictionary)
            .take(alpha_words.indices)
            .fill_null(b"")
        )
        return pc.binary_join_element_wise(
            alpha_ids, self._whole(remainder.dictionary).take(remainder.indices), b""
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct alphabetic words, tokenising only cache misses."""
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = _KNOWN_RUNS.empty_table()
        # Use the small input as the build side and probe it with the cache, to avoid building a large hash table.
        matches = pc.index_in(self._known["run"], value_set=words)
        hit_indices = matches.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(matches.is_valid())
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        id_chunks = [
            self._of_letters(chunk)
            for chunk in _iter_chunks(new_words, _WORDS_PER_CALL)
        ]
        new_ids = pa.chunked_array(id_chunks, pa.binary()).combine_chunks()
        # Append a new chunk so that existing cache entries are never copied.
        self._known = pa.concat_tables(
            [self._known, pa.table([new_words, new_ids], schema=_KNOWN_RUNS)]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _of_letters(self, words: pa.Array) -> pa.Array:
        """Tokenise alphabetic words as a single text, then split the ids at end-of-word tokens."""
        ids, _ = unpack_arrays(
            self._whole(
                pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
            ),
            ID_TYPE,
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            pack_arrays(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._whole(words)
        )


def _iter_chunks(values: pa.Array, size: int) -> Iterator[pa.Array]:
    return (values[start : start + size] for start in range(0, len(values), size))
