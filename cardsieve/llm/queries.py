"""Predefined queries that run the corpus operators on a directory with `documents`, `labels` and `benchmark`.

Each query takes a SparkSession and the directory, processes the full table, and reports texts and spans as hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from cardsieve.llm.corpus import read_corpus_table, read_documents
from cardsieve.llm.de_bruijn import remove_repeated_passages
from cardsieve.llm.decontamination import Benchmark, find_contamination
from cardsieve.llm.jaccard import find_near_duplicate_groups
from cardsieve.llm.language_model import score_documents
from cardsieve.llm.licenses import scan_licenses
from cardsieve.llm.packing import pack_pieces
from cardsieve.llm.pii import find_pii, fit_tagger
from cardsieve.llm.pii_patterns import PII_KINDS
from cardsieve.llm.search import SearchIndex
from cardsieve.llm.suffix_dedup import remove_repeated_bytes
from cardsieve.llm.tokenizing import tokenize_into_pieces, tokenizer_path
from cardsieve.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity

TOKENIZER = "word_bpe_49k.json"


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of the pattern matches, plus all detected `spans`."""
    docs = read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(docs, fit_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, including self-matches, for each document whose id is divisible by 20."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter(col("doc_id") % 20 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex(docs).search(queries, k=10)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six of seven corpus folds."""
    return score_documents(read_documents(spark, data_dir), held_out=_fold(7) == 2)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 20 words, keeping the first occurrence, and summarise each document."""
    deduped = remove_repeated_passages(read_documents(spark, data_dir), window=20)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, keeping the first occurrence, and summarise each document."""
    return remove_repeated_bytes(read_documents(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licences, their terms, and the ids of the matching sentences."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "terms",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` third."""
    docs = read_documents(spark, data_dir)
    held_out = _fold(3) == 1
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece when packed into sequences of 2,048 tokens."""
    return packing_plan(read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER), max_length=2048, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"), window=10)
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
