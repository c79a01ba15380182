"""Clean raw documents and build a training sequence packing plan using the `cardsieve.llm` operators.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
`labels` and `benchmark`. Every stage except the last preserves its input columns. Null text is
treated as empty but remains null in the output, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.corpus import with_small_arrow_batches, read_corpus_table
from cardsieve.llm.decontamination import Benchmark, decontaminate
from cardsieve.llm.jaccard import drop_near_duplicates
from cardsieve.llm.pii import fit_tagger, redact_pii
from cardsieve.llm.queries import packing_plan
from cardsieve.llm.scratch import Scratch, materialize
from cardsieve.llm.toxicity import drop_toxic, fit_toxicity

# The same executors run every stage and retain its buffers, so use smaller batches than for a single operator.
_BATCH_BYTES = 2 << 20


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(with_small_arrow_batches(docs, _BATCH_BYTES), model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Rows with a null ID are dropped."""
    return drop_near_duplicates(
        with_small_arrow_batches(docs, _BATCH_BYTES), shingle_words=5, threshold=0.8
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from each document, and drop documents that are mostly benchmark text."""
    return decontaminate(
        with_small_arrow_batches(docs, _BATCH_BYTES),
        Benchmark(read_corpus_table(spark, sf_dir, "benchmark")),
    )


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return redact_pii(with_small_arrow_batches(docs, _BATCH_BYTES), fit_tagger(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence. IDs are deduplicated and null IDs are skipped."""
    return packing_plan(with_small_arrow_batches(docs, _BATCH_BYTES))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
