"""Score and filter documents by toxicity. See `toxicity_model` for the classifier.

The model is fitted on a bounded sample of labelled texts and is about 1 MB in size. Scoring reads every
word of every text in a single pass, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from cardsieve.llm.blocks import slice_batches
from cardsieve.llm.corpus import to_utf8
from cardsieve.llm.exchange import release_memory
from cardsieve.llm.sampling import bounded_sample
from cardsieve.llm.toxicity_model import ToxicityModel

TOXICITY_THRESHOLD = 0.7

# Word similarities are computed once per slice, so slices are as large as memory safely allows.
_SLICE_BYTES = 16 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 1 (toxic) or 0 (non-toxic).

    Other labels, including nulls, are ignored, and an id with both labels is toxic. Texts are deduplicated.
    If either class has no examples, every text gets the same score: the smoothed fraction of toxic labels.

    Args:
        docs: the input documents, which may be single sentences.
        labels: the training labels, with `doc_id` and `toxic` columns.
        max_documents: the maximum number of training documents per class.
        max_bytes: the maximum number of bytes of training text per class.
    """
    toxic = col("toxic").cast("int")
    valid_labels = labels.filter(toxic.isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())

    def sample_texts(label: int) -> list[bytes]:
        ids = (
            doc_labels.filter(toxic == label)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_documents)
        )
        texts = docs.join(
            broadcast(ids.select("doc_id")), "doc_id", "left_semi"
        ).select(to_utf8().alias("text"))
        return bounded_sample(texts, max_documents, max_bytes)["text"].to_pylist()

    return ToxicityModel.fit(
        sample_texts(1),
        sample_texts(0),
        (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2),
    )


def toxicity(model: ToxicityModel) -> Column:
    """Return a column with the probability that `text` is toxic. Null text is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
        scores = [
            model.scores(text.as_py() for text in batch["text"]) for batch in batches
        ]
        release_memory()
        return pa.array(np.concatenate([[], *scores]))

    return score(to_utf8())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each input row."""
    return docs.select("doc_id", toxicity(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    return docs.filter(toxicity(model) < threshold)
