"""Detect and redact PII using regex patterns and a character-level BiLSTM-CRF.

The model scans every character of every text (see `pii_tagger`). Pattern matches always take precedence,
and the model adds spans they miss, such as a phone number without a country code. Detection runs in a
single pass with no shuffle, and the model has about 3,000 parameters.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from cardsieve.llm.blocks import slice_batches
from cardsieve.llm.corpus import to_utf8
from cardsieve.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from cardsieve.llm.pii_tagger import PiiTagger
from cardsieve.llm.sampling import bounded_sample

_SLICE_BYTES = 224 << 10
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_ARROW_SPANS = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("by_pattern", pa.bool_()),
        ]
    )
)


def fit_tagger(
    docs: DataFrame, max_documents: int = 4000, max_bytes: int = 8 << 20
) -> PiiTagger:
    """Train a tagger on a sample of the corpus, using pattern matches as labels.

    The sample has at most `max_documents` distinct texts totalling at most `max_bytes`. If it contains no
    matches, the tagger detects nothing. To train on manually labelled spans, call `PiiTagger.fit`.
    """
    sample = bounded_sample(
        docs.select(to_utf8().alias("text")), max_documents, max_bytes
    )
    texts = (text.decode(errors="replace") for text in sample["text"].to_pylist())
    return PiiTagger.fit([(text, find_pattern_spans(text)) for text in texts])


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Find the PII spans in each row. Null and empty texts have no spans.

    Returns:
        One row per input row: `doc_id` and `spans`, sorted in `PII_KINDS` order and then by start. Each span
        has a `kind`, a `start` and an exclusive `end` in code points, and a `by_pattern` flag that is false
        for model predictions. Predictions that overlap a pattern match are dropped.
    """

    @arrow_udf(_SPANS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [(*span, flag) for span, flag in spans]
                for _, spans in _detect_spans(texts, tagger)
            ],
            _ARROW_SPANS,
        )

    return docs.select("doc_id", find_spans(to_utf8()).alias("spans"))


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each span from `find_pii` with a placeholder for its kind, such as "[EMAIL]".

    Overlapping spans share one placeholder. All rows and columns are preserved, and `n_chars`, if present,
    is recomputed for redacted texts. Rows without PII, including null texts, are unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        scanned = (
            (text, [span for span, _ in detections])
            for text, detections in _detect_spans(texts, tagger)
        )
        return pa.array(
            [_redact_text(text, spans) if spans else None for text, spans in scanned],
            pa.string(),
        )

    redacted = redact(to_utf8())
    updates = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(redacted).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)


def _detect_spans(
    texts: pa.Array, tagger: PiiTagger
) -> Iterator[tuple[str, list[tuple[Span, bool]]]]:
    """Yield each decoded text with its list of (span, by_pattern) pairs."""
    for batch in slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES):
        decoded = [text.decode(errors="replace") for text in batch["text"].to_pylist()]
        for text, model_spans in zip(decoded, tagger.spans(decoded)):
            pattern_spans = find_pattern_spans(text)
            pattern_mask = bytearray(len(text) if pattern_spans else 0)
            for span in pattern_spans:
                pattern_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            extra_spans = [
                (span, False)
                for span in model_spans
                if not any(pattern_mask[span.start : span.end])
            ]
            spans = [(span, True) for span in pattern_spans] + extra_spans
            yield text, sorted(
                spans, key=lambda pair: (PII_KINDS.index(pair[0].kind), pair[0].start)
            )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
