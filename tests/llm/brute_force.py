"""Brute-force reference implementations of the corpus operators, over a dictionary of texts keyed by id."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

Texts = dict[int, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def tokenize_without_punctuation(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def find_repeated_positions(
    sequences: dict[int, tuple | bytes], window: int
) -> dict[int, set[int]]:
    """Return the positions in each sequence that are covered by a previously seen window."""
    seen, repeated = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        repeated[doc_id] = set()
        for start in range(len(sequence) - window + 1):
            if sequence[start : start + window] in seen:
                repeated[doc_id].update(range(start, start + window))
            seen.add(sequence[start : start + window])
    return repeated


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(p for p in positions if p - 1 not in positions)
    return list(zip(starts, sorted(p + 1 for p in positions if p + 1 not in positions)))


def deduplicate_word_spans(texts: Texts, window: int) -> dict[int, tuple]:
    tokens = {doc_id: tuple(words(text)) for doc_id, text in texts.items()}
    result = {}
    for doc_id, removed in find_repeated_positions(tokens, window).items():
        deduplicated_text = " ".join(
            word for i, word in enumerate(tokens[doc_id]) if i not in removed
        )
        result[doc_id] = (
            deduplicated_text,
            len(tokens[doc_id]),
            len(removed),
            positions_to_spans(removed),
        )
    return result


def deduplicate_byte_spans(texts: Texts, window: int) -> dict[int, tuple]:
    raw = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            bytes(byte for i, byte in enumerate(raw[doc_id]) if i not in removed),
            len(raw[doc_id]),
            positions_to_spans(removed),
        )
        for doc_id, removed in find_repeated_positions(raw, window).items()
    }


def cluster_by_jaccard(
    texts: Texts, shingle_words: int, threshold: str
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and return each document's shingle count and the smallest id in its connected component."""
    shingles, (numerator, denominator) = {}, Fraction(threshold).as_integer_ratio()
    for doc_id, text in texts.items():
        tokens = tuple(tokenize_lowercase(text))
        shingles[doc_id] = {
            tokens[i : i + shingle_words]
            for i in range(max(len(tokens) - shingle_words, 0) + 1)
        } - {()}
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap * denominator
            >= numerator * (len(shingles[a]) + len(shingles[b]) - overlap)
            and components[a] != components[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in texts}


def compute_bm25_scores(
    texts: Texts, queries: Texts, k1: float = 1.2, b: float = 0.75
) -> dict[int, dict[int, float]]:
    """Return each query's BM25 score for every document that shares a term with it."""
    term_freqs = {
        doc_id: Counter(tokenize_without_punctuation(text))
        for doc_id, text in texts.items()
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {
        term: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)
    length_norms = {
        doc_id: k1 * (1 - b + b * tf.total() / avg_doc_length)
        for doc_id, tf in term_freqs.items()
    }
    result = {}
    for query_id, query in queries.items():
        query_terms = set(tokenize_without_punctuation(query))
        result[query_id] = {
            doc_id: math.fsum(
                idf[term] * tf[term] * (k1 + 1) / (tf[term] + length_norms[doc_id])
                for term in shared
            )
            for doc_id, tf in term_freqs.items()
            if (shared := query_terms & tf.keys())
        }
    return result


def compute_contamination(
    texts: Texts, items: list[tuple], window: int
) -> dict[int, tuple]:
    items_by_ngram = {}
    for item_id, text in items:
        tokens = tuple(tokenize_without_punctuation(text))
        for start in range(max(len(tokens) - window, 0) + 1) if tokens else ():
            items_by_ngram.setdefault(tokens[start : start + window], set()).add(
                item_id
            )
    result = {}
    lengths = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text in texts.items():
        tokens, hit_positions, item_ids = (
            tuple(tokenize_without_punctuation(text)),
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[tokens[start : start + length]]
        result[doc_id] = (
            len(tokens),
            len(hit_positions),
            positions_to_spans(hit_positions),
            sorted(str(i) for i in item_ids if i is not None),
        )
    return result


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(c) for c in match if c.isdigit()]

    def passes_luhn(match: str) -> bool:
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
