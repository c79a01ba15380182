"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Texts

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "block end found group hash held_out length offset payload prefix row score size spans start".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "one two",
    "\0",
    "é💳 É é\xa0x\x1f\x85y",
    "a " * 70,
    "b" * 300,
]


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate words with a Zipf-like distribution: a few are very common and most are rare."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return [
        "".join("etaoinshré"[int(digit)] for digit in str(7 * rank)) for rank in ranks
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.choice([0, 1, 1])] = generate_words(
            rng, rng.choice([0, 1, 1])
        )
    return words


def generate_edge_case_corpus(seed: int = 0, long_words: int = 20_000) -> Texts:
    """Generate a corpus of edge cases with randomly assigned ids.

    Includes exact duplicates, chains of near duplicates, shared passages, periodic text, `EDGE_CASE_TEXTS`
    and one very long document.
    """
    rng = random.Random(seed)
    passage, line, texts = generate_words(rng, 60), generate_words(rng, 9), []
    for _ in range(60):
        start = rng.randrange(40)
        shared = rng.choice(
            [[], line, line, passage, passage[start : start + rng.choice([19, 20, 21])]]
        )
        texts.append(
            generate_words(rng, rng.randrange(30))
            + shared
            + generate_words(rng, rng.randrange(30))
        )
    base = chain = generate_words(rng, 100)
    texts += [base] * 40 + [
        apply_random_edits(rng, base, rng.randrange(1, 8)) for _ in range(60)
    ]
    for _ in range(12):
        texts.append(chain := apply_random_edits(rng, chain, 1))
    texts += [
        generate_words(rng, 7) * 12,
        generate_words(rng, 300, vocabulary=3),
        passage + line + passage,
    ]
    long_doc = generate_words(rng, long_words)
    texts += [long_doc + base, apply_random_edits(rng, long_doc[-4000:], 3)]
    joined = [
        rng.choice([" ", " ", " ", "\n", " \t"]).join(words) for words in texts
    ] + 2 * EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(-50, 1000), len(joined) - 1) + [1 << 62], joined))


def documents(
    spark: SparkSession, rows: Texts | Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns whose names collide with the operators' columns."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )


def with_odd_ids(texts: Texts) -> list[tuple]:
    """Return the corpus as rows, adding exact duplicates, null ids and conflicting rows that deduplication drops."""
    rows = list(texts.items())
    return [
        *rows,
        *rows[:5],
        (None, rows[70][1]),
        (None, None),
        (rows[0][0], None),
        (rows[1][0], ""),
    ]


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect rows into a dictionary keyed by `doc_id`, which must be unique. Spans become lists of tuples."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1:]) for row in rows}
