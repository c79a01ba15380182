"""End-to-end corpus pipeline tests. All texts, insults and addresses are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardsieve.llm.queries import TOKENIZER
from cardsieve.llm.tokenizing import tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_words
from tests.support import collect_dicts

QUESTION = "How many apples does Ann have if she buys two and eats one"
TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_folder(data_dir, **tables: list[tuple]) -> str:
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def inputs(monkeypatch) -> dict[str, list[dict]]:
    """Capture each stage's input rows by stage name. The dictionary is populated as the pipeline runs."""
    stage_inputs = {}

    def wrap_stage(name: str, stage):
        def run(spark, docs_df, data_dir):
            stage_inputs[name] = collect_dicts(docs_df)
            return stage(spark, docs_df, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, inputs):
    rng = random.Random(0)
    clean = {
        i: " ".join(generate_words(rng, 20_000 if i == 0 else 80)) for i in range(60)
    } | {60: None, 61: ""}
    toxic = {
        i: f"dimwit {' '.join(generate_words(rng, 80))}. numbskull"
        for i in range(100, 120)
    }
    near_duplicates = {200: clean[1], 201: f"{clean[2]} more"}
    contaminated = {300: QUESTION, 301: f"{'filler ' * 30}{QUESTION}"}
    texts = (
        clean
        | toxic
        | near_duplicates
        | contaminated
        | {400: "write to ann@example.com"}
    )
    data_dir = write_folder(
        tmp_path,
        documents=[*texts.items(), (3, clean[3]), (None, "x")],
        labels=[*((i, 0) for i in range(40)), *((i, 1) for i in range(100, 115))],
        benchmark=[(1, QUESTION), (None, None)],
    )
    pieces = collect_dicts(corpus_pipeline.run(spark, data_dir))
    input_ids = {name: {row["doc_id"] for row in rows} for name, rows in inputs.items()}
    assert input_ids["toxicity"] - input_ids["near_duplicates"] == toxic.keys()
    assert input_ids["near_duplicates"] - input_ids["decontamination"] == {
        None,
        *near_duplicates,
    }
    assert input_ids["decontamination"] - input_ids["pii"] == {300}
    expected_texts = clean | {
        301: f"{'filler ' * 30}[removed]",
        400: "write to [EMAIL]",
    }
    assert sorted((row["doc_id"], row["text"]) for row in inputs["packing"]) == sorted(
        expected_texts.items()
    )
    assert all(
        list(rows[0]) == list(TABLE_SCHEMAS["documents"]) for rows in inputs.values()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    n_tokens = sum(
        len(tokenizer.encode(text or "").ids) + 1 for text in expected_texts.values()
    )
    assert sum(piece["length"] for piece in pieces) == n_tokens


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path)).count() == 0
