"""Test the five pipeline stages on a synthetic corpus seeded with one case of each kind."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from orderloom.llm.documents import materialise
from orderloom.llm.queries import read_table
from tests.comparing import values
from tests.llm.corpus import edge_case_rows, random_text, spaced_words

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})
CONFLICTING_COLUMNS = [
    "score",
    "n_lines",
    "component_id",
    "contaminated",
    "others",
    "size",
]

FOOTER = "Subscribe to this made-up newsletter today"


def write_tables(output_dir, documents=(), labels=(), benchmark=()) -> str:
    tables = {
        "documents": (documents, DOCUMENTS),
        "labels": (labels, LABELS),
        "benchmark": (benchmark, BENCHMARK),
    }
    for name, (rows, schema) in tables.items():
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def planted(tmp_path):
    """Write the input tables and return their directory and the expected documents after each of the four filters."""
    rng = random.Random(10)
    original = random_text(rng, 100)
    question = random_text(rng, 14)
    toxic = [(doc_id, f"{random_text(rng, 30)} zog vex zog") for doc_id in range(30)]
    unlabelled_toxic = (500, f"vex {random_text(rng, 30)} zog zog")
    clean = [(doc_id, random_text(rng, 30)) for doc_id in range(30, 150)] + [
        (600, original),
        (703, f"{random_text(rng, 9)}\n{FOOTER}"),
    ]
    clean += dict.fromkeys(edge_case_rows(rng))
    bodies = [(doc_id, random_text(rng, 9)) for doc_id in (701, 702)]
    duplicates = [
        (601, original),
        (602, f"{original} and more"),
        next(row for row in clean if row[0] == 9005),
    ]
    contaminated = (
        800,
        f"{random_text(rng, 20)} {question.title().replace('É', 'é')}.",
    )
    with_footers = [
        *clean,
        *duplicates,
        contaminated,
        (700, FOOTER),
        *((doc_id, f"{text}\n{FOOTER}") for doc_id, text in bodies),
    ]
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in [*toxic, unlabelled_toxic, *with_footers]
    ]
    source_dir = write_tables(
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 30)) for doc_id in range(150)],
        [(1, question)],
    )
    return source_dir, [
        with_footers,
        [*clean, *duplicates, contaminated, *bodies],
        [*clean, contaminated, *bodies],
        [*clean, *bodies],
    ]


def test_each_stage_removes_only_its_seeded_cases(spark, planted):
    source_dir, expected_by_stage = planted
    docs_df = read_table(spark, source_dir, "documents").withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
    input_dtypes, (*filters, (_, pack)) = docs_df.dtypes, corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(filters, expected_by_stage, strict=True):
        docs_df = materialise(stage(spark, docs_df, source_dir))
        assert docs_df.dtypes == input_dtypes
        assert Counter(values(docs_df, "doc_id", "text")) == Counter(expected_rows)
    assert docs_df.where("n_chars != length(text)").isEmpty()
    assert sum(values(pack(spark, docs_df, source_dir), "n_tokens")) == sum(
        len(spaced_words(text)) for _, text in expected_rows
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_tables(tmp_path)).isEmpty()
