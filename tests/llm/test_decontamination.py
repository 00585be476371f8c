import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.decontamination import (
    BenchmarkIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from orderloom.llm.texts import Words
from orderloom.sources.literals import literal_dataframe
from tests.comparing import values
from tests.llm.corpus import ascii_lower, documents, edge_case_rows, random_text

QUESTION = "Which river runs through the old town of Examplia, and where does it end?"


def benchmark(spark, items):
    return literal_dataframe(spark, items, "item_id long, text string")


def brute_force(text, items, width):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(str(matched_id) for matched_id in matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    ("width", "broadcast_bytes"), [(10, 1 << 20), (3, 1 << 20), (4, 300)]
)
def test_matches_brute_force(spark, width, broadcast_bytes):
    rng = random.Random(width)
    items = [
        (item_id, random_text(rng, rng.choice([2, 3, 9, 10, 25]), 3))
        for item_id in range(12)
    ]
    items += [
        items[3],
        (100, items[4][1]),
        (None, random_text(rng, 12, 3)),
        (20, None),
        (21, "?!"),
        (22, "😀"),
    ]
    texts = [
        f"{random_text(rng, 20, 3)}, {rng.choice(items)[1]}{rng.choice(' -x')}{random_text(rng, 9, 3)}"
        for _ in range(80)
    ]
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), width, broadcast_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force(text, items, width)) for doc_id, text in rows
    )


def test_removes_contaminated_spans_or_documents(spark):
    nine_word_prefix, suffix = QUESTION.split(" and ")
    rows = [
        (1, f"Café: {QUESTION.upper()} No idea."),
        (2, nine_word_prefix),
        (3, f"and {suffix}"),
        (4, None),
    ]
    docs = documents(spark, rows, tasks=1)
    items = benchmark(spark, [(7, QUESTION)])
    assert values(drop_contaminated(docs, items)) == rows[1:]
    assert values(remove_contaminated_spans(docs, items)) == [
        (1, "Café: ? No idea."),
        *rows[1:],
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    assert values(
        drop_contaminated(documents(spark, [(1, QUESTION)]), benchmark(spark, []))
    ) == [(1, QUESTION)]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.codes), np.uint64)
    )
    index = BenchmarkIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "c d"]}), window_words=2
    )
    empty_spans = pa.array(
        [[], []], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    assert index.scan(pa.array(["x c d y", "b a d"]), empty_spans).to_pylist() == [
        {"n_words": 4, "item_ids": ["2"], "spans": [{"start": 1, "end": 3}]},
        {"n_words": 3, "item_ids": [], "spans": []},
    ]
