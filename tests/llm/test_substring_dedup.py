import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from orderloom.llm.queries import repeated_substrings
from orderloom.llm.substring_dedup import remove_repeated_substrings
from tests.comparing import values
from tests.llm.corpus import documents, edge_case_rows, random_text


def brute_force(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        spans = []
        for start in (
            start
            for start in range(len(text) - width + 1)
            if window_counts[text[start : start + width]] > 1
        ):
            span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((span_start, start + width))
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        retained_bytes = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, len(text), len(text) - len(retained_bytes), tuple(
            spans
        ), retained_bytes


def run_substring_dedup(spark, rows, *dedup_args):
    result = remove_repeated_substrings(documents(spark, rows), *dedup_args).collect()
    return [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in result
    ]


@pytest.mark.parametrize(
    ("width", "windows_per_sort"), [(200, 500_000), (200, 400), (12, 2000)]
)
def test_matches_brute_force(spark, no_broadcasts, width, windows_per_sort):
    rng = random.Random(width)
    passages = [random_text(rng, n_words) for n_words in (15, 30, 33, 36, 90)]
    rows = [
        (
            doc_id,
            "".join(
                random_text(rng, rng.randrange(30))
                + rng.choice(passages)[rng.randrange(9) :]
                for _ in range(3)
            ),
        )
        for doc_id in range(60)
    ]
    rows += [
        (100, "a" * (width + 1)),
        (101, "b" * width),
        (102, "xyz" * 5000),
        *edge_case_rows(rng),
    ]
    assert Counter(
        run_substring_dedup(spark, rows, width, windows_per_sort)
    ) == Counter(brute_force(rows, width))


def test_matches_can_overlap_and_split_characters_but_not_span_documents(spark):
    rows = [(1, "<abcd>ab"), (2, "cd|abcd"), (3, "-zzzzz+"), (4, "xyzé"), (5, "xyzè")]
    assert sorted(run_substring_dedup(spark, rows, 4)) == [
        (1, 8, 4, ((1, 5),), b"<>ab"),
        (2, 7, 4, ((3, 7),), b"cd|"),
        (3, 7, 5, ((1, 6),), b"-+"),
        (4, 5, 4, ((0, 4),), b"\xa9"),
        (5, 5, 4, ((0, 4),), b"\xa8"),
    ]


def test_report_matches_brute_force_on_sample_corpus(spark, small_shop):
    table = pq.read_table(f"{small_shop}/documents.parquet")
    expected = brute_force(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())), 200
    )
    assert values(repeated_substrings(spark, small_shop)) == sorted(
        (*fields, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *fields, spans, retained_bytes in expected
    )
