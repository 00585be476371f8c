import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.llm.line_dedup import LineDeduplicator, drop_repeated_lines
from orderloom.llm.line_runs import LineRunStore
from tests.comparing import values
from tests.llm.corpus import ascii_lower, documents, edge_case_rows, random_text

NOTICE = "All rights are reserved."


def brute_force(rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    def rank(doc_id):
        return float("-inf") if doc_id is None else doc_id

    ranks_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ranks_by_line[normalise(line)].add(rank(doc_id))
    max_rank_by_line = {
        line: max(ranks)
        for line, ranks in ranks_by_line.items()
        if len(line) >= 20 and len(ranks) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_rank_by_line.get(normalise(line), rank(doc_id)) == rank(doc_id)
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), len(lines) - len(retained_lines)


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_brute_force_for_any_batch_count(spark, no_broadcasts, batches):
    rng = random.Random(batches)
    line_pool = [random_text(rng, 6) for _ in range(70)] + [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "x" * 19 + "\xa0",
    ]

    def random_line():
        convert_case = rng.choice([str, ascii_lower])
        return (
            rng.choice(["", " \t"])
            + convert_case(rng.choice(line_pool))
            + rng.choice(["", "\r", "\f "])
        )

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(rng.randrange(8))))
        for doc_id in [*range(-5, 60), None, None, 3, 4]
    ]
    rows += edge_case_rows(rng)
    assert Counter(
        values(drop_repeated_lines(documents(spark, rows), batches=batches))
    ) == Counter(brute_force(rows))


def test_dedup_requires_three_documents_and_highest_id_keeps_all_lines(spark):
    rare_line = "Only two documents have this."
    rows = [
        (1, f"{NOTICE}\n{rare_line}\n{rare_line}"),
        (2, f" {NOTICE.upper()}\r"),
        (3, f"{NOTICE}\n{rare_line}\n{NOTICE}"),
    ]
    assert values(drop_repeated_lines(documents(spark, rows), batches=2)) == [
        (1, f"{rare_line}\n{rare_line}", 3, 1),
        (2, "", 1, 1),
        (3, rows[2][1], 3, 0),
    ]


def test_run_store_supports_compaction_reopening_and_idempotent_replay(
    spark, tmp_path, capsys
):
    def ingest(doc_id):
        deduplicator = LineDeduplicator(LineRunStore(spark, str(tmp_path), fanout=2))
        text = "\n".join(
            [NOTICE, *(f"Line {i} of document {doc_id} alone" for i in range(9))]
        )
        return values(
            deduplicator.ingest(f"day {doc_id}", documents(spark, [(doc_id, text)])),
            "n_dropped",
        )

    assert [ingest(doc_id) for doc_id in (9, 8, 8, 7)] == [[0], [0], [0], [1]]
    store = LineRunStore(spark, str(tmp_path), fanout=2)
    assert [len(level) for level in store.levels] == [1, 1]
    assert len(store.retired_folders()) == 2
    assert values(store.entries().where("n_docs > 1"), "n_docs", "keeper") == [(3, 9)]
    store.entries().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert values(
        LineDeduplicator(store).clean(documents(spark, [(8, NOTICE), (9, NOTICE)])),
        "text",
    ) == ["", NOTICE]
    for file in Path(tmp_path, "runs").glob("*/*.parquet"):
        hashes = pq.read_table(file)["hash_high"].to_pylist()
        assert hashes == sorted(hashes)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
