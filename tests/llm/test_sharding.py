import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, xxhash64

from orderloom.llm import sharding
from orderloom.llm.sharding import assign_shards, write_shards
from tests.comparing import values
from tests.llm.corpus import documents, edge_case_rows


def split_one_bit_at_a_time(rows, max_bytes, prefix=""):
    if sum(size for _, _, size in rows) <= max_bytes or len(rows) == 1:
        return [(doc_id, f"s{prefix}", len(prefix)) for doc_id, _, _ in rows]
    children = [
        (prefix + bit, [row for row in rows if row[1].startswith(prefix + bit)])
        for bit in "01"
    ]
    return [
        row
        for child_prefix, child_rows in children
        for row in split_one_bit_at_a_time(child_rows, max_bytes, child_prefix)
    ]


@pytest.mark.parametrize(
    ("max_bytes", "broadcast_buckets"), [(10**9, 1000), (2000, 1000), (130, 0)]
)
def test_only_oversized_buckets_split(
    spark, no_broadcasts, monkeypatch, max_bytes, broadcast_buckets
):
    monkeypatch.setattr(sharding, "BROADCAST_BUCKETS", broadcast_buckets)
    rng = random.Random(1)
    docs_df = documents(
        spark, [(doc_id, "é" * rng.randrange(60)) for doc_id in range(400)]
    )
    hashed_df = docs_df.select(
        "doc_id", lpad(F.bin(xxhash64("doc_id", "text")), 64, "0"), octet_length("text")
    )
    expected = split_one_bit_at_a_time(hashed_df.collect(), max_bytes)
    assert values(
        assign_shards(docs_df, max_bytes), "doc_id", "shard", "depth"
    ) == sorted(expected)


def test_only_single_document_shards_may_exceed_max_bytes(spark):
    rows = (
        edge_case_rows(random.Random(2))
        + [(1, "x" * 100)] * 55
        + [(doc_id, "a copy" * 20) for doc_id in range(10, 90)]
    )
    sharded_rows = assign_shards(documents(spark, rows), 1000).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    for shard in {row.shard for row in sharded_rows}:
        sizes = [
            len((row.text or "").encode()) for row in sharded_rows if row.shard == shard
        ]
        assert sum(sizes) <= 1000 or len(sizes) == 1
    assert sorted(
        Counter(row.shard for row in sharded_rows if row.doc_id == 1).values()
    ) == [5, 10, 10, 10, 10, 10]


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, "x" * 50) for doc_id in range(60)])
    write_shards(docs_df, str(tmp_path / "shards"), 500)
    files_per_shard = [
        list(shard_dir.glob("*.parquet"))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    shards = [
        pq.ParquetFile(file).read()["doc_id"].to_pylist() for (file,) in files_per_shard
    ]
    assert sorted(doc_id for shard in shards for doc_id in shard) == list(range(60))
    assert max(map(len, shards)) <= 10
