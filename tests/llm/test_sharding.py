import zlib
from collections import Counter

import pytest

from tests.llm.support import documents, read_sample_rows, table
from tests.support import get_file_mtimes, values
from tillhouse.llm.queries import balanced_shards
from tillhouse.llm.sharding import assign_shards, record_size, write_shards


def assign_shards_sequentially(sizes, num_shards):
    """Compute the expected (shard, slot) of each row from its cumulative byte offset."""
    assignments = []
    row_counts = Counter()
    offset = 0
    total = sum(sizes)
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        assignments.append((shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


def add_record_size(docs):
    return docs.withColumn("size", record_size())


@pytest.mark.usefixtures("without_broadcasts")
def test_splits_sample_into_forty_balanced_contiguous_shards(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    texts = [doc["text"].encode() for doc in docs]
    sizes = [len(text) + 16 for text in texts]
    result = sorted(balanced_shards(spark, sample_dir).collect())
    assert [(row.shard, row.slot) for row in result] == assign_shards_sequentially(
        sizes, 40
    )
    assert [(row.size, row.text_crc32) for row in result] == list(
        zip(sizes, map(zlib.crc32, texts))
    )
    for shard in range(40):
        shard_size = sum(row.size for row in result if row.shard == shard)
        assert abs(shard_size - sum(sizes) / 40) <= max(sizes)


def test_handles_nulls_duplicates_and_oversized_rows(spark):
    rows = [(None, "é" * 7), (1, None), (1, None), (2, "x" * 100_000), (3, "")]
    docs = add_record_size(table(spark, "documents", rows)).withColumnRenamed(
        "lang", "shard"
    )
    sharded = assign_shards(docs, 5)
    assert sharded.columns == [*docs.columns, "slot"]
    assert values(sharded, "doc_id", "size", "shard", "slot") == [
        (None, 30, 0, 0),
        (1, 16, 0, 1),
        (1, 16, 0, 2),
        (2, 100_016, 2, 0),
        (3, 16, 4, 0),
    ]
    assert assign_shards(add_record_size(documents(spark, [])), 5).count() == 0


def test_each_shard_is_written_as_one_ordered_file(spark, draw, tmp_path):
    texts = [draw.text(draw.randrange(40)) for _ in range(200)]
    write_shards(documents(spark, texts), str(tmp_path / "shards"), 7)
    files = sorted(get_file_mtimes(tmp_path / "shards"))
    written_rows = [
        (shard, row.doc_id)
        for shard, path in enumerate(files)
        for row in spark.read.parquet(str(path)).collect()
    ]
    expected = assign_shards_sequentially([len(text) + 16 for text in texts], 7)
    assert written_rows == [
        (shard, doc_id) for doc_id, (shard, _) in enumerate(expected)
    ]
    write_shards(documents(spark, []), str(tmp_path / "none"), 7)
    assert not get_file_mtimes(tmp_path / "none")
