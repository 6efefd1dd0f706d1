import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import sharding
from ledgerloom.operators import ordered
from ledgerloom.sources.tables import create_small_df
from tests.llm.corpus import documents, edge_case_rows, generate_text


def loads_after(sizes: list[int], loads: list[int]) -> list[int]:
    return (
        np.bincount(sharding.partition_by_differencing(sizes, loads), sizes, len(loads))
        + loads
    ).tolist()


def test_differencing_matches_known_partitions():
    assert sorted(loads_after([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(loads_after([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]


def test_differencing_balances_initial_loads():
    assert loads_after([5, 3, 2, 2], [10, 5, 3]) == [10, 10, 10]
    assert loads_after([], [1, 2]) == [1, 2]


@pytest.mark.parametrize("giant_share", [0, 0.2, 0.5])
def test_balances_shards_across_buckets_with_skewed_group(
    spark, monkeypatch, giant_share
):
    monkeypatch.setattr(sharding, "GROUPS_PER_PART", 100)
    rng = random.Random(7)
    sizes = [int(rng.lognormvariate(7, 1.2)) + 1 for _ in range(6000)]
    sizes.append(int(giant_share * sum(sizes)) + 1)
    groups_df = create_small_df(spark, enumerate(sizes), "group bigint, size bigint")
    assignments = sorted(sharding.assign_groups_to_shards(groups_df, 4).collect())
    assert [(row.group, row.size) for row in assignments] == list(enumerate(sizes))
    loads = sorted(np.bincount([row.shard for row in assignments], sizes))
    if giant_share == 0.5:
        assert loads.pop() == sizes[-1]
        assert (
            sorted(
                sharding.assign_groups_to_shards(groups_df.repartition(5), 4).collect()
            )
            == assignments
        )
    assert loads[-1] - loads[0] < 50


@pytest.mark.parametrize("rows_per_task", [100_000, 5])
def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", rows_per_task)
    rows = [
        *edge_case_rows(),
        *[(doc_id, generate_text(doc_id % 40)) for doc_id in range(100)],
    ]
    manifest = sharding.build_shard_manifest(documents(spark, rows), 3).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_rows
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in manifest) == expected
    )
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {content for _, content in encoded_rows}
    )
    for shard in range(3):
        slots = sorted(row.slot for row in manifest if row.shard == shard)
        assert slots and slots == list(range(len(slots)))


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs_df = documents(spark, [(1, "same"), (2, "same"), (3, None)])
    sharding.write_shards(
        docs_df, sharding.build_shard_manifest(docs_df, 8), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == [*docs_df.columns, "shard"]
    first, second, third = written_df.orderBy("doc_id").collect()
    assert first.shard == second.shard != third.shard
