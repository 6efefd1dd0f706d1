import re

import pyarrow as pa
from pyspark.sql.functions import length

from ledgerloom.llm import documents as shared
from ledgerloom.sources.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows


def test_batch_slices_cover_all_rows_and_split_by_size():
    sizes = [3, None, 4, 30, 1, 1, 9, 2]
    batches = [
        sizes[batch_slice]
        for batch_slice in shared.iter_batch_slices(pa.array(sizes), 10)
    ]
    assert batches == [[3, None, 4, 30], [1, 1, 9], [2]]
    assert list(shared.iter_batch_slices(pa.array([], pa.int32()))) == []


def test_large_findings_are_not_broadcast_and_unused_text_is_not_shuffled(
    spark, plan, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(shared, "BROADCAST_ENTRIES", 2)
    docs_df = materialize(documents(spark, edge_case_rows()), "documents")
    findings_df = docs_df.filter("text != ''").select(
        *shared.key_columns(), length("text").alias("length")
    )
    lengths_df = shared.with_findings(docs_df, findings_df, "found").select(
        "found.length"
    )
    assert "Broadcast" not in plan(lengths_df)
    assert not re.search(r"Exchange\nInput.*\btext#", plan(lengths_df, "formatted"))
    assert sorted(row[0] for row in lengths_df.collect()) == sorted(
        [len(text)] if text else [] for _, text in edge_case_rows()
    )
