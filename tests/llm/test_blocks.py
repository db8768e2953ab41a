"""Tests for count aggregation over text blocks."""

import numpy as np
import pyarrow.compute as pc

from ledgerscope.llm.blocks import count_blocks
from tests.builders import create_df, settings


def test_sums_counts_per_group_across_batches_and_tasks():
    def update_counts(counts, texts, kinds) -> None:
        np.add.at(counts, (kinds.to_numpy(), pc.utf8_length(texts).to_numpy()), 1)

    rows = [("x" * (n % 5) or None, n % 2, (0, 1, 3)[n % 3]) for n in range(200)]
    expected = np.zeros((8, 5), int)
    for text, kind, group in rows:
        expected[2 * group + kind, len(text or "")] += 1
    texts_df = create_df("text string, kind int, part int", rows)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        counts = count_blocks(
            update_counts, (2, 5), texts_df, "text", "kind", by="part"
        )
    assert [counts[index].tolist() for index in range(8)] == expected.tolist()
