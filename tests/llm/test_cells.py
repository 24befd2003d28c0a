"""The search for links between rows that share a cell. All rows are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clinicflow.llm.cells import links_in_cells
from test_plans import plan_of


def test_rows_made_by_a_python_step_are_not_broadcast(spark):
    def cells(batches):
        for batch in batches:
            node = np.repeat(batch.column("node").to_numpy(), 50)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(node)) % 50), pa.array(node)], names=["cell", "node"])

    def neighbours():
        def link(starts, batch):
            first = np.setdiff1d(np.arange(batch.num_rows), np.array(starts) - 1)
            first = first[first + 1 < batch.num_rows]
            return first, first + 1

        return link

    rows = spark.range(20).withColumnRenamed("id", "node").mapInArrow(cells, "cell: bigint, node: bigint")
    links = links_in_cells(rows, neighbours)
    assert "Broadcast" not in plan_of(links)
    assert links.count() == 50 * 19
