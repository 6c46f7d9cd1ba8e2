"""Verify that results are unchanged when failed tasks are retried with a different row order."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows
from tickframe.llm.exact_dedup import find_copies
from tickframe.llm.simhash import drop_near_duplicates
from tickframe.llm.substring_dedup import remove_repeated_passages


@pytest.mark.parametrize(
    "operator", [find_copies, drop_near_duplicates, remove_repeated_passages]
)
def test_results_are_unchanged_after_task_retries(spark, operator):
    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise RuntimeError("executor lost")
        for batch in batches:
            yield batch.take(pa.array(range(len(batch))[::-1]))

    docs = documents(spark, make_edge_case_rows()).select("doc_id", "text")
    flaky_docs = docs.mapInArrow(fail_once, docs.schema)
    assert to_multiset(operator(flaky_docs).drop("spans")) == to_multiset(
        operator(docs).drop("spans")
    )
