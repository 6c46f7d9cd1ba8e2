from types import SimpleNamespace

import pytest

from tests.support import as_deliveries, make_bar_rows, column, create_df
from tickframe import workspace
from tickframe.schema import DELIVERY_SCHEMA, LONG, build_struct
from tickframe.session import run_concurrently
from tickframe.sources.history import (
    get_bar_history_table,
    get_changes_since,
    upsert_bars,
)

KEY_VALUE_SCHEMA = build_struct(key=LONG, value=LONG)


def test_upsert_keeps_highest_bar_id_and_is_idempotent(spark, tmp_path):
    existing = as_deliveries(make_bar_rows("A", [1.0, 1.0, 1.0])[:2], first_id=10)
    older, newer, added = as_deliveries(
        make_bar_rows("A", [2.0, None, 2.0]), first_id=20
    )
    batch = create_df(spark, [older | {"bar_id": 0}, newer, added], DELIVERY_SCHEMA)
    history = get_bar_history_table(spark, str(tmp_path))
    upsert_bars(history, create_df(spark, existing, DELIVERY_SCHEMA))
    for expected_actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        version = history.version
        upsert_bars(history, batch)
        assert column(get_changes_since(history, version), "action") == expected_actions
        assert column(history.read(), "close") == [1.0, None, 2.0]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file_path,) = workspace.materialize(
        spark.range(1, numPartitions=1), "one"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_scope_cleans_up_dirs_from_concurrent_actions(spark):
    with workspace.scratch_scope():
        scratch_dirs = run_concurrently(
            spark, [lambda: workspace.create_scratch_dir(spark, "side")] * 2
        )
    assert [workspace.path_exists(spark, path) for path in scratch_dirs] == [
        False,
        False,
    ]


@pytest.mark.parametrize("master", ["yarn", "spark://master.invalid:7077"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
