import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from fareledger.incremental.tables import AppendOnlyTable, MergeOnReadTable, KeyedTable
from fareledger.scratch import materialize, materialized, get_checkpoint_folder
from fareledger.sources.store import TableStore
from tests.datasets import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_writes_become_visible_atomically_on_commit(spark, store):
    store.replace(spark.range(1), "a")
    revision = store.begin()
    revision.replace(spark.range(2), "a")
    revision.append(spark.range(3), "b")
    assert (store.read("a").count(), store.has("b")) == (1, False)
    revision.commit()
    assert (store.read("a").count(), store.read("b").count()) == (2, 3)


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace(spark.range(2), "a")
    with pytest.raises(Exception, match="broken"):
        store.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "broken").isNull()), "a"
        )
    assert collect_sorted_values(store.read("a"), "id") == [0, 1]


def test_replace_does_not_delete_existing_files(spark, store):
    unrelated_file = Path(store.root, "a", "notes.txt")
    previous_df = store.replace(spark.range(2), "a")
    unrelated_file.write_text("kept")
    store.replace(spark.range(0), "a")
    assert (
        previous_df.count(),
        store.read("a").count(),
        unrelated_file.read_text(),
    ) == (2, 0, "kept")


def test_superseded_folders_exclude_current_data_and_in_progress_writes(spark, store):
    abandoned_revision = store.begin()
    abandoned_revision.replace(spark.range(1), "never_published")
    store.replace(spark.range(1), "a")
    replaced_folders = store.begin().folders("a")
    store.replace(spark.range(2), "a")
    store.begin().replace(spark.range(3), "a")
    assert store.superseded_folders() == replaced_folders + abandoned_revision.folders(
        "never_published"
    )


def test_second_concurrent_commit_fails(spark, store):
    first_revision = store.begin()
    second_revision = store.begin()
    first_revision.replace(spark.range(1), "a")
    first_revision.commit()
    with pytest.raises(RuntimeError, match="Another job"):
        second_revision.commit()
    assert store.has("a")


def test_keyed_table_applies_inserts_updates_and_deletes_across_compactions(
    spark, store
):
    table, expected = KeyedTable("t", ["key"], compact_at=3), {}
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "b": 1},
        {"b": None},
        {None: None, "c": 1},
        {"b": 1, "a": 2},
        {"c": 3},
    ]
    for batch_id, batch in enumerate(batches):
        changes_df = spark.createDataFrame(list(batch.items()), "key string, value int")
        revision = store.begin()
        table.refresh(
            revision,
            changes_df.select("key"),
            changes_df.dropna(subset="value"),
            since=lit(batch_id),
        )
        revision.commit()
        expected |= {
            key: (value, batch_id)
            for key, value in batch.items()
            if expected.get(key, [None])[0] != value
        }
        assert set(collect_sorted_rows(table.read(revision))) == {
            (key, *row) for key, row in expected.items() if row[0]
        }
        assert len(revision.folders("t_versions")) <= 3


def test_merge_on_read_table_preserves_totals_across_compactions(spark, store):
    table = MergeOnReadTable("t", ["key"], {"id": F.sum}, compact_at=2)
    for _ in range(4):
        revision = store.begin()
        table.add(revision, spark.range(4).withColumn("key", col("id") % 2))
        revision.commit()
    assert collect_sorted_rows(table.fold(store.read("t"))) == [(0, 8), (1, 16)]


def test_compaction_bounds_commit_record_size_without_rewriting_large_folder(
    spark, store
):
    table = AppendOnlyTable("t")
    commit_record_sizes = []
    store.replace(spark.range(-500_000, 0), "t")
    base_folders = store.begin().folders("t")
    for i in range(100):
        revision = store.begin()
        table.add(revision, spark.range(i, i + 1, numPartitions=1))
        revision.commit()
        commit_record_sizes.append(len(json.dumps(store.journal.last())))
    assert (
        max(commit_record_sizes) <= max(commit_record_sizes[:20]) + 1
        and store.begin().folders("t")[:1] == base_folders
    )
    assert collect_sorted_values(store.read("t").filter("id >= 0"), "id") == list(
        range(100)
    )


@pytest.mark.parametrize("touched_keys", [1, 900])
def test_stored_state_is_never_shuffled(spark, store, configured, touched_keys):
    def flatten_plan(plan):
        return [
            plan,
            *[
                node
                for n in range(plan.children().size())
                for node in flatten_plan(plan.children().apply(n))
            ],
        ]

    table = MergeOnReadTable("t", ["key"], {"id": F.sum})
    for num_keys in (5000, 5000, touched_keys):
        revision = store.begin()
        changes = table.add(
            revision, spark.range(num_keys).withColumn("key", col("id").cast("string"))
        )
        revision.commit()
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    (join,) = [
        node
        for node in flatten_plan(changes.after._jdf.queryExecution().executedPlan())
        if "Join" in node.nodeName()
    ]
    state_plan = join.left().toString()
    assert "Bucketed: true" in state_plan and "Exchange" not in state_plan
    assert touched_keys > 1 or "SelectedBucketsCount: 1 out of" in state_plan
    assert collect_sorted_values(changes.after, "id") == [
        3 * key for key in range(touched_keys)
    ]
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_compaction_keeps_tombstones_for_rows_in_older_folders(spark, store):
    table = KeyedTable("t", ["id"], compact_at=3)
    revision = store.begin()
    table.upsert(revision, spark.range(100_000).withColumn("value", lit(1)))
    for key in range(4):
        revision.commit()
        revision = store.begin()
        table.refresh(
            revision,
            spark.range(key, key + 1),
            spark.range(0).withColumn("value", lit(1)),
        )
    assert "revision-000001" in revision.folders("t_versions")[0]
    assert collect_sorted_values(table.read(revision).filter("id < 6"), "id") == [4, 5]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialized_context_cleans_up_only_its_own_scratch_files(spark):
    retained_df = materialize(spark.range(3), "test")
    with materialized(spark.range(3), "test") as temp_df:
        files = [Path(file.removeprefix("file:")) for file in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and retained_df.count() == 3


def test_missing_checkpoint_dir_raises_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
