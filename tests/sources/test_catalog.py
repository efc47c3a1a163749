"""Tests that querying a published table through the catalog matches reading it directly."""

import uuid

import pytest
from pyspark.sql.functions import input_file_name, lit

from ledgerfold.sources.catalog import Namespace
from ledgerfold.sources.keyed import KeyedTable
from ledgerfold.sources.tables import AppendTable, SnapshotTable
from tests.support import to_multiset, to_dicts, make_df


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(
        spark, f"spark_catalog.test_{uuid.uuid4().hex}", str(tmp_path / "namespace")
    )


def published(namespace, table):
    namespace.publish(table)
    catalog_df = namespace.spark.table(namespace.qualified(table.name))
    assert catalog_df.columns == table.read().columns
    return to_multiset(catalog_df)


@pytest.mark.parametrize("partition_by", [[], ["part"]], ids=["plain", "partitioned"])
@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable])
def test_publish_reflects_writes_schema_evolution_and_resets(
    spark, tmp_path, namespace, kind, partition_by
):
    table = kind(spark, str(tmp_path / "entries"), partition_by=partition_by)
    df = make_df(spark, [(1, 1), (2, None)], "id int, part int")

    def write(batch_df, label):
        return (
            table.append(batch_df, label)
            if kind is AppendTable
            else table.replace(batch_df)
        )

    table.declare(df.schema)
    assert not published(namespace, table)
    write(df, "first")
    assert published(namespace, table) == to_multiset(df)
    write(df.withColumns({"part": lit(3), "note": lit("new")}), "second")
    assert published(namespace, table) == to_multiset(table.read())
    table.reset()
    write(df.filter("id = 1"), "first")
    assert published(namespace, table) == to_multiset([(1, 1)])


def test_publish_uses_compacted_files_and_drops_stale_entries(
    spark, tmp_path, namespace
):
    table = AppendTable(spark, str(tmp_path / "entries"), partition_by=["part"])
    rows = [("a/b=%c", 1), (None, 2)]
    for label in ("first", "second"):
        table.append(make_df(spark, rows, "part string, id int"), label)
        namespace.publish(table)

    table.compact(rows_per_file=10)

    assert published(namespace, table) == to_multiset(rows * 2)
    assert (
        spark.table(namespace.qualified("entries"))
        .select(input_file_name())
        .distinct()
        .count()
        == 2
    )
    assert (
        sum(
            not entry.isTemporary
            for entry in spark.catalog.listTables(f"{namespace.name[:-1]}_files`")
        )
        == 1
    )


def test_publish_updates_table_location(spark, tmp_path, namespace):
    for key, folder in enumerate(["old", "new"]):
        table = AppendTable(
            spark, str(tmp_path / folder / "entries"), partition_by=["part"]
        )
        table.append(make_df(spark, [(key, 1)], "id int, part int"), "only")

        assert published(namespace, table) == to_multiset([(key, 1)])


def test_published_keyed_table_applies_patch_and_excludes_deletes(
    spark, tmp_path, namespace
):
    table = KeyedTable(spark, str(tmp_path / "state"), ["id"])
    schema = "id int, value string, is_delete boolean"

    table.declare(make_df(spark, [], schema).schema)
    assert not published(namespace, table)
    table.upsert(
        make_df(spark, [(1, "a", False), (2, "b", False), (3, "c", True)], schema),
        "base",
    )
    assert published(namespace, table) == to_multiset([(1, "a"), (2, "b")])
    table.upsert(make_df(spark, [(1, "a", True), (3, "d", False)], schema), "patch")
    assert published(namespace, table) == to_multiset([(2, "b"), (3, "d")])
    table.upsert(make_df(spark, [(4, "e", False, 7)], f"{schema}, added int"), "wider")
    assert published(namespace, table) == to_multiset(
        [(2, "b", None), (3, "d", None), (4, "e", 7)]
    )


def test_inventory_reflects_catalog_metadata(spark, tmp_path, namespace):
    for comment in ("An early description", "The bank's \\ entries"):
        table = SnapshotTable(
            spark,
            str(tmp_path / "entries"),
            comment=comment,
            properties={"quality": "gold"},
        )
        table.replace(spark.range(3))
        namespace.publish(table)

    (entry,) = to_dicts(namespace.inventory())

    assert (entry["dataset"], entry["table_comment"], entry["row_count"]) == (
        "entries",
        comment,
        3,
    )
    assert dict(entry["properties"])["quality"] == "gold"


@pytest.mark.parametrize(
    "statement",
    ["CREATE TABLE {} USING parquet AS SELECT 7", "CREATE VIEW {} AS SELECT 7 AS n"],
)
def test_publish_does_not_replace_externally_created_table_or_view(
    spark, tmp_path, namespace, statement
):
    name = namespace.qualified("taken")
    spark.sql(statement.format(name))

    for table in (
        SnapshotTable(spark, f"{tmp_path}/a/taken"),
        KeyedTable(spark, f"{tmp_path}/b/taken", ["id"]),
    ):
        table.declare(spark.range(0).schema)
        with pytest.raises(ValueError, match="not published by this library"):
            namespace.publish(table)
    assert to_multiset(spark.table(name)) == to_multiset([(7,)])
