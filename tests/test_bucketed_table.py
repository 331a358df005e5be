"""Updates of a bucketed table touch only the buckets of changed keys."""

from tierline.sources.tables import BucketedTable


def test_one_changed_key_rewrites_one_bucket(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), ["id"], "id bigint, name string", buckets=8)
    keys = spark.range(100)
    first = table.update(keys, keys.selectExpr("id", "concat('n', id) AS name"))
    assert set(first["places"].values()) == {1} and len(first["places"]) == 8
    second = table.update(keys.where("id = 7"), spark.sql("SELECT 7L AS id, 'seven' AS name"))
    assert list(second["places"].values()).count(2) == 1
    assert {r.id: r.name for r in table.read().collect()} == {i: f"n{i}" for i in range(100)} | {7: "seven"}
    third = table.update(keys, keys.selectExpr("id", "'gone' AS name").where("id = 1"))  # the others leave
    assert third["places"].keys() == {b for b, run in third["places"].items() if run == 3} and table.read().collect() == [(1, "gone")]
    assert table.update(keys.limit(0), table.read().limit(0))["places"] == third["places"]
