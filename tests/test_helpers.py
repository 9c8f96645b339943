"""Small source and operator helpers."""

import json

from pyspark.sql import functions as F

from tickflow.operators import intraday, layers
from tickflow.sources.lake import layer_row_counts, sql_over_layer
from tickflow.sources.tables import landed_file_inventory, read_landed_json


def test_landing_scan_and_inventory(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up landed rows; the second file has a line that cannot be read.
    rows = [{"topic": "quotes", "partition": 0, "offset": 1, "pos": 0, "id": "a", "current_price": 1.5}]
    (folder / "part-1.json").write_text("\n".join(json.dumps(r) for r in rows) + "\n")
    (folder / "part-2.json").write_text('{"topic": "quotes", "id": "b"}\n{not json\n')
    raw = read_landed_json(spark, str(folder), glob="*.json")
    assert raw.count() == 3
    assert raw.filter(F.col("topic").isNull()).count() == 1
    inventory = {r.file.rsplit("/", 1)[-1]: r.rows for r in landed_file_inventory(spark, str(folder), "*.json").collect()}
    assert inventory == {"part-1.json": 1, "part-2.json": 2}


def test_sql_over_layer_and_counts(spark, tmp_path):
    path = str(tmp_path / "layer")
    spark.range(7).write.parquet(path)
    df = spark.read.parquet(path)
    assert sql_over_layer(df, "v_layer", "SELECT max(id) AS m FROM v_layer").first().m == 6
    counts = {r.layer: r.rows for r in layer_row_counts(spark, {"x": path}).collect()}
    assert counts == {"x": 7}


def test_select_preview_and_append(spark):
    df = spark.createDataFrame([("a", 1), ("A", 2), ("a ", 3), ("b", 4)], "id string, n int")
    assert [r.n for r in layers.select_assets(df, ["a"]).collect()] == [1]
    assert [r.n for r in layers.preview(df, 2, [F.col("n").desc()]).collect()] == [4, 3]
    other = spark.createDataFrame([(5, "x")], "n int, extra string")
    merged = intraday.append_history(df, other)
    assert merged.columns == ["id", "n", "extra"] and merged.count() == 5
