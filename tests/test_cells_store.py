"""The versioned cell store: newest reads, history, drops and re-adds."""

import uuid

from pyspark.sql import functions as F

from epiframe.cells import ops
from epiframe.cells.store import CellStore
from epiframe.session import new_work_folder

CELLS = "row_key string, family string, qualifier string, value string"


def test_newest_wins_and_missing_cell_is_null(spark):
    df = spark.createDataFrame(
        [("Masks", "result", "supplier", "Beta", 1), ("Masks", "result", "supplier", "Alfa", 2),
         ("Masks", "result", "quantity", "250", 2), ("Masks", "notes", "source", "manual", 1),
         ("Masks", "result", "quantity", None, 2), ("Masks", "result", "tie", "a", 3),
         ("Masks", "result", "tie", "b", 3)],
        "row_key string, family string, qualifier string, value string, version bigint")
    scan = [tuple(r) for r in ops.scan_latest_cells(df, "result").collect()]
    assert scan == [("Masks", "result", "quantity", "250", 2), ("Masks", "result", "supplier", "Alfa", 2),
                    ("Masks", "result", "tie", "b", 3)]
    assert [tuple(r) for r in ops.get_cell(df, "Masks", "result", "absent").collect()] == [(None, None)]
    only_qualifier = ops.scan_latest_cells(df, None, "supplier").count()
    assert only_qualifier == 4


def test_put_drop_and_readd_family(spark):
    store = CellStore(spark, new_work_folder(spark, f"test-store-{uuid.uuid4().hex[:6]}")).create()
    v1 = store.put(spark.createDataFrame([("a", "notes", "q", "1"), ("a", "result", "q", "x")], CELLS))
    v2 = store.put(spark.createDataFrame([("a", "result", "q", "y")], CELLS))
    assert v2 > v1
    assert ops.get_cell(store.cells(), "a", "result", "q").first()["value"] == "y"
    assert store.cells().where(F.col("family") == "result").count() == 2  # history kept
    store.drop_family("notes")
    assert store.cells().where(F.col("family") == "notes").count() == 0
    store.put(spark.createDataFrame([("b", "notes", "q", "2")], CELLS))
    notes = [tuple(r) for r in store.cells().where(F.col("family") == "notes").select("row_key", "value").collect()]
    assert notes == [("b", "2")]


def test_put_cells_report_writes_newest(spark, data_root):
    from epiframe.reports.cells import put_cells
    written = put_cells(spark, f"{data_root}/sf0.01")
    rows = written.collect()
    base = spark.read.parquet(f"{data_root}/sf0.01/result_cells.parquet").agg(F.max("version")).first()[0]
    assert rows and all(r.version > base for r in rows)
    assert len({r.row_key for r in rows}) == len(rows)


def test_retrieve_result_pivots_fixed_qualifiers(spark):
    df = spark.createDataFrame(
        [("Masks", "result", "supplier", "Alfa", 2), ("Masks", "result", "quantity", "250", 2),
         ("Masks", "result", "supplier", "Beta", 1), ("Gloves", "result", "supplier", "Gamma", 1)],
        "row_key string, family string, qualifier string, value string, version bigint")
    wide = {r.row_key: (r.supplier, r.quantity) for r in ops.retrieve_result(df, None, ["supplier", "quantity"]).collect()}
    assert wide == {"Masks": ("Alfa", "250"), "Gloves": ("Gamma", None)}
    assert ops.retrieve_result(df, "Gloves").count() == 1
