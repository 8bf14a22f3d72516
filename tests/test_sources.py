"""CSV readers and catalogue table writes."""

import pytest

from vecmatch.sources.tables import read_invoice_csv, read_typed_csv, save_table


def test_invoice_csv_all_text(spark, tmp_path):
    # a made-up upload file: leading zeros, empty fields and a decimal comma must stay text
    path = tmp_path / "invoices.csv"
    path.write_text(
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        "536365,85123A,WHITE MUG ,6,12/1/10 8:26,2.55,17850,United Kingdom\n"
        "C536366,00123,,12.0,,\"2,5\",,france \n"
    )
    rows = read_invoice_csv(spark, str(path)).collect()
    assert all(isinstance(v, str) or v is None for r in rows for v in r)
    assert rows[0]["StockCode"] == "85123A" and rows[1]["StockCode"] == "00123"
    assert rows[1]["UnitPrice"] == "2,5" and rows[1]["Quantity"] == "12.0" and rows[1]["Description"] is None


def test_typed_csv_index_column(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text("idx,fare,zip\n0,1.5,10001\n1,2.0,10002\n")
    df = read_typed_csv(spark, str(path), index_name="row_id")
    assert df.columns == ["row_id", "fare", "zip"]
    assert dict(df.dtypes)["fare"] == "double" and dict(df.dtypes)["zip"] == "bigint"
    with pytest.raises(ValueError, match="csv"):
        read_typed_csv(spark, str(path), "parquet")


def test_save_table_overwrite_and_error(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    loc = str(tmp_path / "t")
    t = save_table(df, "testdb", "t", loc, database_location=str(tmp_path / "db"))
    t = save_table(df, "testdb", "t", loc, database_location=str(tmp_path / "db"))
    assert t.count() == 1
    with pytest.raises(Exception):
        save_table(df, "testdb", "t", loc, mode="error")
