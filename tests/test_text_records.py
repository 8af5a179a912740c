"""Tables read from insert records, CSV and JSON, with broken records set aside."""

import datetime as dt
import decimal
import os

import pytest

from ledgerloom.operators.sinks import read_latest
from ledgerloom.plans.quality import ingest_text_files, load_insert_records, loaded_table
from ledgerloom.sources.schemas import OPERATIONAL_TABLES, SCHEMAS
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.text_records import parse_inserts, read_script

# Made-up records in the form of a database script.
WHOLE = [
    "  Insert into PURCHASES (ORDER_ID,ORDER_DATETIME,CUSTOMER_ID,STORE_ID,ORDER_STATUS) values "
    "(1,to_timestamp('04-FEB-2018 13.20.22.245676861','DD-MON-YYYY HH24.MI.SS.FF'),3,1,'OPEN');",
    "insert into shops (STORE_ID,STORE_NAME,WEB_ADDRESS,PHYSICAL_ADDRESS,LATITUDE,LOGO) values "
    "(2,'Tom''s; (new)',null,'1 High Street\nTown, AB',-12.5, EMPTY_BLOB());",
    "insert into goods (PRODUCT_ID,PRODUCT_NAME,PRODUCT_DETAILS) values (3,'','{" + "\"a\": ''x'', " * 20000 + "}');",
]
BROKEN = [
    "insert into purchases (ORDER_ID,ORDER_STATUS) values (1,);",
    "insert into purchases (ORDER_ID,ORDER_STATUS) values (1);",
    "insert into purchases (ORDER_ID,ORDER_DATETIME) values (1,to_timestamp('30-FEB-2018 13.20.22.1','DD-MON-YYYY HH24.MI.SS.FF'));",
    "insert into purchases (ORDER_ID,COLOUR) values (1,'red');",
    "insert into purchases (ORDER_ID,ORDER_ID) values (1,2);",
    "insert into purchases (ORDER_ID) values ('one');",
    "insert into nothing (ORDER_ID) values (1);",
    "insert into shops (STORE_ID,STORE_NAME) values (1,'open text);",
    "begin", "",
]


def test_insert_records(spark, tmp_path):
    with open(f"{tmp_path}/data.sql", "w", encoding="utf-8") as file:
        file.write("\n".join(WHOLE + BROKEN))
    records = read_script(spark, f"{tmp_path}/data.sql")
    load_insert_records(records, f"{tmp_path}/tables")
    order = loaded_table(spark, f"{tmp_path}/tables", "purchases").collect()
    assert [tuple(r) for r in order] == [(1, dt.datetime(2018, 2, 4, 13, 20, 22, 245676), 3, "OPEN", 1)]
    shop = loaded_table(spark, f"{tmp_path}/tables", "shops").first()
    assert (shop.store_name, shop.web_address, shop.physical_address, shop.latitude) == (
        "Tom's; (new)", None, "1 High Street\nTown, AB", decimal.Decimal("-12.5"))
    product = loaded_table(spark, f"{tmp_path}/tables", "goods").first()
    assert product.product_name == "" and len(product.product_details) == 2 + len("\"a\": 'x', ") * 20000
    assert loaded_table(spark, f"{tmp_path}/tables", "goods").schema == SCHEMAS["goods"]


def test_broken_records_keep_nothing_but_their_text(spark):
    rows = parse_inserts(spark.createDataFrame([(r,) for r in BROKEN], "record string")).collect()
    assert sorted(r["broken_record"] for r in rows) == sorted(BROKEN)
    assert all(value is None for r in rows for name, value in r.asDict().items() if name not in ("table_name", "broken_record"))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_files_give_the_typed_tables(spark, sf_tiny, tmp_path, file_format):
    source = Tables(spark, sf_tiny)
    for name in OPERATIONAL_TABLES:
        plain = source.table(name).drop("logo", "product_image")
        options = {"header": "true", "escape": '"'} if file_format == "csv" else {}
        plain.write.format(file_format).options(timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", **options).save(f"{tmp_path}/{name}.{file_format}")
    bad = {"csv": "x,2018-02-30T00:00:00,1,OPEN,1\n", "json": '{"order_id": 7, "order_status": \n'}[file_format]
    header = "order_id,order_datetime,customer_id,order_status,store_id\n" if file_format == "csv" else ""
    with open(os.path.join(f"{tmp_path}/purchases.{file_format}", f"part-x.{file_format}"), "w", encoding="utf-8") as file:
        file.write(header + bad)
    report = {r["table_name"]: r for r in ingest_text_files(spark, str(tmp_path), file_format, f"{tmp_path}/out").collect()}
    assert report["purchases"]["rows_read"] == source.purchases.count() + 1
    rows = read_latest(spark, f"{tmp_path}/out/purchases")
    assert [r[0].strip() for r in rows.filter("broken_record is not null").select("broken_record").collect()] == [bad.strip()]
    loaded = rows.filter("broken_record is null").select(*source.purchases.columns)
    assert loaded.schema == SCHEMAS["purchases"]
    assert loaded.exceptAll(source.purchases).count() == 0 == source.purchases.exceptAll(loaded).count()
