"""Tables that arrive as text: insert records of a database script, CSV and JSON files.

Whatever the form, a record is either read whole, under the declared types, or set aside
with its text in ``broken_record`` and nothing else, so one bad record never stops a load or
leaves a half-filled row.

An insert record names its table, the columns that it fills and their values:

    insert into purchases (ORDER_ID,ORDER_DATETIME) values (1,to_timestamp('04-FEB-2018 13.20.22.245676000','DD-MON-YYYY HH24.MI.SS.FF'));

Columns that it leaves out or fills with ``null`` are null.  It is broken if it doesn't have this
form, if columns and values differ in number, if the table lacks a column or if a value is not of its
column's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import script_timestamp
from ledgerloom.sources.schemas import OPERATIONAL_TABLES, SCHEMAS

BROKEN = "broken_record"
RECORD = r"(?is)^\s*insert\s+into\s+(\w+)\s*\(([^()]*)\)\s*values\s*\((.*)\)\s*;?\s*$"
# Possessive repeats keep long texts from exhausting the matcher's stack.
QUOTED = r"'[^']*+(?:''[^']*+)*+'"
VALUE = rf"(?i)to_(?:timestamp|date)\(\s*{QUOTED}\s*,\s*{QUOTED}\s*\)|empty_[bc]lob\(\)|{QUOTED}|[^\s,'()]++"


def read_script(spark: SparkSession, path: str) -> DataFrame:
    """The statements of database scripts as rows ``record``; each ends with a semicolon at the end of a line."""
    return spark.read.option("lineSep", ";\n").text(path).select(F.col("value").alias("record"))


def _plain(value: Column) -> Column:
    """A value of an insert record without its notation, beside the kind that it is written as."""
    quoted, time = F.startswith(value, F.lit("'")), F.lower(value.substr(1, 3)) == "to_"
    text = F.replace(value.substr(F.lit(2), F.length(value) - 2), F.lit("''"), F.lit("'"))
    return F.when(F.lower(value) != "null", F.struct(
        F.when(quoted, "text").when(time, "time").otherwise("number").alias("kind"),
        F.when(quoted, text).when(time, script_timestamp(value).cast("string")).otherwise(value).alias("text")))


def _kind(column: T.DataType) -> str:
    return "text" if isinstance(column, T.StringType) else "time" if isinstance(column, (T.TimestampNTZType, T.DateType)) else "number"


def parse_inserts(records: DataFrame, tables: tuple[str, ...] = OPERATIONAL_TABLES, text_col: str = "record") -> DataFrame:
    """``table_name``, every column of the tables (binary ones aside) and ``broken_record``, one row for each record."""
    kinds = {f.name: f.dataType for name in tables for f in SCHEMAS[name] if not isinstance(f.dataType, T.BinaryType)}
    known = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x))
                           for name in tables for x in (name, SCHEMAS[name].names)])
    text = F.col("record")
    parts = records.select(F.coalesce(F.col(text_col), F.lit("")).alias("record")).select(
        "record", F.lower(F.regexp_extract(text, RECORD, 1)).alias("table_name"),
        F.split(F.lower(F.regexp_replace(F.regexp_extract(text, RECORD, 2), r"\s", "")), ",").alias("names"),
        F.regexp_extract(text, RECORD, 3).alias("list"))
    split = parts.select("record", "table_name", "names", F.regexp_extract_all("list", F.lit(VALUE), F.lit(0)).alias("values"),
                         F.regexp_replace(F.regexp_replace("list", VALUE, ""), r"\s", "").alias("between"))
    formed = (F.coalesce(F.size(F.array_except("names", F.try_element_at(known, F.col("table_name")))) == 0, F.lit(False))
              & (F.size("names") == F.size("values")) & (F.size(F.array_distinct("names")) == F.size("names"))
              & (F.col("between") == F.repeat(F.lit(","), F.size("names") - 1)))
    # Only the columns of a record's own table are looked for among its names, in their order.
    own = {name: [f.name for f in SCHEMAS[name] if not isinstance(f.dataType, T.BinaryType)] for name in tables}
    columns = F.create_map(*[x for name in tables for x in (F.lit(name), F.array(*map(F.lit, own[name])))])
    # Spark compiles this array, but would interpret a function that is applied to each of its elements.
    given = F.array(*[F.get("plain", (F.array_position("names", F.get("columns", F.lit(k))) - 1).cast("int"))
                      for k in range(max(map(len, own.values())))])
    table = (F.array_position(F.array(*map(F.lit, tables)), F.col("table_name")) - 1).cast("int")

    def value(name: str) -> Column:
        places = F.array(*[F.lit(own[t].index(name) if name in own[t] else None).cast("int") for t in tables])
        return F.get("given", F.get(places, F.col("table")))

    placed = (split.select("record", "table_name", "names", formed.alias("formed"), F.transform("values", _plain).alias("plain"),
                            F.try_element_at(columns, F.col("table_name")).alias("columns"))
              # Without this explode of one element Spark would compute the array again for each column.
              .select("record", "table_name", table.alias("table"), "formed", F.explode(F.array(given)).alias("given")))
    typed = placed.select("record", "table_name", "formed", F.size(F.filter("given", lambda v: v.isNotNull())).alias("number"), *[
        F.when(value(name)["kind"] == _kind(kind), value(name)["text"]).try_cast(kind).alias(name)
        for name, kind in kinds.items()])
    whole = F.col("formed") & (F.col("number") == sum(F.col(name).isNotNull().cast("int") for name in kinds))
    checked = typed.withColumn("whole", whole)
    return checked.select(F.nullif("table_name", F.lit("")).alias("table_name"),
                          *[F.when(F.col("whole"), F.col(name)).alias(name) for name in kinds],
                          F.when(~F.col("whole"), F.col("record")).alias(BROKEN))


def read_text_table(spark: SparkSession, path: str, name: str, file_format: str, **options: str) -> DataFrame:
    """One table from ``csv`` or ``json`` files, with the text of broken records in ``broken_record``.

    CSV files start with the names of the table's columns, which lack the binary ones; a quote
    within a text is doubled.  ``options`` go to Spark's reader.
    """
    held = [f for f in SCHEMAS[name] if file_format != "csv" or not isinstance(f.dataType, T.BinaryType)]
    settings = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    if file_format == "csv":
        settings |= {"header": "true", "multiLine": "true", "escape": '"', "enforceSchema": "false"}
    columns = T.StructType([*held, T.StructField(BROKEN, T.StringType())])
    rows = spark.read.schema(columns).options(**settings | options).format(file_format).load(path)
    # Spark keeps the fields that it could read of a broken record; the whole record is set aside instead.
    return rows.select(*[F.when(F.col(BROKEN).isNull(), F.col(f.name) if f in held else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[name]], BROKEN)
