"""Declared schemas and column rules of the operational tables.

Each table is read under the schema declared here rather than the one a file
happens to carry.  ``COLUMN_RULES`` lists, per table, which columns the
source declares NOT NULL and the maximum text length (in characters) of the
text columns; the quality checks and the typed ingest both use it.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_B = T.BinaryType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(10, 7)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_COLUMNS = (
    ("store_id", _L), ("store_name", _S), ("web_address", _S),
    ("physical_address", _S), ("latitude", COORD), ("longitude", COORD),
)
SHOP_LOGO = (("logo_mime_type", _S), ("logo_filename", _S), ("logo_charset", _S))
GOODS_COLUMNS = (
    ("product_id", _L), ("product_name", _S), ("unit_price", MONEY),
    ("product_details", _S),
)
GOODS_IMAGE = (("image_mime_type", _S), ("image_filename", _S), ("image_charset", _S))
SHOPPER_COLUMNS = (("customer_id", _L), ("email_address", _S), ("full_name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "shops": _struct(*SHOP_COLUMNS, ("logo", _B), *SHOP_LOGO, ("logo_last_updated", _D)),
    "shop_snapshots": _struct(*SHOP_COLUMNS, *SHOP_LOGO, ("snapshot_date", _D)),
    "goods": _struct(*GOODS_COLUMNS, ("product_image", _B), *GOODS_IMAGE,
                     ("image_last_updated", _D)),
    "goods_snapshots": _struct(*GOODS_COLUMNS, *GOODS_IMAGE, ("snapshot_date", _D)),
    "shoppers": _struct(*SHOPPER_COLUMNS),
    "shopper_snapshots": _struct(*SHOPPER_COLUMNS, ("snapshot_date", _D)),
    "purchases": _struct(("order_id", _L), ("order_datetime", _TS), ("customer_id", _L),
                         ("order_status", _S), ("store_id", _L)),
    "order_lines": _struct(("order_id", _L), ("line_item_id", _I), ("product_id", _L),
                           ("unit_price", MONEY), ("quantity", _I), ("shipment_id", _L)),
    "deliveries": _struct(("shipment_id", _L), ("store_id", _L), ("customer_id", _L),
                          ("delivery_address", _S), ("shipment_status", _S)),
    "stock_levels": _struct(("inventory_id", _L), ("store_id", _L), ("product_id", _L),
                            ("product_inventory", _I)),
}

# The seven operational tables, in load order (parents before children).
OPERATIONAL_TABLES = ("shops", "goods", "shoppers", "purchases", "order_lines",
                      "deliveries", "stock_levels")
# The dated full extracts of the three master-data tables.
SNAPSHOT_TABLES = ("shop_snapshots", "goods_snapshots", "shopper_snapshots")
# Every input table, in the order reports list them.
ALL_TABLES = ("shops", "shop_snapshots", "goods", "goods_snapshots", "shoppers",
              "shopper_snapshots", "purchases", "order_lines", "deliveries",
              "stock_levels")

# Columns the source allows to be NULL; every other column is NOT NULL.
NULLABLE: dict[str, frozenset[str]] = {
    "shops": frozenset({"web_address", "physical_address", "latitude", "longitude", "logo",
                        "logo_mime_type", "logo_filename", "logo_charset",
                        "logo_last_updated"}),
    "goods": frozenset({"unit_price", "product_details", "product_image", "image_mime_type",
                        "image_filename", "image_charset", "image_last_updated"}),
    "shoppers": frozenset(),
    "purchases": frozenset(),
    "order_lines": frozenset({"shipment_id"}),
    "deliveries": frozenset(),
    "stock_levels": frozenset({"inventory_id"}),
}

# Declared maximum text lengths, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "shops": {"store_name": 255, "web_address": 100, "physical_address": 512,
              "logo_mime_type": 512, "logo_filename": 512, "logo_charset": 512},
    "goods": {"product_name": 255, "image_mime_type": 512, "image_filename": 512,
              "image_charset": 512},
    "shoppers": {"email_address": 255, "full_name": 255},
    "purchases": {"order_status": 10},
    "order_lines": {},
    "deliveries": {"delivery_address": 512, "shipment_status": 100},
    "stock_levels": {},
}


def column_rules(table: str) -> list[tuple[str, str, int | None]]:
    """``(column, rule, limit)`` for every declared rule of a table, in column order."""
    rules: list[tuple[str, str, int | None]] = []
    lengths = MAX_LENGTH[table]
    for field in SCHEMAS[table].fields:
        if field.name not in NULLABLE[table]:
            rules.append((field.name, "not_null", None))
        if field.name in lengths:
            rules.append((field.name, "max_length", lengths[field.name]))
    return rules


# Allowed values of the two status columns.
ORDER_STATUSES = ("CANCELLED", "COMPLETE", "OPEN", "PAID", "REFUNDED", "SHIPPED")
SHIPMENT_STATUSES = ("CREATED", "SHIPPED", "IN-TRANSIT", "DELIVERED")

# Tracked (descriptive) columns of the three master-data dimensions.
STORE_ATTRIBUTES = ("store_name", "web_address", "physical_address", "latitude", "longitude",
                    "logo_mime_type", "logo_filename", "logo_charset")
PRODUCT_ATTRIBUTES = ("product_name", "unit_price", "product_details", "image_mime_type",
                      "image_filename", "image_charset")
CUSTOMER_ATTRIBUTES = ("email_address", "full_name")
