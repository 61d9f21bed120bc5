"""Required columns of the six raw input tables.

Each raw table is read with the schema stored in its Parquet footers and then
checked against these declarations: a required column that is missing or of
another type stops the load. Extra columns are allowed and ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SALES_COLUMNS = (
    ("SalesID", LONG),
    ("SalesDate", STRING),
    ("ProductID", LONG),
    ("CustomerID", LONG),
    ("Quantity", LONG),
    ("Discount", DOUBLE),
)

SALES_HISTORY = _schema(*SALES_COLUMNS)
SALES_LANDED = _schema(*SALES_COLUMNS, ("SourceFile", STRING))
PRODUCTS = _schema(
    ("ProductID", LONG),
    ("ProductName", STRING),
    ("Category", STRING),
    ("BasePrice", DOUBLE),
    ("SupplierID", LONG),
)
INVENTORY = _schema(
    ("InventoryDate", STRING),
    ("ProductID", LONG),
    ("StockLevel", LONG),
    ("ReorderLevel", LONG),
)
CUSTOMERS = _schema(("CustomerID", LONG), ("CustomerName", STRING), ("Segment", STRING))
SUPPLIERS = _schema(("SupplierID", LONG), ("SupplierName", STRING), ("Country", STRING))

STOCK_COUNTS = _schema(
    ("CountDate", STRING),
    ("DepotID", LONG),
    ("ProductID", LONG),
    ("StockLevel", LONG),
    ("UnitsReceived", LONG),
)

# Raw table name -> required columns, in load order.
RAW_TABLES: dict[str, T.StructType] = {
    "sales_history": SALES_HISTORY,
    "sales_landed": SALES_LANDED,
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
}

# Further raw tables that single reports read; no load needs them.
REPORT_TABLES: dict[str, T.StructType] = {"stock_counts": STOCK_COUNTS}

# The columns of one landed sales file as the producer writes it; the file
# name itself is the SourceFile.
LANDED_FILE = SALES_HISTORY
