"""Declared schemas of the raw input tables and their loader.

Jobs read their inputs with a declared schema rather than trusting whatever a
file happens to carry: a drifted column type fails loudly at the scan instead
of silently changing results downstream.  Only the columns a job selects are
read (Parquet column pruning), and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import prepare

_S, _L, _I, _D, _F, _B = (T.StringType(), T.LongType(), T.IntegerType(),
                          T.DoubleType(), T.FloatType(), T.BooleanType())
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "retail_lines": _schema(
        ("InvoiceNo", _S), ("StockCode", _S), ("Description", _S), ("Quantity", _I),
        ("InvoiceDate", _S), ("UnitPrice", _D), ("CustomerID", _L), ("Country", _S)),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("category", _S),
        ("cost_price", T.DecimalType(10, 2)), ("reorder_level", _I), ("is_active", _B)),
    "warehouses": _schema(("warehouse_id", _L), ("warehouse_name", _S), ("region", _S)),
    "stock_levels": _schema(
        ("product_id", _L), ("warehouse_id", _L), ("quantity", _I), ("counted_at", _TS)),
    "stock_counts": _schema(
        ("product_id", _L), ("warehouse_id", _L), ("quantity", _I), ("counted_at", _TS)),
    "shop_customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("registration_date", T.DateType()), ("loyalty_tier", _S),
        ("total_spent", T.DecimalType(12, 2))),
    "shop_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_date", _TS), ("order_status", _S)),
    "order_items": _schema(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("unit_price", T.DecimalType(10, 2)), ("discount", T.DecimalType(4, 2)),
        ("subtotal", T.DecimalType(12, 2))),
    "shipments": _schema(
        ("shipment_id", _L), ("order_id", _L), ("warehouse_id", _L), ("shipped_at", _TS)),
    "flight_states": _schema(
        ("polled_at", _TS), ("icao24", _S), ("callsign", _S), ("origin_country", _S),
        ("time_position", _TS), ("last_contact", _TS), ("longitude", _D), ("latitude", _D),
        ("baro_altitude", _D), ("on_ground", _B), ("velocity", _D), ("true_track", _D),
        ("vertical_rate", _D), ("squawk", _S)),
    "install_requests": _schema(
        ("submission_id", _S), ("submitted_at", _TS), ("email_address", _S),
        ("preferred_install_date", _S), ("form_mode", _S)),
    "credit_accounts": _schema(
        ("account_id", _L), ("limit_bal", _D), ("sex", _I), ("education", _I),
        ("marriage", _I), ("age", _I),
        *[(f"pay_{i}", _I) for i in range(1, 7)],
        *[(f"bill_amt{i}", _D) for i in range(1, 7)],
        *[(f"pay_amt{i}", _D) for i in range(1, 7)],
        ("default_next_month", _I)),
    "vitals": _schema(
        ("stay_id", _L), ("charted_at", _TS), ("hr", _F), ("bp", _F), ("o2", _F),
        ("resp", _F), ("temp", _F)),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(_F)), ("label", _I)),
    "benchmark": _schema(("item_id", _L), ("text", _S)),
    "conversations": _schema(
        ("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D), ("props", _S)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a raw table with its declared schema."""
    prepare(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
