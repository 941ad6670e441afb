"""Fixed schemas of the store's source tables and of the shared derived relations."""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("customer_name", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SOURCE_SCHEMAS = {
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "feed_responses": FEED_RESPONSES,
}

# Columns the shop database declares NOT NULL; a row missing one breaks the source schema.
REQUIRED_COLUMNS = {
    "products": ("id", "name", "sku", "price"),
    "shop_orders": ("id", "order_date", "total_amount"),
    "order_items": ("id", "order_id", "product_id", "quantity", "unit_price"),
}

ANOMALY_COLUMNS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("anomaly_category", T.StringType()),
    T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("detected_at", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("daily_revenue", T.DoubleType()),
])
