"""The two fixed table schemas of the product feed."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# products and the staged batch: a buyer, a product key and free text.
PRODUCT = StructType(
    [
        StructField("name", StringType(), True),
        StructField("sku", StringType(), True),
        StructField("description", StringType(), True),
    ]
)

# The stored per-buyer summary.
SUMMARY = StructType(
    [
        StructField("name", StringType(), True),
        StructField("no_of_products", IntegerType(), True),
    ]
)

PRODUCT_COLUMNS = [f.name for f in PRODUCT.fields]
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]

KEY = "sku"
GROUP = "name"
# Order that decides which record of a repeated key comes first.
RECORD_ORDER = ["name", "description"]
