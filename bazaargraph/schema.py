"""Marketplace domain constants and record schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Action codes used in the source data: like, intent to buy, purchase, and a seller's offer.
LIKE = "AIME"
INTENT = "VOUT"
PURCHASE = "ACHAT"
OFFER = "PROPOSE"
USER_ACTIONS = (LIKE, INTENT, PURCHASE)

# Vertex types in precedence order. An id with multiple types resolves to the first one listed.
USER = "USER"
PRODUCT = "PRODUCT"
SELLER = "SELLER"
VERTEX_TYPES = (USER, PRODUCT, SELLER)

# The event field that holds the id for each vertex type.
ID_FIELDS = {USER: "user_id", PRODUCT: "product_id", SELLER: "seller_id"}

# The event fields that form the composite key of a user-product link.
LINK_KEYS = ["user_id", "product_id"]

# The eight fields of a raw event as written by producers. All are nullable.
EVENT_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("user_id", StringType()),
        StructField("user_city", StringType()),
        StructField("product_id", StringType()),
        StructField("product_cat", StringType()),
        StructField("seller_id", StringType()),
        StructField("action_type", StringType()),
        StructField("price", DoubleType()),
    ]
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

# Vertex and edge columns. All are strings so that ids such as 007 and NA round-trip through CSV.
VERTEX_FIELDS = ("id", "type")
EDGE_FIELDS = ("src", "dst", "relationship")
VERTEX_SCHEMA = StructType([StructField(name, StringType()) for name in VERTEX_FIELDS])
EDGE_SCHEMA = StructType([StructField(name, StringType()) for name in EDGE_FIELDS])


class Graph(NamedTuple):
    """A directed multigraph: ``(id, type)`` vertices and ``(src, dst, relationship)`` edges."""

    vertices: DataFrame
    edges: DataFrame
