"""Keyed tables maintained from events. Each batch is aggregated to one row per key and upserted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.functions.values import all_not_null, valid_price
from bazaargraph.operators.events import timed_events
from bazaargraph.operators.graph import degrees, event_degrees, explode_entities
from bazaargraph.schema import VERTEX_TYPES
from bazaargraph.sources.batch_tables import INITIAL_BATCH_ID, UpsertTable
from bazaargraph.streaming.graph import DEGREE_COLUMNS
from bazaargraph.streaming.job import StreamJob


class DegreeTable(StreamJob):
    """Maintains the cumulative degrees of every non-null id."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        merge = {"in_degree": F.sum, "out_degree": F.sum, "degree": F.sum}
        table = UpsertTable(spark, f"{output}/degrees", DEGREE_COLUMNS, ["id"], merge)
        super().__init__(spark, output, table)

    def open_with(self, edges: DataFrame) -> None:
        """Seed the table from the edges recorded before the stream started."""
        self.table.upsert(degrees(edges).filter(all_not_null("id")), INITIAL_BATCH_ID)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(event_degrees(batch).filter(all_not_null("id")), batch_id)


class ProductCatalog(StreamJob):
    """Maintains each product's latest non-null seller, category and price, by event time.

    Each value is stored with its event time and file id, so an out-of-order event cannot overwrite
    a newer value.
    """

    _ATTRIBUTES = {"seller_id": "string", "product_cat": "string", "price": "double"}

    def __init__(self, spark: SparkSession, output: str) -> None:
        attribute_ddl = ", ".join(
            f"{name} struct<event_time: timestamp, file_id: bigint, value: {data_type}>"
            for name, data_type in self._ATTRIBUTES.items()
        )
        schema = f"product_id string, {attribute_ddl}, first_seen timestamp, last_seen timestamp"
        merge = {
            **dict.fromkeys(self._ATTRIBUTES, F.max),
            "first_seen": F.min,
            "last_seen": F.max,
        }
        table = UpsertTable(spark, f"{output}/products", schema, ["product_id"], merge)
        super().__init__(spark, output, table)

    def transform(self, stream: DataFrame) -> DataFrame:
        return timed_events(stream, "product_id").withColumn("price", valid_price())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        def get_latest_non_null(name: str) -> Column:
            versioned_value = F.struct(
                "event_time", "file_id", F.col(name).alias("value")
            )
            return F.max(F.when(all_not_null(name), versioned_value)).alias(name)

        products = batch.groupBy("product_id").agg(
            *map(get_latest_non_null, self._ATTRIBUTES),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        self.table.upsert(products, batch_id)

    def result(self) -> DataFrame:
        values = {name: F.col(f"{name}.value") for name in self._ATTRIBUTES}
        return self.table.read().withColumns(values)


class VertexRegistry:
    """Tracks every vertex seen so far and its event count in the latest load."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = (
            "id string, type string, n_events bigint, load bigint, last_batch_id bigint"
        )
        merge = {"last_batch_id": F.max}
        self.table = UpsertTable(
            spark, f"{output}/registry", schema, ["id", "type"], merge
        )

    def open_with(self, vertices: DataFrame) -> None:
        """Seed the registry with the users, products and sellers of a vertex history."""
        known_vertices = (
            vertices.filter(all_not_null("id") & F.col("type").isin(*VERTEX_TYPES))
            .groupBy("id", "type")
            .agg(F.max("batch_id").alias("last_batch_id"))
            .withColumn("n_events", F.lit(0).cast("long"))
        )
        self._store(known_vertices, INITIAL_BATCH_ID)

    def merge(self, events: DataFrame) -> None:
        """Upsert the events' vertices. Counts are overwritten, not added, so this is idempotent."""
        active_vertices = (
            explode_entities(events)
            .filter(all_not_null("id"))
            .groupBy("id", "type")
            .agg(F.count("*").alias("n_events"))
            .withColumn("last_batch_id", F.lit(None).cast("long"))
        )
        self._store(active_vertices, self._latest_load() + 1)

    def _latest_load(self) -> int:
        return max(self.table.batch_ids(), default=INITIAL_BATCH_ID)

    def _store(self, vertices: DataFrame, load_id: int) -> None:
        self.table.upsert(
            vertices.withColumn("load", F.lit(load_id).cast("long")), load_id
        )

    def result(self) -> DataFrame:
        """Return the registry with each vertex's ``status``: new, returning or inactive."""
        status = (
            F.when(F.isnull("last_batch_id"), "new")
            .when(F.col("n_events") > 0, "returning")
            .otherwise("inactive")
        )
        columns = "id", "type", status.alias("status"), "n_events", "last_batch_id"
        n_events = F.when(
            F.col("load") == self._latest_load(), F.col("n_events")
        ).otherwise(0)
        return self.table.read().withColumn("n_events", n_events).select(*columns)
