"""Graph history storage: the vertices and edges of every micro-batch, in separate folders."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bazaargraph.functions.csv_lines import CSV_DIALECT
from bazaargraph.schema import EDGE_SCHEMA, VERTEX_SCHEMA, Graph
from bazaargraph.sources.batch_tables import INITIAL_BATCH_ID, BatchLog

# IDs may contain newlines, so a record can span multiple lines.
CSV_OPTIONS = {**CSV_DIALECT, "header": "true", "multiLine": "true"}


class GraphHistory:
    """Stores ``vertices/`` and ``edges/`` in one folder, as CSV with headers or a columnar format.

    CSV does not distinguish nulls from empty strings; both are read back as null.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "csv"
    ) -> None:
        options = CSV_OPTIONS if file_format == "csv" else None
        self.vertices = BatchLog(
            spark, f"{folder}/vertices", VERTEX_SCHEMA, file_format, options
        )
        self.edges = BatchLog(
            spark, f"{folder}/edges", EDGE_SCHEMA, file_format, options
        )

    def append(self, graph: Graph, batch_id: int) -> None:
        """Write a batch's vertices, then its edges. A retry writes only what is missing."""
        self.vertices.append(graph.vertices, batch_id)
        self.edges.append(graph.edges, batch_id)

    def last_complete_batch(self) -> int:
        """Return the latest batch ID with edges written, or ``INITIAL_BATCH_ID - 1`` if none."""
        return max(self.edges.batch_ids(), default=INITIAL_BATCH_ID - 1)

    def read(self) -> Graph:
        """Read all complete batches with ``batch_id``. Use ``CsvHistory`` to skip corrupt files."""
        is_complete = F.col("batch_id") <= self.last_complete_batch()
        return Graph(
            self.vertices.read().filter(is_complete),
            self.edges.read().filter(is_complete),
        )
