"""Streaming job that builds a graph from each micro-batch and appends it to the history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.functions.values import blank_as_null
from bazaargraph.operators.graph import build_graph, event_degrees, label_counts
from bazaargraph.operators.ranking import PREVIEW_ROWS, preview_rows
from bazaargraph.schema import ID_FIELDS, Graph
from bazaargraph.sources.batch_tables import INITIAL_BATCH_ID, BatchLog
from bazaargraph.sources.csv_folders import CsvHistory
from bazaargraph.sources.history import GraphHistory
from bazaargraph.sources.scratch import cached
from bazaargraph.streaming.job import StreamJob

DEGREE_COLUMNS = "id string, in_degree bigint, out_degree bigint, degree bigint"


class GraphWriter(StreamJob):
    """Writes the degrees, vertices and edges of each micro-batch.

    Late events and events without a timestamp are included. Empty strings are treated as null,
    since CSV cannot distinguish the two. ``on_batch`` is called at most once per written batch,
    with its graph and batch id. ``console`` enables printing previews.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        file_format: str = "csv",
        on_batch: Callable[[Graph, int], None] | None = None,
        console: bool = False,
    ) -> None:
        self.history = GraphHistory(spark, output, file_format)
        self.degrees = BatchLog(spark, f"{output}/degrees", DEGREE_COLUMNS)
        super().__init__(spark, output, self.history.edges)
        self._on_batch = on_batch
        self._console = console

    def open_with(self, graph: Graph) -> None:
        """Seed the history with an existing graph, written as the initial batch."""
        self.history.append(graph, INITIAL_BATCH_ID)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*map(blank_as_null, [*ID_FIELDS.values(), "action_type"]))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.isEmpty():
                return
            graph = build_graph(batch)
            self.degrees.append(event_degrees(batch), batch_id)
            self.history.append(graph, batch_id)
            if self._on_batch:
                self._on_batch(graph, batch_id)
        if self._console:
            for name, preview in self.previews(batch_id).items():
                print(f"Batch {batch_id}: {name}")
                preview.show(PREVIEW_ROWS, truncate=False)

    def inventory(self) -> DataFrame:
        """Summarize the CSV directories as ``(kind, label, n)``, including other writers' data.

        Reports distinct ids per vertex type, edges per relationship, and each fully skipped file.
        """
        history = CsvHistory(self.spark, self.output)
        skipped = history.skipped().select(F.lit("skipped"), "file_path", F.lit(1))
        return label_counts(history.read()).union(skipped)

    def previews(self, batch_id: int, n: int = PREVIEW_ROWS) -> dict[str, DataFrame]:
        """Return ``n`` vertices, ``n`` edges and the top ``n`` ids per degree type for a batch."""
        tables = {
            "vertices": preview_rows(
                self.history.vertices.read([batch_id]).drop("batch_id"), n
            ),
            "edges": preview_rows(
                self.history.edges.read([batch_id]).drop("batch_id"), n
            ),
        }
        for column in ("degree", "in_degree", "out_degree"):
            degrees = (
                self.degrees.read([batch_id])
                .select("id", column)
                .filter(F.col(column) > 0)
            )
            tables[column] = preview_rows(degrees, n, [F.desc(column), "id"])
        return tables
