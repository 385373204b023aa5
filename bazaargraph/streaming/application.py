"""Streaming application that builds window counts and graph history from one landing folder."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaargraph.operators.dashboard import HEADLINE_COUNTS, headline_counts
from bazaargraph.sources import filesystem
from bazaargraph.sources.landing import MAX_FILES, stream_events
from bazaargraph.sources.replay import Replay
from bazaargraph.streaming.graph import GraphWriter
from bazaargraph.streaming.windows import ActionCounts

_POLL_SECONDS = 0.1


class Marketplace:
    """Runs the count and graph streams concurrently, each with its own checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output: str,
        progress: str,
        file_format: str = "csv",
        console: bool = False,
        console_rows: int | None = None,
    ) -> None:
        self._spark = spark
        self._landing = landing
        self._progress = progress
        self._is_stopping = False
        self.counts = ActionCounts(
            spark, output, console=console, console_rows=console_rows
        )
        self.graph = GraphWriter(spark, output, file_format, console=console)
        for folder in (landing, output, progress):
            filesystem.make_folder(spark, folder)

    @contextmanager
    def _both_streams(
        self, stream_factory: Callable[[], DataFrame], **trigger: str | bool
    ) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            queries = []
            for name, job in (("counts", self.counts), ("graph", self.graph)):
                queries.append(
                    job.start(stream_factory(), f"{self._progress}/{name}", **trigger)
                )
                stack.callback(queries[-1].stop)
            yield queries

    def run(self, max_files: int = MAX_FILES, **trigger: str | bool) -> None:
        """Run both streams until they terminate. If one fails, stop the other and raise the error.

        With ``availableNow=True``, they terminate once the landing folder's backlog is processed.
        """
        stream_factory = partial(stream_events, self._spark, self._landing, max_files)
        with self._both_streams(stream_factory, **trigger) as queries:
            while queries and not self._is_stopping:
                queries = [
                    query
                    for query in queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        self._is_stopping = False

    def replay(self, source: Replay) -> None:
        """Replay stored events through both streams. If one fails, stop the other and raise."""
        with self._both_streams(source.stream) as queries:

            def wait_until_processed() -> None:
                for query in queries:
                    query.processAllAvailable()

            source.feed(wait_until_processed)

    def stop(self) -> None:
        """Signal ``run`` to stop both streams and return. Safe from a signal handler or thread."""
        self._is_stopping = True

    def headline(self) -> DataFrame:
        """Return one row with the four history counts and ``n_counted`` (events in all windows)."""
        window_counts = self.counts.result().select(
            F.col("n_events").alias("n_counted")
        )
        combined_counts = headline_counts(self.graph.history.read()).unionByName(
            window_counts, allowMissingColumns=True
        )
        count_cols = (*HEADLINE_COUNTS, "n_counted")
        return combined_counts.agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
        )
