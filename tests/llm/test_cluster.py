"""Test that jobs tolerate executor loss and workers without the library installed."""

import io
import pickle

import pytest
from pyspark import cloudpickle
from pyspark.sql import udf

from bazaargraph.llm import queries
from bazaargraph.llm.arrays import (
    BATCH_BYTES_CONFIG_KEY,
    MAX_BATCH_BYTES,
    limit_arrow_batch_size,
)
from bazaargraph.sources import scratch
from tests.support import assert_same_rows, collect_rows


class IsolatedWorker(pickle.Unpickler):
    """Unpickler that simulates a worker without the library installed."""

    def find_class(self, module, name):
        assert not module.startswith(
            "bazaargraph"
        ), f"{module}.{name} would have to be installed"
        is_broadcast = module == "pyspark.core.broadcast"
        return str if is_broadcast else super().find_class(module, name)


@pytest.mark.parametrize(
    "job",
    [
        queries.token_files,
        queries.document_shards,
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.nearest_vectors,
        queries.token_counts,
        queries.bpe_digests,
        queries.benchmark_leaks,
    ],
)
def test_job_does_not_depend_on_executor_state(spark, small_dir, monkeypatch, job):
    expected = collect_rows(job(spark, small_dir))
    original_store = scratch._store
    original_wrap = udf._wrap_function
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def store_and_drop_shuffle_outputs(df, directory):
        stored = original_store(df, directory)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return stored

    def wrap_with_pickle_check(context, function, *args):
        IsolatedWorker(io.BytesIO(cloudpickle.dumps(function))).load()
        return original_wrap(context, function, *args)

    monkeypatch.setattr(scratch, "_store", store_and_drop_shuffle_outputs)
    monkeypatch.setattr(udf, "_wrap_function", wrap_with_pickle_check)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_same_rows(job(session, small_dir), expected)


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_CONFIG_KEY, "9m")
    for session, expected_size in (
        (default_session, str(MAX_BATCH_BYTES)),
        (configured_session, "9m"),
    ):
        limit_arrow_batch_size(session)
        assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == expected_size
