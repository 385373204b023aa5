"""Tests for reading CSV history from disk and skipping corrupt files. All corrupt data is synthetic."""

from random import Random

import pyarrow.parquet as pq

from bazaargraph.operators.dashboard import is_ready
from bazaargraph.sources import csv_folders
from bazaargraph.sources.archive import parse_archived_graph, skipped_files
from bazaargraph.sources.csv_folders import CsvHistory
from bazaargraph.sources.history import GraphHistory
from tests.support import assert_same_rows, make_table_df, make_graph, write_files

EDGE_HEADER = "src,dst,relationship\n"


def test_validates_archive_per_file_and_treats_missing_directory_as_empty(
    spark, tmp_path
):
    root = write_files(
        tmp_path,
        {
            "vertices/part-0.csv": 'id,type\r\n007,USER\r\n"a,""b""",\r\nNA',
            "vertices/part-1.csv": 'id,type\nlost,USER\n"open,USER\n',
            "vertices/part-2.csv": "u9,USER\n",
            "vertices/export.csv": "id,type\nstray,USER\n",
            "vertices/_temporary/part-3.csv": "id,type\nstray,USER\n",
            "vertices/old/part-4.csv": "id,type\nstray,USER\n",
        },
    )
    history = CsvHistory(spark, root)
    graph = history.read()
    assert_same_rows(graph.vertices, [("007", "USER"), ('a,"b"', None), ("NA", None)])
    assert_same_rows(
        history.skipped(),
        [("vertices/part-1.csv", "broken_line"), ("vertices/part-2.csv", "no_header")],
    )
    assert graph.edges.isEmpty()
    assert not is_ready(graph)


def test_line_by_line_parsing_matches_whole_file_parsing(spark, tmp_path):
    rng = Random(2)
    headers = [
        *["id,type\n"] * 6,
        "id,type\r\n",
        "id,type",
        "id,type\r",
        "\ufeffid,type\n",
        "",
    ]
    fragments = [
        *["a", "\n", "\r\n", "a\r\n"] * 3,
        "id,type",
        ",",
        '"',
        '"q,"',
        "\r",
        "a\r",
        "é",
    ]
    files = {
        f"vertices/part-{n} +%é.csv": header + "".join(rng.choices(fragments, k=n % 8))
        for n, header in enumerate(rng.choices(headers, k=600))
    }
    history = CsvHistory(spark, write_files(tmp_path / "a folder", files))
    files_df = make_table_df(spark, "history_files", list(files.items()))
    assert_same_rows(history.read().vertices, parse_archived_graph(files_df).vertices)
    assert_same_rows(
        history.skipped().drop("fault"), skipped_files(files_df).drop("fault")
    )


def test_small_file_threshold_does_not_affect_results(spark, tmp_path, monkeypatch):
    rng = Random(3)
    headers = [
        *["id,type\n"] * 6,
        "id,type\r\n",
        "id,type",
        "id,type\r",
        "\ufeffid,type\n",
        "",
    ]
    fragments = [
        *["a", "\n", "\r\n", "a\r\n"] * 3,
        "\nid,type",
        ",",
        '"',
        '"q,"',
        "\r",
        "\udcff",
    ]
    files = {
        f"vertices/part-{n} [+%é].csv": header
        + "".join(rng.choices(fragments, k=n % 8))
        for n, header in enumerate(rng.choices(headers, k=600))
    }
    files["vertices/part-last.csv"] = "id,type\r\nid,type\r\nid,type\r"
    root = write_files(tmp_path / "a folder", files)
    baseline = CsvHistory(spark, root)
    for threshold in (0, 12):
        monkeypatch.setattr(csv_folders, "SMALL_FILE_BYTES", threshold)
        history = CsvHistory(spark, root)
        assert_same_rows(history.read().vertices, baseline.read().vertices)
        assert_same_rows(history.skipped(), baseline.skipped())


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    n_files = 500 * spark.sparkContext.defaultParallelism
    files = {
        f"edges/part-{n}.csv": f"{EDGE_HEADER}u{n},p,AIME\n" for n in range(n_files)
    }
    edges = CsvHistory(spark, write_files(tmp_path, files)).read().edges
    assert edges.rdd.getNumPartitions() <= n_files / 100
    assert_same_rows(edges, [(f"u{n}", "p", "AIME") for n in range(n_files)])


def test_listing_skipped_files_does_not_rescan_lines_of_valid_files(spark, tmp_path):
    files = {
        f"edges/part-{n}.csv": EDGE_HEADER + "u,p,AIME\n,,\n\nu\n" * 500
        for n in range(20)
    }
    files |= {
        "edges/part-bare.csv": EDGE_HEADER,
        "edges/part-empty.csv": "",
        "edges/part-x.csv": "x",
    }
    history = CsvHistory(spark, write_files(tmp_path, files))
    file_metadata = map(pq.read_metadata, history.skipped().inputFiles())
    assert sum(meta.num_rows for meta in file_metadata) == len(files)
    records = [("u", "p", "AIME"), (None, None, None), ("u", None, None)]
    assert_same_rows(history.read().edges, records * 10_000)
    assert_same_rows(
        history.skipped(),
        [(f"edges/part-{name}.csv", "no_header") for name in ("empty", "x")],
    )


def test_read_planning_scans_validation_results_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    files = {
        f"edges/batch_id={n}/part-0.csv": f"{EDGE_HEADER}u,p,AIME\n" for n in range(5)
    }
    history = CsvHistory(session, write_files(tmp_path, files))
    scheduler = spark._jsc.sc().dagScheduler()
    n_jobs = scheduler.numTotalJobs()
    edges = history.read().edges
    assert scheduler.numTotalJobs() == n_jobs + 1
    assert_same_rows(edges, [("u", "p", "AIME")] * 5)


def test_staged_small_files_have_bounded_row_groups(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    files = {f"edges/part-{n}.csv": f"{EDGE_HEADER}u{n},p,AIME\n" for n in range(300)}
    edges = CsvHistory(session, write_files(tmp_path, files)).read().edges
    file_metadata = map(pq.read_metadata, edges.inputFiles())
    sizes = [
        meta.row_group(n).num_rows
        for meta in file_metadata
        for n in range(meta.num_row_groups)
    ]
    assert sum(sizes) == len(files) and max(sizes) <= 128


def test_skips_entire_small_file_on_checksum_mismatch(spark, tmp_path):
    edges = make_graph(spark, [], [("u1", "p", "AIME")]).edges.drop("batch_id")
    edges.coalesce(1).write.csv(str(tmp_path / "edges"), header=True)
    (part_file,) = tmp_path.glob("edges/part-*.csv")
    part_file.write_bytes(part_file.read_bytes().replace(b"u1", b"u2"))
    history = CsvHistory(spark, str(tmp_path))
    assert history.read().edges.isEmpty()
    assert_same_rows(history.skipped(), [(f"edges/{part_file.name}", "unreadable")])


def test_validates_large_file_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    body = EDGE_HEADER + "".join(f"u{n},p,AIME\n" for n in range(10_000))
    files = {"edges/part-0.csv": body, "edges/part-1.csv": f"{body}a,b,c,d\n{body}"}
    history = CsvHistory(
        session, write_files(tmp_path, files | {"edges/part-2.csv": f"\n{body}"})
    )
    assert history.read().edges.count() == 10_000
    assert_same_rows(
        history.skipped(),
        [("edges/part-1.csv", "broken_line"), ("edges/part-2.csv", "no_header")],
    )


def test_skips_entire_corrupt_file_in_streaming_output(spark, tmp_path):
    ids = ["plain", "two\nlines", "cr\r\nlf", 'a,\n,,,\n","\n"', "\r", "src"]
    edges = [(value, value, value) for value in ids] + [(None, None, None)]
    GraphHistory(spark, str(tmp_path)).append(make_graph(spark, [], edges), 0)
    corrupt_cases = {
        "cut": (f"{EDGE_HEADER}lost,p,AIME\nlost,p,AI", "half_written"),
        "open": (f'{EDGE_HEADER}lost,p,AIME\n"two\n', "broken_line"),
        "wide": (f'{EDGE_HEADER}a,b,"two\nlines",d\n', "broken_line"),
        "stray": (f'{EDGE_HEADER}a"b\nc"d\n', "broken_line"),
        "empty": ("", "no_header"),
        "binary": (f"{EDGE_HEADER}\udcff\n", "unreadable"),
    }
    files = {
        f"edges/batch_id=0/part-{name}.csv": file
        for name, file in corrupt_cases.items()
    }
    root = write_files(
        tmp_path, {path: content for path, (content, _) in files.items()}
    )
    history = CsvHistory(spark, root)
    assert_same_rows(history.read().edges, edges)
    assert_same_rows(
        history.skipped(), [(path, reason) for path, (_, reason) in files.items()]
    )


def test_skips_entire_file_on_checksum_mismatch(spark, tmp_path):
    graph = make_graph(spark, [], [(f"u{n}", "p", "AIME") for n in range(9000)])
    GraphHistory(spark, str(tmp_path)).edges.append(graph.edges.coalesce(1), 0)
    (part_file,) = tmp_path.glob("edges/batch_id=0/part-*.csv")
    part_file.write_bytes(part_file.read_bytes().replace(b"u8999", b"u0000"))
    history = CsvHistory(spark, str(tmp_path))
    assert history.read().edges.isEmpty()
    assert_same_rows(history.skipped().select("fault"), [("unreadable",)])
