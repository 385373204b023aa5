"""End-to-end CLI tests, from event ingestion to the dashboard tables."""

import pytest

from bazaargraph.cli import main
from bazaargraph.plans import JOBS
from bazaargraph.sources.versions import VersionedTables
from tests.support import assert_matches_sql, get_reference_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("bazaargraph.cli.build_session", lambda master, settings: spark)


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines] == list(JOBS)


def test_save_option_writes_result_as_parquet(spark, odd_dir, tmp_path):
    save_dir = str(tmp_path / "saved")
    output_dir = str(tmp_path / "output")
    job_name = "degree_table_upsert"
    main(
        [
            "run",
            job_name,
            odd_dir,
            "--save",
            save_dir,
            "--output",
            output_dir,
            "--max-files",
            "4",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(save_dir), odd_dir, get_reference_sql(job_name)
    )


def test_rejects_unsupported_job_option(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "vertex_degrees", small_dir, "--max-files", "2"])
    assert "vertex_degrees does not take --max-files" in capsys.readouterr().err


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_ingested_events_appear_in_dashboard(spark, small_dir, tmp_path, file_format):
    landing_dir, history_dir, checkpoint_dir, dashboard_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    main(["run", "event_landing", small_dir, "--output", landing_dir])
    main(
        [
            "live",
            landing_dir,
            history_dir,
            checkpoint_dir,
            "--once",
            "--format",
            file_format,
        ]
    )
    main(["dashboard", history_dir, "--format", file_format, "--save", dashboard_dir])
    tables = VersionedTables(spark, dashboard_dir)
    assert tables.read("headline").first().n_interactions == 4000
    assert tables.read("drawn_edges").count() == 250


def test_dashboard_is_not_ready_when_archive_is_missing(tmp_path, capsys):
    main(["dashboard", str(tmp_path), "--format", "archive"])
    assert "|false|NULL" in capsys.readouterr().out
