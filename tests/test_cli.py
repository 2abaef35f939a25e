"""End-to-end CLI tests, from the settings file to the printed output."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from playmart.cli import main
from playmart.storage import filesystem
from tests.support import JSON_PATHS, song, write_files

PLAY_EVENT_JSON = json.dumps(
    {
        "page": "NextSong",
        "userId": "7",
        "sessionId": 1,
        "ts": 1609459200,
        "song": "Tin Roof",
        "length": 200.4,
    }
)


def write_settings(base_dir, songs=True):
    locations = {
        "warehouse": "warehouse",
        "log_folder": "log",
        "path_list": "paths.json",
        **({"song_folder": "songs"} if songs else {}),
    }
    files = {
        "log/a.json": f"{PLAY_EVENT_JSON}\n{PLAY_EVENT_JSON}\nnot json\n",
        "songs/0/a.json": json.dumps(song()),
        "paths.json": json.dumps({"jsonpaths": JSON_PATHS}),
        "settings.toml": "".join(
            f'{key} = "{base_dir}/{name}"\n' for key, name in locations.items()
        )
        + '[rules]\nmatch = "first"\n',
    }
    return write_files(base_dir, files) + "/settings.toml"


def parse_table_rows(output):
    return [
        [cell.strip() for cell in line.strip("|").split("|")]
        for line in output.splitlines()
        if line.startswith("|")
    ][1:]


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        main(args, spark)
        return parse_table_rows(capsys.readouterr().out)

    return run


def test_full_run_followed_by_reports_checks_and_sql(command, tmp_path, caplog):
    config_args = ("--config", write_settings(tmp_path))
    assert ["songplays", "2", "2"] in command("run", *config_args)
    assert {"Writing songplays", "Stored songplays"} <= set(caplog.messages)
    assert command("report", "top_songs", *config_args) == [
        ["1", "S1", "Tin Roof", "2"]
    ]
    assert {row[-1] for row in command("check", *config_args)} == {"0"}
    assert [row[1:] for row in command("validate", *config_args)] == [
        ["3", "malformed", "NULL"]
    ]
    assert ["songplays", "2"] in [row[::2] for row in command("compact", *config_args)]
    sql = "SELECT weekday, count(*) FROM songplays JOIN time USING (start_time) GROUP BY weekday"
    assert command("sql", sql, *config_args) == [["5", "2"]]
    assert {row[-1] for row in command("reset", *config_args)} == {"0"}


def test_pack_stage_and_build_as_separate_steps(spark, command, tmp_path):
    settings_path = Path(write_settings(tmp_path, songs=False))
    settings_path.write_text(f'database = "stepwise"\n{settings_path.read_text()}')
    config_args = ("--config", str(settings_path))
    command("pack", str(tmp_path / "songs"), *config_args)
    assert ["stg_events", "malformed", "1", "1"] in command("stage", *config_args)
    assert ["songs", "1", "1"] in command("build", *config_args)
    assert spark.table("stepwise.songplays").count() == 2


def test_ingest_loads_only_new_files(command, tmp_path):
    config_args = ("--config", write_settings(tmp_path))
    command("ingest", *config_args)
    write_files(tmp_path, {"log/b.json": PLAY_EVENT_JSON})
    assert command("ingest", *config_args) == [["stg_events", "3", "1"]]


def test_query_command_writes_full_result(spark, command, data_root, tmp_path):
    command(
        "query",
        "top_artists",
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        str(tmp_path / "out"),
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_separate_process_loads_into_existing_warehouse(command, tmp_path):
    config_args = ("--config", write_settings(tmp_path))
    command("run", *config_args)
    # A song with a lower ID becomes the first match, so the load must overwrite the facts from the first run.
    write_files(tmp_path, {"songs/0/b.json": json.dumps(song(song_id="S0"))})
    result = subprocess.run(
        [sys.executable, "-m", "playmart", "load", "--again", *config_args],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert ["songplays", "4", "4"] in parse_table_rows(result.stdout)
    assert any(
        "/songplays/v" in directory and directory in result.stderr
        for (directory,) in command("unused", *config_args)
    )


def test_reset_reports_orphaned_directories_from_another_run(
    command, tmp_path, caplog, monkeypatch
):
    config_args = ("--config", write_settings(tmp_path))
    command("run", *config_args)
    monkeypatch.setattr(filesystem, "_own_folders", set())
    command("reset", *config_args)
    root = tmp_path / "warehouse"
    orphaned_dirs = {
        f"file:{root.joinpath(*file.relative_to(root).parts[:2])}"
        for file in root.rglob("*.parquet")
    }
    assert orphaned_dirs and orphaned_dirs == {
        directory for (directory,) in command("unused", *config_args)
    }
    assert {
        f"No table uses {directory} any more; it may be deleted"
        for directory in orphaned_dirs
    } <= set(caplog.messages)


def test_replay_export_and_register_commands(command, tmp_path):
    settings_path = Path(write_settings(tmp_path))
    settings_path.write_text(
        f'database = "registered"\n{settings_path.read_text().partition("[rules]")[0]}'
    )
    config_args = ("--config", str(settings_path))
    write_files(
        tmp_path, {"log/b.json": PLAY_EVENT_JSON.replace("1609459200", "1609459260000")}
    )
    command("run", *config_args)
    assert len(command("export", "--whole", *config_args)) == 2
    replayed = sorted(row[1:5] for row in command("replay", *config_args))
    assert replayed == [["1", "true", "1", "ts"], ["3", "false", "0", "NULL"]]
    assert [row[:3] for row in command("export", *config_args)] == [
        ["inserted", "2", "2021-01-01 00:01:00"]
    ]
    data_dictionary = command("register", "--show", "60", *config_args)
    assert [
        "songplays",
        "id",
        "1",
        "bigint",
        "false",
        "false",
        "3",
        "0",
        "3",
    ] in data_dictionary
