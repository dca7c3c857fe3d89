"""End-to-end CLI tests that run the worked example through the pipeline."""

import json
from pathlib import Path

import pytest

from roadtick.cli import main, open_store, open_topic
from roadtick.functions.clock import Period
from roadtick.operators import questions
from roadtick.sources.stores import TrafficStore
from roadtick.sources.topics import KafkaTopic, LineTopic
from tests import worked_example
from tests.building import at, write_table
from tests.comparing import assert_same_rows

WHOLE_PERIOD = ["--start", "1/6/2024 10:0:0", "--end", "1/6/2024 10:0:10"]


def replay(work_dir: Path, *extra_args: str) -> list[dict]:
    """Replay the CSV files in ``work_dir`` and return the published messages."""
    start_args = ["--started-at", "1/6/2024 10:0:0"]
    assert (
        main(
            [
                "replay",
                "--csv",
                f"{work_dir}/csv",
                "--topic",
                f"{work_dir}/topic",
                *start_args,
                *extra_args,
            ]
        )
        == 0
    )
    files = sorted((work_dir / "topic").glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def replay_and_ingest(work_dir: Path) -> Path:
    (work_dir / "csv").mkdir()
    (work_dir / "csv" / "run.csv").write_text(worked_example.CSV)
    replay(work_dir)
    main(
        [
            "ingest",
            *(f"--{name}={work_dir}/{name}" for name in ("topic", "store", "folder")),
        ]
    )
    return work_dir


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory) -> Path:
    return replay_and_ingest(tmp_path_factory.mktemp("pipeline"))


def test_ingest_populates_history_and_stats_tables(spark, work):
    store = TrafficStore.at(spark, f"{work}/store")
    assert store.history.read().count() == 11
    assert_same_rows(store.stats.read(), worked_example.STATS)


@pytest.mark.parametrize(
    ("seconds", "answers"), worked_example.EXPECTED_ANSWERS.items()
)
def test_queries_compare_individual_timestamps_and_keep_ties(
    spark, work, seconds, answers
):
    store = TrafficStore.at(spark, f"{work}/store")
    period = Period(*map(at, seconds))
    fewest, fastest, longest = answers
    assert_same_rows(
        questions.find_fewest_vehicle_links(store.stats.read(period)), fewest
    )
    assert_same_rows(questions.fastest_links(store.stats.read(period)), fastest)
    assert_same_rows(questions.find_longest_routes(store.history.read(period)), longest)


def test_ask_prints_fastest_links(work, capsys):
    main(["ask", "fastest", "--store", f"{work}/store", *WHOLE_PERIOD])
    output = capsys.readouterr().out
    assert "E1I6" in output and "I6I5" in output and "N1I1" not in output


@pytest.mark.parametrize(
    ("command", "column"), [("consume", "spacing"), ("watch", "vspeed")]
)
def test_consume_and_watch_print_only_new_records(
    work, folder, capsys, command, column
):
    main([command, "--topic", f"{work}/topic", "--folder", folder])
    assert column in capsys.readouterr().out
    main([command, "--topic", f"{work}/topic", "--folder", folder])
    assert capsys.readouterr().out == ""


def test_replay_sends_plain_json_in_tick_order(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    header, *lines = worked_example.CSV.splitlines()
    (tmp_path / "csv" / "run.csv").write_text("\n".join([header, *reversed(lines)]))
    messages = replay(tmp_path, "--step", "10", "--horizon", "3601")
    assert [message["time"][-5:] for message in messages] == ["00:00"] * 3 + [
        "00:10"
    ] * 4 + ["00:00"]
    assert messages[-1] == {
        "name": 3,
        "origin": "N2",
        "destination": "S2",
        "time": "01/06/2024 11:00:00",
        "link": "N2I2",
        "position": 500.0,
        "spacing": -1.0,
        "speed": 30.0,
    }


def test_replay_accepts_files_with_different_headers(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text("name,t,link\n1,5,AB\n")
    (tmp_path / "csv" / "b.csv").write_text("link,remark,t,name\nBC,,10.0,2\n")
    messages = replay(tmp_path, "--mixed-headers")
    assert sorted((message["name"], message["link"]) for message in messages) == [
        (1, "AB"),
        (2, "BC"),
    ]


def test_compact_prints_replaced_directories_and_expire_drops_old_history(
    spark, tmp_path, capsys
):
    store_dir = f"{replay_and_ingest(tmp_path)}/store"
    main(["compact", "--store", store_dir, *WHOLE_PERIOD])
    assert len(capsys.readouterr().out.split()) == 2
    main(["expire", "--store", store_dir, "--before", "1/6/2024 10:0:5"])
    store = TrafficStore.at(spark, store_dir)
    assert store.history.read().count() == 8
    assert_same_rows(store.stats.read(), worked_example.STATS)


def test_export_writes_csv_files(spark, awkward_dir, folder):
    main(["export", "--tables", awkward_dir, "--csv", folder])
    headers = {
        file.read_text("utf-8").partition("\n")[0]
        for file in Path(folder).glob("*/*.csv")
    }
    assert headers == {"run_id,name,dn,orig,dest,t,link,x,s,v"}


def test_run_passes_typed_parameters(spark, awkward_dir, folder):
    job_args = ["run", "farthest_driven_vehicles", "--tables", awkward_dir]
    main([*job_args, "--set", "places=2", "--output", folder])
    assert spark.read.parquet(folder).count() == 2


def test_list_prints_available_jobs(capsys):
    main(["list"])
    assert "fastest_links" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        [
            "ask",
            "fewest",
            "--store",
            "x",
            "--start",
            "2024-06-01",
            "--end",
            "1/6/2024 10:0:0",
        ],
        ["run", "no_such_job", "--tables", "x"],
        ["run", "popular_routes", "--tables", "x", "--set", "places=many"],
        ["run", "popular_routes", "--tables", "x", "--set", "colour=red"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_answer_runs_request_table_against_store(spark, work, tmp_path, folder):
    period_request = {
        "request_id": 1,
        "start_text": WHOLE_PERIOD[1],
        "end_text": WHOLE_PERIOD[3],
    }
    write_table(tmp_path, "period_requests", [period_request | {"choice": "2"}])
    main(
        [
            "answer",
            "--tables",
            str(tmp_path),
            "--store",
            f"{work}/store",
            "--output",
            folder,
        ]
    )
    assert_same_rows(spark.read.parquet(folder).select("link"), [("E1I6",), ("I6I5",)])


def test_rejects_file_topic_with_mongodb_before_stream_starts(work, folder, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "ingest",
                f"--topic={work}/topic",
                "--store=mongodb://x.invalid",
                "--folder",
                folder,
            ]
        )
    assert "offsets" in capsys.readouterr().err and not Path(folder).exists()


def test_uri_selects_topic_and_store_backend(spark):
    assert open_topic(spark, "/t?maxFilesPerTrigger=1") == LineTopic(
        spark, "/t", {"maxFilesPerTrigger": "1"}
    )
    assert open_topic(spark, "kafka://a:1,b:2/moves?partitions=4") == KafkaTopic(
        spark, "a:1,b:2", "moves", 4
    )
    assert (
        open_store(spark, "mongodb://db.invalid").stats.collection == "processed_data"
    )
