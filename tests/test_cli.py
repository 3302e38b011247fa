from pathlib import Path

import pytest

from milepost import catalog
from milepost.cli import STREAMING_JOBS, main
from milepost.session import SHUFFLE_PARTITIONS, session_settings
from tests import worked_example as example
from tests.support import Report, read_output_lines, table, write_lines


@pytest.fixture
def milepost(spark, tmp_path):
    """Yield a CLI runner that expands ``~`` to a temp directory with the example input in ``~/in``."""
    write_lines(tmp_path / "in" / "reports.csv", example.INPUT_LINES)
    with session_settings(spark, {SHUFFLE_PARTITIONS: 1}):
        yield lambda command: main(
            [arg.replace("~", str(tmp_path)) for arg in command.split()]
        )


@pytest.mark.parametrize(
    "mode", ["", "--checkpoint ~/progress --close"], ids=["batch", "stream"]
)
@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("exit-lane --output ~/out", example.EXPECTED_EXIT_COUNTS),
        (
            "speeding --speed 60 --time 60 --startSegment 10 --end-segment 12 --output ~/out",
            example.EXPECTED_SPEEDERS,
        ),
        ("segment --segment 10 --fastest-output ~/out", example.EXPECTED_MAX_SPEEDS),
    ],
    ids=["exit-lane", "speeding", "segment"],
)
def test_core_jobs(milepost, tmp_path, command, expected, mode):
    milepost(f"{command} --input ~/in {mode}")
    assert sorted(read_output_lines(tmp_path / "out")) == expected


def test_mark_command_closes_earlier_windows(milepost, tmp_path):
    milepost("mark --input ~/in --format text --before 3600")
    milepost("exit-lane --input ~/in --output ~/out --checkpoint ~/progress")
    assert sorted(read_output_lines(tmp_path / "out")) == ["30,0,4,3", "45,1,4,2"]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("segment --input ~/in", "--segment"),
        ("segment --input ~/in --segment five", "invalid int"),
        (
            "speeding --input ~/in --speed 1 --time 0 --startSegment 1 --endSegment 2",
            "at least 1",
        ),
        ("exit-lane --input ~/in --output ~/in", "refusing to overwrite"),
        ("exit-lane --input ~/in --close", "need --checkpoint"),
        ("exit-lane --input ~/in --checkpoint ~/progress", "needs an output"),
        (
            "follow tolls --input ~/in --output ~/out --checkpoint ~/progress",
            "needs --data",
        ),
        ("run ramp_flows --data ~ --store ~/kept", "takes no --store"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    milepost, capsys, command, complaint
):
    with pytest.raises(SystemExit):
        milepost(command)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    "mode", ["", "--checkpoint ~/progress"], ids=["batch", "stream"]
)
def test_error_message_identifies_malformed_line(milepost, capsys, tmp_path, mode):
    write_lines(tmp_path / "in" / "broken.csv", [example.MALFORMED_LINE])

    with pytest.raises(SystemExit):
        milepost(f"exit-lane --input ~/in --output ~/out {mode}")
    assert (
        f"broken.csv: '{example.MALFORMED_LINE}'\nUse --quarantine"
        in capsys.readouterr().err
    )


def test_prints_result_when_output_is_omitted(milepost, capsys):
    milepost("exit-lane --input ~/in")
    assert "n_reports" in capsys.readouterr().out


def test_validate_reports_all_invalid_files_before_failing(milepost, capsys, tmp_path):
    milepost("validate --input ~/in")
    long_dir = tmp_path / "in" / ("deep" * 30)
    paths = [
        write_lines(long_dir / f"{n}.mark", ["1,2,3,0,4,0,5", "x"]) for n in range(30)
    ]

    with pytest.raises(SystemExit, match="1"):
        milepost("validate --input ~/in")

    stdout = capsys.readouterr().out
    assert all(stdout.count(f"{path}:2: stops") == 3 for path in paths)


@pytest.mark.parametrize(
    "mode", ["", "--checkpoint ~/progress --close --files-per-batch 1"]
)
def test_reads_files_recursively_with_any_extension(spark, milepost, tmp_path, mode):
    write_lines(
        tmp_path / "in" / "collector.mark", ["7200,1,60,8,4", example.MALFORMED_LINE]
    )
    write_lines(
        tmp_path / "in" / "day2" / "b.txt", ["7201,1,60,8,4", example.MALFORMED_LINE]
    )

    milepost(f"exit-lane --input ~/in --output ~/out --quarantine ~/bad {mode}")

    assert sorted(read_output_lines(tmp_path / "out")) == [
        *example.EXPECTED_EXIT_COUNTS,
        "7200,8,4,2",
    ]
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 2


def test_stream_can_close_on_single_file_input(milepost, tmp_path):
    milepost(
        "exit-lane --input ~/in/reports.csv --output ~/out --checkpoint ~/progress --close"
    )
    assert sorted(read_output_lines(tmp_path / "out")) == example.EXPECTED_EXIT_COUNTS


def test_close_does_not_affect_input_or_other_jobs(milepost, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(SystemExit):
        milepost("exit-lane --input ~/in --output ~/in --checkpoint ~/refused --close")
    assert set(tmp_path.rglob("*")) == paths_before

    milepost("exit-lane --input ~/in --output ~/closed --checkpoint ~/first --close")
    milepost("exit-lane --input ~/in --output ~/open --checkpoint ~/second")

    assert (
        sorted(read_output_lines(tmp_path / "closed")) == example.EXPECTED_EXIT_COUNTS
    )
    assert read_output_lines(tmp_path / "open") == []
    assert [path.name for path in (tmp_path / "in").iterdir()] == ["reports.csv"]


def test_lists_and_runs_catalog_jobs(spark, milepost, capsys, odd_dir, tmp_path):
    milepost("list")
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.jobs())

    milepost(f"run dedup_reports --data {odd_dir} --output ~/out --store ~/kept")
    stored_df = spark.read.parquet(f"{tmp_path}/kept/reports")
    assert spark.read.parquet(f"{tmp_path}/out").count() == stored_df.count() > 0


def test_all_catalog_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()

    for name, job in catalog.jobs().items():
        assert f"| `{name}` | {catalog.summary(job)} |" in jobs_doc


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_follow_command_runs_streaming_jobs(spark, milepost, odd_dir, tmp_path, job):
    reports = [
        Report(n, 30 * n, spd=99, lane=lane)
        for n, lane in enumerate((0, 1, 1, 1, 1, 4))
    ]
    table(spark, "position_reports", reports).write.parquet(f"{tmp_path}/typed")
    input_dir = "~/in" if job == "ingest" else "~/typed"

    options = f"--output ~/out --checkpoint ~/progress --data {odd_dir} --close"
    milepost(f"follow {job} --input {input_dir} {options}")

    assert list((tmp_path / "out").rglob("part-*.parquet"))
