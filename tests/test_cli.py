"""Tests for the command-line interface."""

import inspect
from datetime import datetime

import pytest

from lendlake.catalog import JOBS
from lendlake.cli import build_parser, main
from tests.support.branch import NEWCOMER, TARDY, build_branch_tables
from tests.support.tables import make_rows, write_export

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path_factory):
    requests = make_rows(
        "request_id batch_id member_id copy_id", (1, 1, NEWCOMER, 77), (2, 1, TARDY, 77)
    )
    return str(
        write_export(
            tmp_path_factory.mktemp("source"),
            build_branch_tables(loan_requests=requests),
        )
    )


def test_job_parameters_are_exposed_as_cli_options():
    parser = build_parser()
    for name, job in JOBS.items():
        parameters = inspect.signature(job).parameters
        options = vars(
            parser.parse_args(
                [
                    name,
                    "tables",
                    *(["--target", "out"] if "target" in parameters else []),
                ]
            )
        )
        assert parameters.keys() - options.keys() <= {"spark", "proposals"}, name


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_report_is_printed_to_stdout(source, capsys):
    assert (
        main(
            ["overdue_loans", source, "--as-of", "2025-03-17", "--fine-per-day", "0.75"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Tam Oddle" in stdout and "1.50" in stdout and "Orbury School" not in stdout


def test_as_of_defaults_to_current_time():
    before = datetime.now()
    assert (
        before
        <= build_parser().parse_args(["due_soon", "tables"]).as_of
        <= datetime.now()
    )


def test_report_is_written_to_output_path(source, tmp_path):
    assert (
        main(
            [
                "empty_categories",
                source,
                "--output",
                str(tmp_path / "out"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == [
        "id,name\n4,Poetry\n"
    ]


def test_published_tables_support_history_and_time_travel(source, tmp_path, capsys):
    target = str(tmp_path)
    count_query = "select concat(count(serialnumber), ' stamped') from borrows"
    assert main(["check_out", source, "--target", target, "--as-of", "2025-04-15"]) == 0
    assert main(["stamp_serials", target, "--target", target]) == 0
    for arguments, expected in [
        (["sql", target, count_query], "6 stamped"),
        (["sql", target, count_query, "--version", "1"], "1 stamped"),
        (["history", target], "check out as of 2025-04-15 00:00:00: 2 rows"),
    ]:
        capsys.readouterr()
        assert main(arguments) == 0
        assert expected in capsys.readouterr().out


def test_strict_mode_rejection_prints_error_and_exits_nonzero(source, tmp_path, capsys):
    assert (
        main(
            [
                "check_out",
                source,
                "--target",
                str(tmp_path),
                "--as-of",
                "2025-04-15",
                "--strict",
            ]
        )
        == 1
    )
    assert f"error 50002: member {TARDY}" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [["check_out", "tables"], ["high_fines", "tables", "--threshold", "much"]],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
