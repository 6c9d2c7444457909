"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from millrace import catalog, cli
from millrace.plans.gold.facts import ORDER_BOOK
from millrace.sources.landing import Landing
from tests.compare import get_step_outcomes


def test_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in catalog.jobs() if f"`{name}`" not in readme] == []


def test_load_and_stream_commands_write_to_specified_warehouse(
    spark, warehouse, awkward
):
    path_args = ["--landing", awkward, "--warehouse", warehouse.root]
    cli.main(["load", *path_args, "--facts", "order_book", "--load-id", "nightly"])
    assert get_step_outcomes(warehouse, "nightly")["incremental_load"][0] == "Success"
    expected_count = ORDER_BOOK.rows(Landing(spark, awkward)).count()
    assert ORDER_BOOK.table(warehouse).read().count() == expected_count
    cli.main(["stream", "failure_alerts", *path_args])
    assert not warehouse.table("job_failure_alerts").read().isEmpty()


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--landing", "anywhere"])
