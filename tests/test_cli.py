import shutil

import pytest

from studymart import cli
from studymart.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(monkeypatch, spark):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture(scope="module")
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_list_command_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
