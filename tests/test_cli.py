"""The command-line runner lists the jobs and refuses unknown ones."""

from __future__ import annotations

import pytest

from marquee.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"avg_votes_by_genres", "daily_refresh", "stream_movie_current"} <= set(listed)
    assert not any(name.startswith("_") for name in listed)


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
