"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
import shlex
from pathlib import Path

from tallymart.cli import build_parser
from tallymart.jobs import JOBS, STREAMING_JOBS

ROOT = Path(__file__).parents[1]


def test_every_job_is_documented():
    documented_names = set(
        re.findall(r"`(\w+)`", (ROOT / "docs/jobs.md").read_text(encoding="utf-8"))
    )
    assert {job.__name__ for job in JOBS} | {
        job.name for job in STREAMING_JOBS
    } <= documented_names


def test_readme_commands_parse():
    readme = (ROOT / "README.md").read_text(encoding="utf-8").replace("\\\n", "")
    commands = re.findall(r"^python -m tallymart (.*)", readme, re.MULTILINE)
    assert commands and all(
        build_parser().parse_args(shlex.split(line)) for line in commands
    )
