"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from ledgerfold.banking.feeds import FEEDS
from ledgerfold.banking.settings import Settings
from ledgerfold.plans.registry import JOBS
from tests.support import to_multiset

ROOT = Path(__file__).parents[1]


def test_readme_example_produces_documented_output(spark):
    example = re.search(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text("utf-8"), re.DOTALL
    )[1]
    example_globals = {"spark": spark}

    exec(example, example_globals)

    assert to_multiset(example_globals["prices"]) == to_multiset([("tea", 3, 35)])
    assert example_globals["history"].count() == 3


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs" / "jobs.md").read_text("utf-8"), re.MULTILINE
    )

    assert set(JOBS) <= set(documented_jobs)


def test_example_settings_include_every_feed():
    assert list(Settings.from_file(ROOT / "examples" / "settings.json").sources) == [
        feed.name for feed in FEEDS
    ]
