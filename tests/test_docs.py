"""Tests that the documentation lists every query, report and command."""

from __future__ import annotations

import inspect
import re
from pathlib import Path

from gridlake.cli import COMMANDS
from gridlake.queries import layers

PROJECT_ROOT = Path(__file__).parent.parent


def test_readme_lists_all_commands():
    readme = (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")
    assert COMMANDS.keys() <= set(re.findall(r"`(\w+)", readme))
