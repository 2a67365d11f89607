"""Tests that the README examples run as written."""

from __future__ import annotations

import re
import shlex
from pathlib import Path

from tallywick import cli
from tallywick.plans import folder

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_python_examples_run(spark, odd_dir):
    feed, messages = folder.logs(spark, odd_dir)
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    assert examples
    for example in examples:
        exec(example, {"feed": feed, "messages": messages})


def test_cli_examples_parse_and_all_commands_are_documented():
    command_lines = re.findall(
        r"(?:-m tallywick|__main__\.py) (\w.*)", README.replace("\\\n", "")
    )
    assert command_lines
    for line in command_lines:
        cli.build_parser().parse_args(shlex.split(line))
    assert [command for command in cli.COMMANDS if command not in README] == []
