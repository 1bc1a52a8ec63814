"""Tests that the documentation stays in sync with the code."""

import re
import shlex
from pathlib import Path

from tallyhouse.cli import build_parser
from tallyhouse.plans.catalogue import get_queries_by_name
from tallyhouse.reports.changes import decode_changes
from tallyhouse.reports.ledger import NET, REPORT_KEY, totals
from tallyhouse.reports.statements import with_statement
from tests.helpers import topic

ROOT = Path(__file__).resolve().parents[1]


def extract_code_blocks(doc_path: str, language: str) -> list[str]:
    return re.findall(
        rf"```{language}\n(.*?)\n```", (ROOT / doc_path).read_text(), re.DOTALL
    )


def test_all_named_queries_are_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert documented == list(get_queries_by_name())


def test_readme_commands_parse():
    script = "\n".join(extract_code_blocks("README.md", "sh")).replace("\\\n", "")
    commands = re.findall(r"^tallyhouse (\w.*)", script, re.MULTILINE)
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command))


def test_readme_example_runs(spark, awkward_dir, capsys):
    (example,) = extract_code_blocks("README.md", "python")
    exec(example, {"spark": spark, "data_dir": awkward_dir})
    assert "tombstone" in capsys.readouterr().out


def test_example_message_produces_documented_statement(spark):
    (message,), (statement,) = (
        extract_code_blocks("docs/inputs.md", language) for language in ("json", "sql")
    )
    report = totals(
        NET.entries(decode_changes(topic(spark, message.encode()))), *REPORT_KEY
    )
    assert with_statement(report).first().statement == f"{statement} "
