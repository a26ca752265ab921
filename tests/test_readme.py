"""Test that the README examples run successfully."""

import re
from pathlib import Path

from sensorweave import cli

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def _extract_code_blocks(language: str) -> list[str]:
    return re.findall(rf"```{language}\n(.*?)```", README, re.DOTALL)


def test_python_examples_run(spark, odd_dir, capsys):
    for example in _extract_code_blocks("python"):
        exec(example, {"spark": spark, "data_dir": odd_dir})
    assert re.search(r"North\|2025-03-08 00:00:00\| +5.0\| +2", capsys.readouterr().out)


def test_json_query_example_returns_results(spark, odd_dir, tmp_path, capsys):
    (query_json,) = _extract_code_blocks("json")
    (tmp_path / "question.json").write_text(query_json)
    cli.ask_equipment(spark, str(tmp_path / "question.json"), odd_dir)
    assert "wx:ST001" in capsys.readouterr().out
