"""Tests for the usage examples in the package README."""

import re
from pathlib import Path

from sensorweave import llm
from sensorweave.llm import __main__ as command_line
from tests.comparing import to_tuples
from tests.llm.corpus import make_documents


def test_readme_python_example_runs(spark):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"docs": make_documents(spark, [(1, "the cat")])}
    exec(example, namespace)
    assert to_tuples(namespace["tokens"].select("doc_id", "n_tokens")) == [
        (1, 2),
        (1, 2),
    ]


def test_query_runs_from_cli(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda: spark)
    command_line.main(["closest_embeddings", sample_dir, str(tmp_path / "hits")])
    assert spark.read.parquet(str(tmp_path / "hits")).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
