"""Tests for removing boilerplate lines that appear on many sites."""

import re

from sensorweave.llm.boilerplate import (
    line_occurrences,
    remove_boilerplate,
    count_sites_per_line,
)
from tests.comparing import to_tuples, sorted_rows
from tests.llm.corpus import make_documents, with_clashing_columns


def test_removes_only_lines_meeting_min_sites(splitting_spark):
    rows = [
        (1, "Accept cookies\nfirst\n\nhouse style", "en", "a"),
        (2, "second\n  Accept cookies\r\nhouse style\nAccept cookies", "en", "a"),
        (3, "Accept cookies\n\ntwo sites", "en", "b"),
        (4, "Accept cookies", "en", ""),
        (5, "house style\nAccept cookies\n\ntwo sites", "en", None),
        (6, "two sites\n\nhouse style", "en", "a"),
    ]
    cleaned = remove_boilerplate(make_documents(splitting_spark, rows), min_sites=3)
    assert sorted_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")
    ) == [
        (1, "first\n\nhouse style", 3, 1),
        (2, "second\nhouse style", 4, 2),
        (3, "\ntwo sites", 2, 1),
        (4, "", 1, 1),
        (5, "house style\n\ntwo sites", 3, 1),
        (6, "two sites\n\nhouse style", 2, 0),
    ]


def test_low_precision_sketches_apply_threshold_exactly(spark):
    site_counts = [20, *range(190, 211), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n}" for n in site_counts if site < n),
            "en",
            f"site {site}",
        )
        for site in range(900)
    ]
    result = count_sites_per_line(
        line_occurrences(make_documents(spark, rows).repartition(5), "source"),
        min_sites=200,
        sketch_bits=6,
    )
    assert sorted_rows(result.select("occurrences", "exact")) == [
        *((n, True) for n in range(200, 211)),
        (900, False),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"menu\nline {number}" for number in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "menu\nx"),
        (None, "y\nmenu"),
        *[(3, "z\nmenu")] * 2,
        (4, long_text, None, "b"),
    ]
    cleaned = remove_boilerplate(
        with_clashing_columns(make_documents(spark, rows)), min_sites=2
    )
    assert sorted_rows(cleaned.select("doc_id", "text", "n_lines")) == [
        (None, "x", 2),
        (None, "y", 2),
        (1, None, 0),
        (2, "", 0),
        (3, "z", 2),
        (3, "z", 2),
        (4, long_text.replace("menu\n", ""), 60_000),
    ]
    assert set(to_tuples(cleaned.select("key", "lines", "removed"))) == {("own",) * 3}


def test_handles_empty_input(spark):
    assert remove_boilerplate(make_documents(spark, [])).count() == 0


def test_plans_contain_no_python_udfs(spark, capsys):
    docs = make_documents(spark, [(1, "a\nb")]).repartition(2)
    for result in (
        count_sites_per_line(line_occurrences(docs, "source"), 1),
        remove_boilerplate(docs, min_sites=1),
    ):
        result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
