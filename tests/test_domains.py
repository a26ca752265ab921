"""Tests for domains declared in JSON."""

import json

import pytest

from sensorweave import queries
from sensorweave.plans.retail.orders import DOMAIN_FILE, QUESTION_FILE
from sensorweave.series.domains import Domain, run_query_from_files, read_json
from tests.comparing import assert_same_rows


def test_result_is_unchanged_with_full_iris_and_no_uniqueness_hints(
    spark, odd_dir, tmp_path
):
    domain_config = json.loads(
        DOMAIN_FILE.read_text().replace("shop:", "http://example.org/shop/")
    )
    for mapping in (*domain_config["mappings"], *domain_config["series"]):
        mapping.pop("keys" if "keys" in mapping else "unique")
    (tmp_path / "domain.json").write_text(json.dumps(domain_config))
    result_df = run_query_from_files(
        spark, tmp_path / "domain.json", QUESTION_FILE, odd_dir
    )
    assert_same_rows(result_df, queries.declared_domain_report(spark, odd_dir))


def test_computed_resources_share_one_scan(spark, odd_dir, explain):
    assert (
        explain(queries.declared_domain_report(spark, odd_dir)).count(
            "lineitem.parquet"
        )
        == 1
    )


@pytest.mark.parametrize("emptied", ["templates", "resources"])
def test_rejects_undeclared_names(emptied):
    with pytest.raises(ValueError, match="used but not declared"):
        Domain.from_json(read_json(DOMAIN_FILE) | {emptied: {}})
