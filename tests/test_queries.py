"""Tests that compare each deterministic query with its SQL equivalent."""

import pytest

from tests.awkward import write_with_edge_case_rows
from tests.support import assert_matches_sql
from tillhouse.queries import (
    ingest,
    ingest_sql,
    layers,
    quality,
)


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    return write_with_edge_case_rows(sample_dir, tmp_path_factory.mktemp("tables"))


def test_published_fields_match_reference_sql(spark, data_dir):
    published_df = ingest.publish_transactions(spark, data_dir)
    assert_matches_sql(
        published_df.drop("value"), ingest_sql.PUBLISHED_FIELDS, data_dir
    )
