"""Tests for corpus queries that have a SQL equivalent or must run without Python UDFs."""

import re

import duckdb
import pytest

from filingdesk.llm import queries
from filingdesk.llm.tables import SCHEMAS
from filingdesk.statements import load_statement
from tests.support.compare import assert_same_rows, to_records
from tests.support.plans import plan_text, recorded_plans


@pytest.mark.parametrize(
    "name", ["chat_perspectives", "embedding_duplicates", "archived_pages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(to_records(actual), to_records(expected))


@pytest.mark.parametrize(
    "name", ["chat_perspectives", "benchmark_contamination", "url_verdicts"]
)
def test_query_plan_has_no_python_udfs_or_cartesian_joins(spark, sample_dir, name):
    with recorded_plans() as plans:
        plans.append(plan_text(getattr(queries, name)(spark, sample_dir)))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
