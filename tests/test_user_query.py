"""Tests that running a user query for all tenants (libraries) matches running it per tenant."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from shelfsync.operators.user_query import UserQuery
from shelfsync.plans.steps import parameterized_query
from shelfsync.sources.catalog import open_catalog
from shelfsync.storage.tables import create_small_df
from tests.support import query_duckdb, get_executed_plan, collect_sorted_tuples

TENANTS = [201, 202, -5]
TENANT_ITEMS_SQL = "item_records JOIN organizations ON org_id = branch_id WHERE parent_org_id = :tenant_id"
QUERIES = {
    "filter": f"SELECT item_id, bib_id FROM {TENANT_ITEMS_SQL} AND record_status_at >= :since",
    "count without rows": f"SELECT count(*) AS copies FROM {TENANT_ITEMS_SQL};",
    "limit": f"SELECT item_id FROM {TENANT_ITEMS_SQL} ORDER BY item_id DESC LIMIT 3 -- the newest",
    "window": f"SELECT item_id, rank() OVER (ORDER BY item_id) AS place FROM {TENANT_ITEMS_SQL}",
    "common table": f"""
        WITH firsts AS (SELECT bib_id, min(item_id) AS first_id FROM {TENANT_ITEMS_SQL} GROUP BY bib_id)
        SELECT DISTINCT title, first_id FROM firsts JOIN bibs USING (bib_id)""",
    **{
        f"{join_type} join": f"""
            SELECT item_status FROM item_statuses {join_type} JOIN organizations
            ON org_id - 1000 = item_status AND parent_org_id = :tenant_id"""
        for join_type in ("inner", "left", "full", "semi", "anti")
    },
    "outer join of a subquery": f"""
        SELECT item_status, item_id FROM item_statuses LEFT JOIN (SELECT * FROM {TENANT_ITEMS_SQL})
        USING (item_status)""",
    "subquery": f"SELECT bib_id FROM bibs WHERE bib_id IN (SELECT bib_id FROM {TENANT_ITEMS_SQL})",
    "count with having": f"SELECT count(*) + 1 FROM {TENANT_ITEMS_SQL} HAVING count(*) < 150",
    "count of a count": f"SELECT count(*), max(n) FROM (SELECT count(*) AS n FROM {TENANT_ITEMS_SQL})",
    "joined count": f"""
        SELECT bib_id FROM bibs JOIN (SELECT count(*) AS n FROM {TENANT_ITEMS_SQL}) ON bib_id = n""",
    "union of counts": f"SELECT count(*) FROM {TENANT_ITEMS_SQL} UNION ALL SELECT count(*) FROM bibs",
    "difference": f"SELECT bib_id FROM bibs EXCEPT SELECT bib_id FROM {TENANT_ITEMS_SQL}",
    "other libraries": """
        SELECT org_id, count(*) OVER () FROM organizations WHERE parent_org_id <> :tenant_id
        ORDER BY org_id DESC LIMIT 12 OFFSET 2""",
    "two groupings": f"""
        SELECT n, count(*) FROM (SELECT count(*) AS n FROM {TENANT_ITEMS_SQL} GROUP BY bib_id)
        GROUP BY n""",
    "look-alikes": "SELECT ':tenant_id;{x}' AS t, '7'::int AS n /* :since's */, 1-:tenant_id AS m",
}


@pytest.fixture
def export(spark, awkward, tmp_path):
    def run_export(sql):
        (tmp_path / "query.sql").write_text(sql)
        query = UserQuery(
            open_catalog(spark, awkward), tmp_path / "query.sql", date(2025, 3, 10)
        )
        tenants_df = create_small_df(
            spark, [(tenant_id,) for tenant_id in 2 * TENANTS], "tenant_id bigint"
        )
        lines_df, failures = query.export(tenants_df)
        return collect_sorted_tuples(lines_df, "tenant_id", "line"), failures

    return run_export


@pytest.mark.parametrize("name", QUERIES)
def test_multi_tenant_export_matches_per_tenant_queries(export, awkward, name):
    expected = []
    for tenant_id in TENANTS:
        sql = QUERIES[name].replace(">= :since", ">= TIMESTAMP '2025-03-10'")
        sql = sql.replace(" :tenant_id", f" {tenant_id}").replace(
            "-:tenant_id", f"-({tenant_id})"
        )
        for row in query_duckdb(awkward, sql):
            values = ("" if value is None else str(value) for value in row.values())
            expected.append((tenant_id, ",".join(values)))
    assert export(QUERIES[name]) == (sorted(expected), {})


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 6 DIV (1003 - org_id) FROM organizations WHERE parent_org_id = :tenant_id",
        "SELECT 6 DIV (1003 - org_id), parent_org_id AS Tenant_Id FROM organizations ORDER BY 1",
    ],
)
def test_data_error_fails_only_affected_tenant(export, sql):
    lines, failures = export(sql)
    assert lines == [(201, "3"), (201, "6")]
    assert failures == {202: "The query failed with DIVIDE_BY_ZERO"}


def test_example_query_scans_items_once_for_all_tenants(spark, sample):
    plan = get_executed_plan(parameterized_query(spark, sample))
    assert plan.count("FileScan parquet [item_id") == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_multi_tenant_query_matches_per_tenant_query_with_single_scan(
    spark, awkward, tmp_path
):
    queries = {
        "one": """SELECT item_id FROM item_records WHERE branch_id IN
            (SELECT org_id FROM organizations WHERE parent_org_id = :tenant_id)""",
        "all": """SELECT item_id, parent_org_id AS tenant_id
            FROM item_records JOIN organizations ON org_id = branch_id""",
    }
    for name, sql in queries.items():
        (tmp_path / name).write_text(sql)
    per_tenant_df, multi_tenant_df = (
        parameterized_query(spark, awkward, query_file=tmp_path / n) for n in queries
    )
    assert multi_tenant_df.columns == per_tenant_df.columns and collect_sorted_tuples(
        multi_tenant_df
    ) == collect_sorted_tuples(per_tenant_df)
    assert get_executed_plan(multi_tenant_df).count("FileScan parquet [item_id") == 1


def test_query_drops_temp_views_and_cannot_read_library_settings(spark, export):
    export(QUERIES["filter"])
    assert spark.catalog.listTables() == []
    with pytest.raises(AnalysisException):
        export("SELECT sftp_password FROM library_settings")
