"""Test approximate aggregations against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfsync.plans.estimates import (
    approx_busiest_items,
    approx_distinct_holdings,
    approx_holdings_overlap,
    approx_load_delay_quantiles,
    combine_title_sketches,
)
from shelfsync.specs import build_spec_sql
from shelfsync.storage.tables import read_table
from tests.support import FINAL, query_duckdb, collect_sorted_tuples, write_catalog


@pytest.fixture(scope="module")
def large(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def wide_branches(tmp_path_factory):
    """Build branches whose title sets exceed sketch capacity, from near-identical to disjoint."""
    rng, bibs = random.Random(0), range(80_000)
    branch_titles = [
        bibs[:60_000],
        bibs[1000:60_000],
        bibs[55_000:],
        rng.sample(bibs, 900),
        [7],
    ]
    copies = [
        (bib, branch) for branch, titles in enumerate(branch_titles) for bib in titles
    ]
    return write_catalog(
        tmp_path_factory.mktemp("branches"),
        organizations=[
            (branch, 101 + branch % 2) for branch in range(len(branch_titles))
        ],
        bibs=[(bib,) for bib in bibs],
        item_records=[
            (item_id, *copy, 1, FINAL, False) for item_id, copy in enumerate(copies)
        ],
    )


def held_copies(source):
    rows = query_duckdb(
        source,
        f"SELECT tenant_id, branch_id, bib_id FROM ({build_spec_sql('held_copies')})",
    )
    return [tuple(row.values()) for row in rows]


@pytest.mark.parametrize("tables", ["awkward", "wide_branches"])
def test_approx_distinct_titles_within_tolerance_at_every_rollup_level(
    request, spark, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    bibs_by_group = defaultdict(list)
    for tenant, branch, bib in held_copies(source):
        for group in [
            ("branch", tenant, branch),
            ("tenant", tenant, None),
            ("all", None, None),
        ]:
            bibs_by_group[group].append(bib)
    estimates = collect_sorted_tuples(
        approx_distinct_holdings(spark, source, output_dir=tmp_path)
    )
    assert len(estimates) == len(bibs_by_group)
    for *group, copy_count, title_count in estimates:
        bibs = bibs_by_group[tuple(group)]
        assert copy_count == len(bibs)
        assert title_count == pytest.approx(len(set(bibs)), rel=0.05, abs=3)
    assert (
        collect_sorted_tuples(combine_title_sketches(read_table(spark, tmp_path)))
        == estimates
    )


@pytest.mark.parametrize("tables", ["awkward", "wide_branches"])
def test_approx_jaccard_within_tolerance_for_every_branch_pair(request, spark, tables):
    source = request.getfixturevalue(tables)
    titles = defaultdict(set)
    for _, branch, bib in held_copies(source):
        titles[branch].add(bib)
    estimates = collect_sorted_tuples(approx_holdings_overlap(spark, source))
    assert [row[:2] for row in estimates] == list(combinations(sorted(titles), 2))
    for a, b, size_a, size_b, estimate in estimates:
        jaccard = len(titles[a] & titles[b]) / len(titles[a] | titles[b])
        assert (size_a, size_b) == (len(titles[a]), len(titles[b]))
        assert 0 <= estimate <= 1
        assert abs(estimate - jaccard) <= min(0.005 + jaccard / 10, 0.05)


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_approx_delay_quantiles_within_rank_error(request, spark, tables):
    source = request.getfixturevalue(tables)
    exact = query_duckdb(
        source,
        """SELECT parent_org_id, list_sort(list((epoch_us(loaded_at) - epoch_us(changed_at)) / 1e6))
        FROM (SELECT DISTINCT * FROM item_history) LEFT JOIN organizations ON org_id = branch_id
        WHERE changed_at IS NOT NULL GROUP BY ALL""",
    )
    delays_by_tenant = dict(row.values() for row in exact)
    estimates = collect_sorted_tuples(approx_load_delay_quantiles(spark, source))
    assert len(estimates) == 4 * len(delays_by_tenant)
    for tenant, percentile, count, delay in estimates:
        delays = delays_by_tenant[tenant]
        tolerance = 0.002 * count + 1
        min_rank = bisect_left(delays, delay) + 1
        max_rank = bisect_right(delays, delay)
        assert count == len(delays) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_reports_heavy_hitters_and_excludes_infrequent_items(request, spark, tables):
    source = request.getfixturevalue(tables)
    exact = query_duckdb(
        source,
        """SELECT parent_org_id AS tenant, item_id, count(*) AS events
        FROM item_history JOIN organizations ON org_id = branch_id
        WHERE item_id IS NOT NULL AND parent_org_id IS NOT NULL GROUP BY ALL""",
    )
    event_counts, tenant_totals = {}, Counter()
    for row in exact:
        event_counts[row["tenant"], row["item_id"]] = row["events"]
        tenant_totals[row["tenant"]] += row["events"]
    reported = collect_sorted_tuples(approx_busiest_items(spark, source))
    heavy_hitters = {
        key
        for key, count in event_counts.items()
        if 100 * count >= tenant_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in reported}
    for tenant, item_id, total, estimate in reported:
        assert total == tenant_totals[tenant]
        assert event_counts[tenant, item_id] >= 0.005 * total
        assert abs(estimate - event_counts[tenant, item_id]) <= 0.005 * total
