"""Greedy set cover: rank holders by the number of uncovered elements each one adds."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, arrays_overlap, explode, expr

from shelfsync.operators.overlap import collect_holder_sets
from shelfsync.storage.scratch import materialize

SHORTLIST_SIZE = 14


class SetCoverPick(NamedTuple):
    """A selected holder with its total element count and its marginal gain over earlier picks."""

    holder: int
    owned: int
    gained: int


def greedy_set_cover(
    holdings: DataFrame, thing: str, holder: str, shortlist_size: int = SHORTLIST_SIZE
) -> list[SetCoverPick]:
    """Rank all holders by repeatedly picking the largest marginal gain, breaking ties by lowest ID.

    Each pass over the data yields several picks. It counts uncovered elements per holder and per
    combination of the top-ranked holders, which gives at most ``2 ** shortlist_size`` combination
    counts. These keep the shortlisted holders' gains exact between picks. The other holders' gains
    can only decrease, so another pass is needed only when one of them ranks first.
    """
    holder_sets = materialize(
        collect_holder_sets(holdings, thing, holder).groupBy("members").count(),
        "holders",
    )
    owned_counts, _ = _count_uncovered(holder_sets, chosen=[], shortlist=[])
    gains, picks = dict(owned_counts), []

    def rank_by_gain() -> list[int]:
        return sorted(gains, key=lambda member: (-gains[member], member))

    while any(gains.values()):
        shortlist = rank_by_gain()[:shortlist_size]
        new_gains, combinations = _count_uncovered(
            holder_sets, [pick.holder for pick in picks], shortlist
        )
        gains = {member: new_gains[member] for member in gains}
        while gains and (best := rank_by_gain()[0]) in shortlist:
            picks.append(SetCoverPick(best, owned_counts[best], gains.pop(best)))
            for members in [members for members in combinations if best in members]:
                covered_count = combinations.pop(members)
                for member in members - {best}:
                    gains[member] -= covered_count
    return picks + [
        SetCoverPick(member, owned_counts[member], 0) for member in rank_by_gain()
    ]


def _count_uncovered(
    holder_sets: DataFrame, chosen: Sequence[int], shortlist: Sequence[int]
) -> tuple[Counter[int], dict[frozenset[int], int]]:
    """Count the elements that no chosen holder covers, per holder and per shortlist combination."""
    uncovered = holder_sets.filter(~arrays_overlap("members", _id_array(chosen)))
    per_holder = uncovered.select(explode("members").alias("holder"), "count")
    per_combination = uncovered.select(
        array_intersect("members", _id_array(shortlist)).alias("combination"), "count"
    )
    totals = (
        per_holder.unionByName(per_combination, allowMissingColumns=True)
        .groupBy("holder", "combination")
        .agg(F.sum("count").alias("things"))
        .collect()
    )
    return (
        Counter({row.holder: row.things for row in totals if row.holder is not None}),
        {frozenset(row.combination): row.things for row in totals if row.combination},
    )


def _id_array(ids: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, ids))})").cast("array<bigint>")
