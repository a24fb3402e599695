"""Frequent item pair mining that avoids a full self-join within each basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardflow.operators.joins import lookup
from wardflow.sources.scratch import stage

# A basket's candidate items are hashed into slices of about this size, and a task pairs two slices at a time.
SLICE_SIZE = 256


def find_frequent_pairs(
    df: DataFrame, basket: str, item: str, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` that share at least two baskets, with their exact ``shared`` count and lift.

    This is a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). Baskets are
    ordered by size, and each item's largest basket is excluded from candidate generation. Two items that share
    two baskets still co-occur in the smaller one, so no pair is lost, while the largest basket overall and items
    that occur once generate no candidates. The excluded basket is then probed for each candidate pair.
    """
    members = stage(
        df.selectExpr(f"{basket} AS basket", f"{item} AS item").distinct(),
        "basket-members",
    )
    basket_sizes = members.groupBy("basket").agg(expr("count(*) AS size"))
    members_with_size = stage(
        lookup(members, basket_sizes, "basket", spread_by="item"), "baskets"
    )
    item_stats = stage(
        members_with_size.groupBy("item").agg(
            expr("count(*) AS baskets"), expr("max(struct(size, basket)) AS largest")
        ),
        "basket-items",
    )

    prefix_members = lookup(
        members_with_size.filter("size > 1"), item_stats, "item", spread_by="basket"
    ).filter("basket != largest.basket")
    pairs = (
        _generate_basket_pairs(prefix_members, slice_size)
        .groupBy("item_a", "item_b")
        .agg(expr("count(*) AS met"))
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        side_stats = item_stats.selectExpr(
            f"item AS item_{side}",
            f"baskets AS baskets_{side}",
            f"largest AS largest_{side}",
        )
        occurrences = members_with_size.selectExpr(f"item AS item_{side}")
        pairs = lookup(
            pairs,
            side_stats,
            f"item_{side}",
            spread_by=f"item_{other_side}",
            skew_of=occurrences,
        )

    # Only the smaller of the two excluded baskets can contain both items.
    probes = pairs.selectExpr(
        "*",
        "least(largest_a, largest_b).basket AS basket",
        "if(largest_a < largest_b, item_b, item_a) AS item",
    )
    return (
        probes.join(members_with_size, ["basket", "item"], "left")
        .withColumns(
            {
                "shared": expr("met + if(size IS NULL, 0, 1)"),
                "total": basket_sizes.selectExpr("count(*)").scalar(),
            }
        )
        .filter("shared >= 2")
        .selectExpr(
            "item_a",
            "item_b",
            "shared",
            "double(shared) * total / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def _generate_basket_pairs(members: DataFrame, slice_size: int) -> DataFrame:
    """Generate item pairs within each basket. Large baskets are tiled to spread the work across tasks."""
    return (
        members.selectExpr(
            "basket", "item", f"int(ceil(size / {slice_size})) AS slices"
        )
        .selectExpr(
            "basket",
            "item",
            "pmod(hash(item), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .groupBy(
            "basket",
            expr("least(own, other) AS low"),
            expr("greatest(own, other) AS high"),
        )
        .agg(
            expr("collect_list(if(own <= other, item, NULL)) AS lows"),
            expr("collect_list(if(own >= other, item, NULL)) AS highs"),
        )
        .selectExpr("low = high AS same_slice", "explode(lows) AS one", "highs")
        .selectExpr("same_slice", "one", "explode(highs) AS another")
        .filter("one < another OR NOT same_slice")
        .selectExpr("least(one, another) AS item_a", "greatest(one, another) AS item_b")
    )
