"""Dividing documents into shards of near-equal bytes and similar metadata, with a k-d tree.

Each node is split along its widest dimension at the byte-weighted median, until the leaves are
down to the target. All nodes of one depth are split together: their medians are narrowed down by
histograms over all rows, so no task ever holds a node. Only built-in functions are used.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from claimtrail.arguments import require_range
from claimtrail.llm.columns import (
    with_working_columns,
    array_literal,
    int_divide,
    text_or_empty,
)
from claimtrail.llm.scratch import Scratch, store
from claimtrail.llm.ties import spread_ties
from claimtrail.operators.skew import number_rows

# The tree, and 16 histogram bins for each node of one depth, are all that is ever collected.
MAX_SHARDS = 1 << 17
_MIN_BINS = 16
_BINS_PER_PASS = 1 << 12
# As shares of a shard: how exact a cut must be, and how heavy a group may be and still stay whole.
_CUT_TOLERANCE = 0.001
_GROUP_TOLERANCE = 0.05
# A sort key holds a coordinate, then hashes of the group and of the row that break its ties.
_COORDINATE_BITS = 22
_GROUP_BITS = 24
_ROW_BITS = 16
_MAX_SORT_KEY = 2 ** (_COORDINATE_BITS + _GROUP_BITS + _ROW_BITS) - 1


def document_bytes() -> Column:
    """The UTF-8 bytes of a text and its separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int = 1 << 31,
    shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` there: gapless from 0, in a shuffled order.

    Leaves get at most about ``target_bytes``, unless ``shards`` asks for a number of them. Rows
    weigh ``size``, by default ``document_bytes``. Numeric ``dimensions`` are scaled to their
    range; others are categories, laid out by hash. Rows that tie at a cut are divided by hash, so
    a value that holds much of the corpus spreads over as many shards as it needs.

    Rows with an equal ``group`` lie at the least of their coordinates and share a shard. A group
    is cut only if it outweighs both the largest row and a twentieth of a shard.

    Null, NaN and infinite coordinates come before all others. A null text weighs 1 like an empty
    one, and so does a null size. A very long text stays whole, at the cost of balance. Rows that
    agree in ``doc_id`` (or its being null), size and dimensions share a shard, each in its own
    slot, unless over ``ties.CROWD`` rows have that id. Shards may be empty if rows are few, and no
    rows give no rows.
    """
    require_range("target_bytes", target_bytes, 1)
    require_range("the number of dimensions", len(dimensions), 1)
    weight = greatest(document_bytes() if size is None else size.cast("bigint"), lit(1))
    place = array(*(_coordinate(docs, dimension) for dimension in dimensions))
    own = xxhash64("doc_id", weight, place)
    family = own if group is None else xxhash64(group)
    rows = with_working_columns(
        docs, ("shard", "slot"), weight=weight, place=place, own=own, family=family
    )
    rows = spread_ties(rows, "own", "row.doc_id")

    with Scratch() as scratch:
        points = scratch.store(rows.drop("row"))
        axes = [col("place")[axis] for axis in range(len(dimensions))]
        total, heaviest, *ranges = points.agg(
            coalesce(F.sum("weight"), lit(1)),
            coalesce(F.max("weight"), lit(1)),
            *(array(F.min(axis), F.max(axis)) for axis in axes),
        ).first()
        shards = math.ceil(total / target_bytes) if shards is None else shards
        require_range("the number of shards", shards, 1, MAX_SHARDS)
        if group is None:
            points, rows = (
                some.withColumn("part", col("own")) for some in (points, rows)
            )
        else:
            groups = store(
                _summarize_groups(
                    points, max(heaviest, _GROUP_TOLERANCE * total / shards)
                )
            )
            points, rows = scratch.store(
                _colocate_groups(points, groups)
            ), _colocate_groups(rows, groups)
        points, rows = _scale_to_grid(points, ranges), _scale_to_grid(rows, ranges)

        # A node's number is its position in ``leaves``, which says how many shards it must make.
        leaves, tree = [shards], []
        while max(leaves) > 1:
            at_nodes = points.withColumn("node", _traverse_tree(tree))
            tree.append(
                _split_leaves(
                    at_nodes, leaves, len(axes), _CUT_TOLERANCE * total / shards
                )
            )
            leaves = [
                half for count in leaves for half in (count - count // 2, count // 2)
            ]

    shard = array_literal(list(accumulate(leaves, initial=0)), "int")[
        _traverse_tree(tree)
    ]
    placed = rows.select("row", "own", shard.alias("shard"))
    return number_rows(placed, ["shard"], "own", "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, one Parquet file per shard."""
    in_order = assigned.repartition("shard").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(folder)


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        number = value.cast("double")
        return when(F.abs(number) < math.inf, number)
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _summarize_groups(points: DataFrame, limit: float) -> DataFrame:
    """The place of each group of several rows, and whether it is too heavy to stay whole."""
    return (
        points.groupBy("family")
        .agg(
            F.count("*").alias("members"),
            F.min("place").alias("home"),
            (F.sum("weight") > limit).alias("heavy"),
        )
        .filter(col("members") > 1)
        .drop("members")
    )


def _colocate_groups(points: DataFrame, groups: DataFrame) -> DataFrame:
    part = when(col("heavy"), col("own")).otherwise(col("family"))
    joined = points.join(groups, "family", "left")
    moved = joined.withColumns({"place": coalesce("home", "place"), "part": part})
    return moved.drop("home", "heavy")


def _scale_to_grid(points: DataFrame, ranges: list[list[float]]) -> DataFrame:
    """Scale all dimensions to the same grid, on which 0 stands for null."""
    steps = []
    for axis, (low, high) in enumerate(ranges):
        share = (col("place")[axis] - low) / (1 if low == high else high - low)
        step = (share * (2**_COORDINATE_BITS - 2)).try_cast("bigint") + 1
        steps.append(coalesce(step, lit(0)))
    return points.withColumn("place", array(*steps))


def _sort_key(axis: Column, seed: Column) -> Column:
    key = col("place")[axis]
    for column, bits in (("family", _GROUP_BITS), ("part", _ROW_BITS)):
        tie = xxhash64(column, lit(bits), seed)
        key = shiftleft(key, bits) + shiftrightunsigned(tie, 64 - bits)
    return key


def _traverse_tree(tree: list[dict]) -> Column:
    """The node at which a row ends up. A fold keeps the plan's size the same at any depth."""

    def step(node: Column, level: Column) -> Column:
        beyond = _sort_key(level["axes"][node], level["seed"]) > level["cuts"][node]
        return node * 2 + beyond.cast("int")

    levels = array_literal(
        tree, "struct<seed: int, axes: array<int>, cuts: array<bigint>>"
    )
    return aggregate(levels, lit(0), step)


def _split_leaves(
    points: DataFrame, leaves: list[int], dimensions: int, tolerance: float
) -> dict:
    """The next level of the tree: the axis and the cut of every node."""
    place, seed = col("place"), len(leaves)
    widths = array(
        *(F.max(place[axis]) - F.min(place[axis]) for axis in range(dimensions))
    )
    axes, goals = [0] * len(leaves), {}
    for node, weight, width in (
        points.groupBy("node").agg(F.sum("weight"), widths).collect()
    ):
        if (count := leaves[node]) > 1:
            axes[node] = width.index(max(width))
            goals[node] = weight * (count - count // 2) / count
    key = _sort_key(array_literal(axes, "int")[col("node")], lit(seed))
    keyed = points.select("node", "weight", key.alias("key"))
    cuts = _weighted_cuts(keyed, len(leaves), goals, tolerance)
    return {"seed": seed, "axes": axes, "cuts": cuts}


def _weighted_cuts(
    keyed: DataFrame, nodes: int, goals: dict[int, float], tolerance: float
) -> list[int]:
    """For each node, the key up to which its rows weigh as nearly as can be its goal."""
    cuts = [_MAX_SORT_KEY] * nodes
    searches = {node: (0, _MAX_SORT_KEY, goal) for node, goal in goals.items()}
    while searches:
        bins = max(_BINS_PER_PASS // len(searches), _MIN_BINS)
        bounds = [
            searches[node][:2] if node in searches else None for node in range(nodes)
        ]
        bound = array_literal(bounds, "array<bigint>")[col("node")]
        step = int_divide(bound[1] - bound[0], bins) + 1
        key = col("key")
        # A filter here would be pushed down and descend the tree again for each mention of a node.
        within = when(key.between(bound[0], bound[1]), int_divide(key - bound[0], step))
        totals = keyed.groupBy("node", within).agg(
            F.min(key), F.max(key), F.sum("weight")
        )
        histogram = sorted(row for row in totals.collect() if row[1] is not None)
        narrowed = {}
        for node, its_bins in groupby(histogram, itemgetter(0)):
            missing = searches[node][2]
            for _, _, low, high, weight in its_bins:
                if weight >= missing:
                    break
                missing -= weight
            if low == high or weight <= tolerance:
                cuts[node] = high if 2 * missing >= weight else low - 1
            else:
                narrowed[node] = (low, high, missing)
        searches = narrowed
    return cuts
