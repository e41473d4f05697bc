"""Temperature-based source mixing: weights are proportional to a power of each source's token share.

An exponent of 1 preserves the corpus proportions, and 0 weights all sources equally. Both the
entropy of the weights and the epoch count of the smallest source decrease as the exponent grows,
so it can be found by bisection. The weights are then converted to token quotas, which each source
fills from its blocks, reshuffled every epoch. Only built-in functions are used and sources are
never collected to the driver, so any number of sources is supported.
"""

import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from claimtrail.arguments import require_range
from claimtrail.llm.columns import WORD_PATTERN, with_working_columns, text_or_empty
from claimtrail.llm.scratch import Scratch, store
from claimtrail.llm.ties import spread_ties

OUTPUT_COLUMNS = ("n_tokens", "epoch", "position", "weight", "exponent")
_MIN_BLOCKS = 64
# Each of the four passes over the sources covers five bisection steps.
_STEPS_PER_PASS, _PASSES = 5, 4


def source_weights(
    source_sizes: DataFrame,
    *,
    entropy: float = 0.95,
    max_epochs: float = 4.0,
    budget: float = 1.0,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota``, given one row per source with ``tokens`` > 0.

    Weights are flattened until their entropy reaches ``entropy`` times that of uniform weights, or
    until a source would exceed ``max_epochs``, whichever comes first. A corpus that already meets
    the entropy target keeps its proportions. Quotas sum to ``budget`` times the total token count.
    """
    require_range("entropy", entropy, 0, 1)
    require_range("budget", budget, 1e-12, max_epochs)
    tokens = col("tokens")
    n_sources, total_tokens, min_tokens = source_sizes.agg(
        count("*"), F.sum(tokens), F.min(tokens)
    ).first()
    low, high, normalizer = 0.0, 1.0, total_tokens or 1

    def meets_constraints(candidate: tuple[float, float, float]) -> bool:
        exponent, normalizer, moment = candidate
        entropy_ratio = (
            math.log(normalizer) - exponent * moment / normalizer
        ) / math.log(n_sources)
        epochs = budget * total_tokens * min_tokens ** (exponent - 1) / normalizer
        return entropy_ratio <= entropy + 1e-12 and epochs <= max_epochs

    for _ in range(_PASSES if n_sources > 1 else 0):
        step = (high - low) / 2**_STEPS_PER_PASS
        exponents = lit([low + step * n for n in range(2**_STEPS_PER_PASS + 1)])
        raw_weight = F.pow(tokens, "exponent")
        candidates = sorted(
            source_sizes.select(tokens, explode(exponents).alias("exponent"))
            .groupBy("exponent")
            .agg(F.sum(raw_weight), F.sum(raw_weight * log(tokens)))
            .collect()
        )
        high, normalizer, _ = candidates[
            bisect_left(candidates[:-1], True, key=meets_constraints)
        ]
        if high == low or not meets_constraints(candidates[-1]):
            break
        low = high - step

    weight = F.pow(tokens, high) / normalizer
    quota = least(weight * budget * lit(total_tokens), tokens * max_epochs)
    return source_sizes.withColumns(
        {
            "exponent": lit(high),
            "weight": weight,
            "quota": F.round(quota).cast("bigint"),
        }
    )


def mix_sources(
    docs: DataFrame,
    *,
    tokens: Column | None = None,
    block_documents: int = 50_000,
    seed: int = 0,
    **weight_options: float,
) -> DataFrame:
    """Return one row per document occurrence in the mix defined by ``source_weights``.

    ``weight_options`` are passed to that function. Adds ``n_tokens`` (``tokens``, defaulting to the
    word count), a zero-based ``epoch``, the source's ``weight``, the ``exponent`` and a
    ``position`` from 0 to 1. When sorted by position, any contiguous range of the mix follows the
    target weights. Each source meets its quota to within half a document, and uses all of its
    documents before repeating any.

    Documents are hashed into blocks of at most about ``block_documents``, regardless of source size
    or duplicate ids. Null is treated as a separate source. Null or empty texts count as one token,
    and long texts are never split. Duplicate rows and rows with null or duplicate ids are treated
    as separate documents. Empty input produces empty output.
    """
    require_range("block_documents", block_documents, 1)
    token_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    n_blocks = max(math.ceil(docs.count() / block_documents), _MIN_BLOCKS)
    rows = (
        with_working_columns(
            docs,
            OUTPUT_COLUMNS,
            source=struct("source"),
            n_tokens=greatest(token_count.cast("bigint"), lit(1)),
        )
        .withColumn("draw", xxhash64(lit(seed), "row.doc_id", "n_tokens"))
        .transform(spread_ties, "draw", "row.doc_id")
        # Make the block non-nullable, or the join adds a null filter that recomputes token counts.
        .withColumn("block", coalesce(pmod("draw", n_blocks), lit(0)))
    )
    block_keys = ["source", "block"]
    with Scratch() as scratch:
        block_sizes = scratch.store(
            rows.groupBy(*block_keys).agg(F.sum("n_tokens").alias("size"))
        )
        source_sizes = scratch.store(
            block_sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
        )
        schedule = store(
            _schedule_blocks(
                block_sizes.join(
                    source_weights(source_sizes, **weight_options), "source"
                ),
                seed,
            )
        )

    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    return (
        rows.withColumn("middle", midpoint)
        .join(schedule, block_keys)
        .withColumn("position", (col("before") + col("middle")) / col("quota"))
        .filter(col("position") < 1)
        .select("row.*", *OUTPUT_COLUMNS)
    )


def _schedule_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) whose token offset, ``before``, is within its source's quota."""
    epochs = sequence(lit(0), floor(col("quota") / col("tokens")).cast("int"))
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    offset = (
        col("epoch") * col("tokens") + F.sum("size").over(epoch_window) - col("size")
    )
    return (
        blocks.withColumn("epoch", explode(epochs))
        .withColumn("before", offset)
        .filter(col("before") < col("quota"))
        .drop("size", "tokens")
    )
