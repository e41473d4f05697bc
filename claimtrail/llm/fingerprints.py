"""SimHash fingerprints of weighted terms, and the search for similar ones in permuted tables.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007). Only built-in functions are used.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    arrays_zip,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimtrail.arguments import require_range
from claimtrail.llm.columns import let, text_or_empty, split_words
from claimtrail.llm.scratch import store

BITS = 64
# A term's weight is its count times its length, each up to a ceiling. Frequent words are short, so
# this mutes them as IDF would, yet a fingerprint doesn't depend on the rest of the corpus.
MAX_TERM_COUNT = 3
MAX_TERM_LENGTH = 16
_MAX_TABLES = 256


def fingerprint_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns and a 64-bit ``fingerprint`` of each text.

    The terms are the lower-cased words. Each votes with its weight for the bits that its hash has
    and against the others, and the fingerprint has the bits whose balance is positive.

    A tied vote gives 0, and so null and blank texts have the fingerprint 0. Long texts count in
    full. Rows that agree in ``keep``, nulls included, and in text give one row. Other columns are
    ignored, and no rows give no rows.
    """

    def with_earlier(terms: Column) -> Column:
        earlier = concat(array_repeat(lit(""), MAX_TERM_COUNT), terms)
        return arrays_zip(terms.alias("term"), earlier.alias("earlier"))

    # In sorted order, an occurrence is beyond the ceiling if it equals the term that far back.
    terms = let(sort_array(split_words(lower(text_or_empty()))), with_earlier)
    counted = col("term") != col("earlier")
    weight = when(counted, least(length("term"), lit(MAX_TERM_LENGTH))).otherwise(0)
    votes = (
        docs.select(struct(*keep).alias("row"), xxhash64("text").alias("which"), "text")
        .select("row", "which", inline(terms))
        .select("row", "which", xxhash64("term").alias("hash"), weight.alias("weight"))
    )
    # Weights add up to at most the text's length, so one sum has room for the ayes of two bits.
    # A text's votes are added up in the task that reads it; only the sums are shuffled.
    pairs = [shiftrightunsigned("hash", bit).bitwiseAND(2**32 + 1) for bit in range(32)]
    ayes = [F.sum(pair * col("weight")) for pair in pairs]
    tallies = votes.groupBy("row", "which").agg(
        array(*ayes).alias("ayes"), F.sum("weight").alias("turnout")
    )
    by_bit = concat(
        transform("ayes", lambda pair: pair.bitwiseAND(2**32 - 1)),
        transform("ayes", lambda pair: shiftright(pair, 32)),
    )
    fingerprint = aggregate(
        reverse(by_bit),
        lit(0).cast("bigint"),
        lambda bits, aye: shiftleft(bits, 1)
        + (aye > col("turnout") - aye).cast("bigint"),
    )
    return tallies.select("row.*", fingerprint.alias("fingerprint"))


def hamming_distance(one: Column, other: Column) -> Column:
    return bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, and about a half for unrelated ones."""
    return 1 - hamming_distance(one, other) / BITS


def find_neighbours(
    prints: DataFrame, radius: int = 3, *, lead_blocks: int = 3, tile_size: int = 512
) -> DataFrame:
    """Each distinct ``fingerprint`` that has any, with all ``neighbours`` within ``radius`` bits.

    The bits are cut into blocks, of which two neighbours differ in at most ``radius``. There is a
    table for each choice of ``lead_blocks`` more, permuted to the front, and neighbours share that
    prefix in at least one table. A crowded prefix is dealt into tiles of about ``tile_size``, each
    pair of which is compared separately, so nothing is missed and no task holds it whole.

    The defaults give 20 tables with prefixes of about 32 bits, which suit billions of texts; the
    result is the same for any. Null fingerprints are ignored, and copies count once.
    """
    require_range("radius", radius, 0)
    require_range("tile_size", tile_size, 1)
    prefixes = _table_prefixes(radius, lead_blocks)
    distinct = store(prints.select("fingerprint").dropna().distinct())
    entries = distinct.select(
        "fingerprint", posexplode(prefixes).alias("table", "prefix")
    )
    bucket = ["table", "prefix"]
    crowded = store(
        entries.groupBy(*bucket)
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    own, other = col("own"), col("other")
    meetings = (
        entries.join(crowded, bucket, "left")
        .fillna({"tiles": 1})
        .withColumn("own", pmod(xxhash64("fingerprint"), "tiles"))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .groupBy(
            *bucket, least(own, other).alias("low"), greatest(own, other).alias("high")
        )
        .agg(
            collect_list(when(own <= other, col("fingerprint"))).alias("lows"),
            collect_list(when(own >= other, col("fingerprint"))).alias("highs"),
        )
    )

    def matches(asking: str, asked: str) -> Column:
        def near(one: Column) -> Column:
            found = F.filter(
                asked,
                lambda candidate: hamming_distance(one, candidate).between(1, radius),
            )
            return struct(one.alias("fingerprint"), found.alias("found"))

        return F.filter(transform(asking, near), lambda match: size(match.found) > 0)

    forth = matches("lows", "highs")
    back = matches("highs", "lows")
    both = when(col("low") == col("high"), forth).otherwise(concat(forth, back))
    united = sort_array(array_distinct(flatten(collect_list("found"))))
    return (
        meetings.select(inline(both))
        .groupBy("fingerprint")
        .agg(united.alias("neighbours"))
    )


def _table_prefixes(radius: int, lead_blocks: int) -> Column:
    """The leading bits of a fingerprint in each table."""
    blocks = radius + lead_blocks
    require_range("lead_blocks", lead_blocks, 1 if radius else 2, BITS - radius)
    require_range("the number of tables", math.comb(blocks, radius), 1, _MAX_TABLES)

    def append(prefix: Column, block: tuple[int, int]) -> Column:
        start, end = block
        bits = shiftrightunsigned("fingerprint", start).bitwiseAND(
            2 ** (end - start) - 1
        )
        return shiftleft(prefix, end - start).bitwiseOR(bits)

    spans = pairwise(BITS * number // blocks for number in range(blocks + 1))
    leads = combinations(spans, lead_blocks)
    return array(*(reduce(append, lead, lit(0).cast("bigint")) for lead in leads))
