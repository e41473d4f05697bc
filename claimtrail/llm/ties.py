"""Salt row hashes to avoid skew from heavily duplicated ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from claimtrail.llm.scratch import store
from claimtrail.operators.skew import number_rows

# Up to this many rows with the same id can share a hash without overloading a task.
LARGE_TIE_THRESHOLD = 1000


def spread_ties(rows: DataFrame, draw: str, doc_id: str = "doc_id") -> DataFrame:
    """Salt the hash column ``draw`` for ids with more than ``LARGE_TIE_THRESHOLD`` rows.

    The hash must include ``doc_id``, and null counts as an id. Rows of a skewed id that share a
    hash are numbered in parallel, then rehashed with their row numbers. Which row gets which value
    is arbitrary, but the set of values is independent of partitioning. Other rows are unchanged,
    and only the id column is read if no id is skewed.
    """
    keyed_df = rows.withColumn("_id", xxhash64(doc_id))
    skewed_ids = store(
        keyed_df.groupBy("_id").count().filter(col("count") > LARGE_TIE_THRESHOLD)
    )
    if skewed_ids.isEmpty():
        return rows
    # Materialize the generated row ids so they stay stable across task retries.
    row_id = monotonically_increasing_id()
    skewed_df = store(
        keyed_df.join(skewed_ids, "_id", "left_semi").withColumn("_serial", row_id)
    )
    numbered_df = number_rows(skewed_df, [draw], "_serial", "_copy")
    salted_df = numbered_df.withColumn(draw, xxhash64(draw, "_copy")).select(
        *rows.columns
    )
    return (
        keyed_df.join(skewed_ids, "_id", "left_anti")
        .select(*rows.columns)
        .union(salted_df)
    )
