"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage reads the output of the previous one. Its result is checkpointed as Parquet to the
cluster's shared storage, so losing an executor recomputes at most part of one stage. All stages but
the last preserve the input columns, whatever their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, regexp_count

from claimtrail.llm.columns import WORD_PATTERN, with_working_columns
from claimtrail.llm.jobs import read_table
from claimtrail.llm.language import fit_language_model, filter_by_language_score
from claimtrail.llm.mixing import mix_sources
from claimtrail.llm.near_dedup import drop_near_duplicates
from claimtrail.llm.packing import tokenize_into_pieces, pack_pieces
from claimtrail.llm.passages import remove_repeated_passages
from claimtrail.llm.scratch import Scratch, store

# Fraction of the deduplicated corpus retained by source mixing.
MIX_BUDGET = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts in unknown languages.

    Drops null texts, texts without letters and texts with a low-confidence prediction. Other rows
    pass through unchanged, including duplicates and rows with a null id or label. If no document
    is labelled, there is no training data, so only null texts and texts without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language_score(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group.

    Duplicate rows form one group, as do all null and blank texts. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 400 bytes or 50 words, and recompute ``n_chars``.

    Documents emptied by the removal are dropped. Null and short texts are kept; ids are ignored.
    """
    deduped_df = remove_repeated_passages(docs, min_bytes=400, min_words=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger sources, without replacement, to the most uniform mix for ``MIX_BUDGET``.

    Null is treated as its own source, and a null or empty text counts as one word. Duplicate rows
    and rows with null ids are sampled individually.
    """
    working_df = with_working_columns(docs, doc_id=col("doc_id"), source=col("source"))
    word_count = regexp_count("row.text", lit(WORD_PATTERN))
    mixed_df = mix_sources(
        working_df, tokens=word_count, entropy=1.0, max_epochs=1.0, budget=MIX_BUDGET
    )
    return mixed_df.select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a packed sequence.

    Every row is packed, including duplicates and rows with a null id. Null text is treated as empty.
    """
    return pack_pieces(tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", even_out_sources),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in a data folder."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
