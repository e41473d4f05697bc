"""The text operators as jobs over ``documents.parquet`` in a data folder.

Each job reports on every document, with digests in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    lit,
    log,
    octet_length,
    regexp_count,
    sha2,
    size,
    xxhash64,
)

from claimtrail.llm import quality
from claimtrail.llm.columns import WORD_PATTERN, as_hex, text_hash, text_or_empty
from claimtrail.llm.language import fit_language_model, identify_languages
from claimtrail.llm.mixing import mix_sources
from claimtrail.llm.near_dedup import group_near_duplicates
from claimtrail.llm.packing import tokenize_into_pieces, pack_pieces
from claimtrail.llm.passages import find_repeated_words, mark_repeated_passages
from claimtrail.llm.scratch import store
from claimtrail.llm.sharding import assign_shards, document_bytes
from claimtrail.llm.token_shards import scan_token_shards, write_token_shards
from claimtrail.llm.tokens import Vocabulary
from claimtrail.sources.workspace import Workspace


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir)
    groups = group_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 400, min_words: int = 50
) -> DataFrame:
    """Measure the duplicated text in each document and hash the text left after removing it.

    Only repeats of at least ``min_bytes`` count as removed. ``n_repeated_words`` counts the words
    in repeats of at least ``min_words``, which may be shorter than ``min_bytes``.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            spans_col, zero, lambda total, span: total + span.end - span.start
        )

    docs = read_table(spark, data_dir).select("doc_id", "text")
    word_stats = find_repeated_words(docs, min_words=min_words).select(
        "text_key", sum_span_lengths("word_spans").alias("n_repeated_words")
    )
    byte_stats = mark_repeated_passages(docs, min_bytes=min_bytes).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        sum_span_lengths("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        text_hash(text_or_empty()).alias("text_key"),
    )
    joined = byte_stats.join(word_stats.hint("merge"), "text_key", "left")
    return joined.drop("text_key").fillna({"n_repeated_words": 0})


def shard_assignment(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign documents to byte-balanced shards by language, source and length.

    Identical texts share a shard. ``law`` names the balancing metric. ``grown_shard`` is null
    because adding a shard rebuilds the partition tree.
    """
    manifest = store(
        read_table(spark, data_dir).select(
            "doc_id",
            "lang",
            "source",
            document_bytes().alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            xxhash64(text_or_empty()).alias("text_hash"),
        )
    )
    dimensions = ["lang", "source", log("size")]
    assigned = assign_shards(
        manifest, dimensions, shards=shards, size=col("size"), group=col("text_hash")
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def training_order(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer: str | None = None,
    sequence_length: int = 2048,
    key: int = 0,
) -> DataFrame:
    """Write the corpus to ``folder`` as shuffled token shards and return the sequences read back.

    If ``folder`` is omitted, a new one is created in the shared folder and is not cleaned up.
    """
    folder = folder or Workspace.scratch(spark).folder("token_shards")
    write_token_shards(
        read_table(spark, data_dir),
        folder,
        vocabulary=Vocabulary(tokenizer),
        sequence_length=sequence_length,
        key=key,
    )
    return (
        scan_token_shards(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 1024,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all document pieces into training sequences of ``capacity`` tokens."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir), capacity, vocabulary=Vocabulary(tokenizer)
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    entropy: float = 0.95,
    max_epochs: float = 4.0,
    budget: float = 1.0,
) -> DataFrame:
    """Rebalance the sources and return each document occurrence with its position in the mix."""
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    sizes = store(
        read_table(spark, data_dir).select(
            "doc_id", "source", n_words.alias("n_tokens")
        )
    )
    return mix_sources(
        sizes,
        tokens=col("n_tokens"),
        entropy=entropy,
        max_epochs=max_epochs,
        budget=budget,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the standard quality policy."""
    return quality.apply_policy(
        quality.build_ledger(read_table(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


_FAILURES_SQL = " + ".join(
    f"({quality.RULES[rule]})::BIGINT * {bit}"
    for rule, bit in quality.RULE_BITS.items()
)
QUALITY_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len([word FOR word IN words IF regexp_matches(word, '\pL')]) AS n_letter_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•‣◦]')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *, {_FAILURES_SQL} AS failures FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    failures & {quality.STANDARD.mask} = 0 AS kept, failures, '{quality.STANDARD.version}' AS policy
FROM ledger
"""
