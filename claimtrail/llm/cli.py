"""Command-line interface for the text operators: reports from ``jobs`` and dataset generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimtrail import cli
from claimtrail.llm import jobs, quality
from claimtrail.llm.chat import format_conversations
from claimtrail.llm.fingerprints import find_neighbours, fingerprint_documents
from claimtrail.llm.near_dedup import drop_near_duplicates
from claimtrail.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from claimtrail.llm.passages import remove_repeated_passages
from claimtrail.llm.tokens import Vocabulary


def unique_documents(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping one full row per group of near duplicates."""
    docs_df = jobs.read_table(spark, data_dir)
    return drop_near_duplicates(
        docs_df, shingle_words=shingle_words, max_distance=max_distance
    )


def trimmed_documents(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 400
) -> DataFrame:
    """Remove repeated passages and drop any documents left empty."""
    return remove_repeated_passages(
        jobs.read_table(spark, data_dir), min_bytes=min_bytes
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 1024,
    tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into sequences of token IDs, with each document's start offset."""
    docs_df = jobs.read_table(spark, data_dir)
    pieces_df = tokenize_into_pieces(
        docs_df, capacity, vocabulary=Vocabulary(tokenizer)
    )
    return assemble_sequences(pack_pieces(pieces_df, capacity))


def formatted_chats(
    spark: SparkSession, data_dir: str, *, max_turns: int = 1024
) -> DataFrame:
    """Render ``conversations.parquet`` as ChatML, with loss spans for training."""
    turns_df = jobs.read_table(spark, data_dir, "conversations")
    return format_conversations(turns_df, max_turns=max_turns)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint from its weighted terms."""
    return fingerprint_documents(jobs.read_table(spark, data_dir))


def similar_fingerprints(
    spark: SparkSession, data_dir: str, *, radius: int = 3
) -> DataFrame:
    """List each document fingerprint's neighbours within Hamming distance ``radius``."""
    return find_neighbours(document_fingerprints(spark, data_dir), radius)


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words removed solely by each quality rule, per policy."""
    return quality.ablate(quality.build_ledger(jobs.read_table(spark, data_dir)))


COMMANDS = {
    job.__name__: job
    for job in (
        jobs.quality_verdicts,
        rule_ablation,
        jobs.language_predictions,
        document_fingerprints,
        similar_fingerprints,
        jobs.near_duplicate_groups,
        unique_documents,
        jobs.repeated_passages,
        trimmed_documents,
        jobs.source_mixture,
        jobs.packed_pieces,
        training_sequences,
        jobs.training_order,
        jobs.shard_assignment,
        formatted_chats,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show its first rows or write the full result to a directory."""
    parser = cli.job_parser(
        "claimtrail.llm", "Prepare text for language models.", COMMANDS
    )
    args = parser.parse_args(argv)
    cli.run(cli.start(args), COMMANDS[args.job], args.data_dir, args)
