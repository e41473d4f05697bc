"""Quality rules, kept as a ledger of failure bits.

Texts are read once, to measure them and evaluate every rule. The ledger stores a bit per rule and
the measurements. Policies, their successive versions and the effect of each rule are then worked
out from the bits alone. Only built-in functions are used. Most rules follow Rae et al., "Scaling
Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    bit_and,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    raise_error,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from claimtrail.llm.columns import (
    WORD_PATTERN,
    array_literal,
    let,
    text_or_empty,
    split_words,
)
from claimtrail.llm.scratch import store

WINDOW_WORDS = 5

# Each rule's name and when a text fails it. A rule's bit is its position here, so that stored
# ledgers stay readable only if rules are never changed or removed; add new ones at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "too_many_words": "n_words > 100000",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "under_fifty_words": "n_words < 50",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A named version of the decision: a text is kept unless it fails one of ``rules``."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"There are no rules named {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """The verdict on a ledger's row. A ledger that predates one of the rules is an error."""
        covered = col("evaluated").bitwiseAND(self.mask) == self.mask
        stale = raise_error(f"The ledger lacks rules of the policy {self.version}")
        return when(covered, col("failures").bitwiseAND(self.mask) == 0).otherwise(
            stale
        )


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "short_words",
        "long_words",
        "symbols",
        "repeated_lines",
        "few_letters",
        "bullet_lines",
        "trailing_ellipses",
    ),
)
STRICT = Policy("strict-1", (*STANDARD.rules, "too_many_words", "under_fifty_words"))
POLICIES = (BASE, STANDARD, STRICT)


def compute_metrics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules speak of. Lines count only if they hold a word.

    ``word_chars`` are the code points in words, ``n_dup_lines`` the lines equal to an earlier one,
    and ``n_repeat_words`` the words in any five-word window that the text holds more than once.
    """
    text, lines = col("text"), col("lines")

    def trails_off(line: Column) -> Column:
        return rtrim(line).endswith("...") | rtrim(line).endswith("…")

    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_letter_words": size(F.filter("words", lambda word: word.rlike(r"\p{L}"))),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^[ \t]*[-*•‣◦]"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, trails_off)),
    }
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", split_words(text))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .select(
            "doc_id",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def build_ledger(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Store ``measure`` with two bit sets: the rules ``evaluated``, and the ``failures``.

    The ledger is written to a new ``folder``, or kept until the application ends, and read back.
    A null text is empty: its counts are 0, and it has too few words. Long texts count in full.
    Each row gives one row, whether it is repeated or its id is null or tied. Other columns are
    ignored, and no rows give no rows.
    """
    failures = sum(
        when(expr(RULES[rule]), bit).otherwise(0) for rule, bit in RULE_BITS.items()
    )
    ledger = compute_metrics(docs).withColumns(
        {
            "evaluated": lit(sum(RULE_BITS.values())).cast("bigint"),
            "failures": failures.cast("bigint"),
        }
    )
    if folder is None:
        return store(ledger)
    ledger.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy``'s version, whether a text is ``kept``, and else the ``reasons``."""
    failed = [
        when(col("failures").bitwiseAND(RULE_BITS[rule]) != 0, rule)
        for rule in policy.rules
    ]
    reasons = concat_ws(",", *failed)
    return ledger.withColumns(
        {"policy": lit(policy.version), "kept": policy.keeps(), "reasons": reasons}
    )


def ablate(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """What each ``rule`` of each ``policy`` does, from one count per combination of failures.

    ``n_kept`` texts pass the policy and ``n_failing`` fail the rule. Without the rule,
    ``n_regained`` more would pass, with ``words_regained``. ``implied`` has the bits of the rules
    that all of the failing texts fail too. An empty ledger gives no rows.
    """
    uses = [
        {
            "policy": policy.version,
            "mask": policy.mask,
            "rule": rule,
            "bit": RULE_BITS[rule],
        }
        for policy in policies
        for rule in policy.rules
    ]
    table = array_literal(
        uses, "struct<policy: string, mask: bigint, rule: string, bit: bigint>"
    )
    failures = col("failures")
    counted = failures.bitwiseAND(col("mask"))
    failing = failures.bitwiseAND(col("bit")) != 0

    def total(amount: str, condition: Column) -> Column:
        return F.sum(when(condition, col(amount)).otherwise(0))

    return (
        ledger.groupBy("failures")
        .agg(F.count("*").alias("texts"), F.sum("n_words").alias("words"))
        .select("*", inline(table))
        .groupBy("policy", "rule")
        .agg(
            total("texts", counted == 0).alias("n_kept"),
            total("texts", failing).alias("n_failing"),
            total("texts", counted == col("bit")).alias("n_regained"),
            total("words", counted == col("bit")).alias("words_regained"),
            bit_and(when(failing, failures.bitwiseXOR(col("bit")))).alias("implied"),
        )
    )


def _count_repeated_words(text_words: Column) -> Column:
    """How many words lie in a window that the text holds more than once."""
    starts = sequence(lit(1), size(text_words) - WINDOW_WORDS + 1)
    windows = transform(
        starts, lambda n: concat_ws(" ", F.slice(text_words, n, WINDOW_WORDS))
    )

    def covered(phrases: Column) -> Column:
        numbered = arrays_zip(phrases.alias("text"), starts.alias("at"))
        repeats = sort_array(let(sort_array(numbered), with_twin)["at"])
        distinct = size(array_distinct(phrases)) == size(phrases)
        return when(distinct, 0).otherwise(let(repeats, extent))

    def with_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda one, n: (one.text == get(ordered, n - 1).text)
            | (one.text == get(ordered, n + 1).text),
        )

    def extent(places: Column) -> Column:
        # The last window has no successor, and ``least`` skips that null.
        added = transform(
            places, lambda at, n: least(get(places, n + 1) - at, lit(WINDOW_WORDS))
        )
        return aggregate(added, lit(0), lambda total, count: total + count)

    return when(size(text_words) > WINDOW_WORDS, let(windows, covered)).otherwise(0)
