"""Tests for quality rules, using synthetic texts that violate them and hand-computed results."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from claimtrail.llm import quality
from tests.llm.samples import EDGE_CASE_DOCS, Doc, create_docs_df, generate_text
from tests.support import assert_rows_equal, collect_rows

CLEAN_TEXT = generate_text(40, 60)
WORDS = CLEAN_TEXT.split()
TEXT_BY_REJECTION_REASON = {
    "": CLEAN_TEXT,
    "too_few_words": "far too short",
    "repeated_phrases": f"{CLEAN_TEXT} {' '.join(WORDS[:10])}",
    "short_words": " ".join("abcdefghijkl"),
    "long_words": " ".join(word * 9 for word in WORDS),
    "symbols": CLEAN_TEXT.replace(" ", " #", 7),
    "repeated_lines": f"{CLEAN_TEXT}\nmenu\nmenu\nmenu",
    "few_letters": f"{CLEAN_TEXT} {' '.join(map(str, range(100, 116)))}",
    "bullet_lines": "\n".join(f"-{word}{n}" for n, word in enumerate(WORDS)),
    "trailing_ellipses": f"{CLEAN_TEXT}... ",
    "too_few_words,symbols": "$$so and& so",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs_df = create_docs_df(
        spark, [Doc(*pair) for pair in enumerate(TEXT_BY_REJECTION_REASON.values())]
    )
    return quality.build_ledger(
        docs_df, str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def test_computes_expected_metrics(spark):
    expected_by_text = {
        None: (0, 0, 0, 0, 0),
        "😀a b <é>\x0b#": (3, 8, 3, 0, 0),
        "x\n \n \nx\nx \nx\r\nx\n": (5, 5, 0, 2, 0),
        "x x x x x x": (6, 6, 0, 0, 6),
        "a b c d 1 a b c d": (9, 9, 0, 0, 0),
        "0 a b c d e f 1 a\tb c  d e 2 b c d e f 3": (20, 20, 0, 0, 16),
        "a b c d e A b c d e": (10, 10, 0, 0, 0),
    }
    metrics_df = quality.compute_metrics(
        create_docs_df(spark, [Doc(*pair) for pair in enumerate(expected_by_text)])
    )
    assert [row[1:6] for row in sorted(collect_rows(metrics_df))] == list(
        expected_by_text.values()
    )


def test_each_rule_rejects_its_violating_text(ledger):
    verdicts_df = (
        quality.apply_policy(ledger).orderBy("doc_id").select("reasons", "kept")
    )
    assert collect_rows(verdicts_df) == [
        (reasons, not reasons) for reasons in TEXT_BY_REJECTION_REASON
    ]


def test_ablation_matches_policy_with_rule_removed(ledger):
    entries = ledger.collect()
    report = quality.ablate(ledger).collect()
    assert len(report) == sum(len(policy.rules) for policy in quality.POLICIES)
    for row in report:
        policy_mask = next(
            policy.mask for policy in quality.POLICIES if policy.version == row.policy
        )
        rule_bit = quality.RULE_BITS[row.rule]
        baseline_word_counts, ablated_word_counts = (
            [entry.n_words for entry in entries if not entry.failures & mask]
            for mask in (policy_mask, policy_mask ^ rule_bit)
        )
        assert row.n_failing == sum(
            bool(entry.failures & rule_bit) for entry in entries
        )
        assert (row.n_kept, row.n_regained) == (
            len(baseline_word_counts),
            len(ablated_word_counts) - len(baseline_word_counts),
        )
        assert row.words_regained == sum(ablated_word_counts) - sum(
            baseline_word_counts
        )
        if row.rule == "too_few_words":
            assert row.implied == quality.RULE_BITS["under_fifty_words"]


def test_rejects_unknown_and_unevaluated_rules(ledger):
    with pytest.raises(ValueError):
        quality.Policy("typo-1", ("symbol",))
    stale_ledger_df = ledger.withColumn(
        "evaluated", col("evaluated").bitwiseAND(quality.STANDARD.mask)
    )
    with pytest.raises(SparkRuntimeException, match="strict-1"):
        quality.apply_policy(stale_ledger_df, quality.STRICT).collect()


def test_handles_edge_case_documents(spark):
    verdicts_df = quality.apply_policy(
        quality.build_ledger(create_docs_df(spark, EDGE_CASE_DOCS, clashing=True))
    )
    word_counts = [len((doc.text or "").encode().split()) for doc in EDGE_CASE_DOCS]
    expected = [
        (doc.doc_id, count, count >= 10)
        for doc, count in zip(EDGE_CASE_DOCS, word_counts)
    ]
    assert_rows_equal(verdicts_df.select("doc_id", "n_words", "kept"), expected)


def test_handles_empty_input(spark):
    assert quality.ablate(quality.build_ledger(create_docs_df(spark, []))).count() == 0
