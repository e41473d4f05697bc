"""Synthetic test documents, covering typical inputs and edge cases."""

import random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names of the operators' output and intermediate columns, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "row fingerprint component_id spans kept text_key Shard slot weight node score lang_pred epoch"
    " position n_tokens draw block identity failures words ids start length a.b c`d"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ko ri men sul va é ßo no pe"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\n\x0b\x0c\r"),
    Doc(4, "One"),
    Doc(5, "ÀB c Two 😀", None, None),
    Doc(None, generate_text(1, 90)),
    Doc(None, generate_text(2, 90)),
    Doc(None, None, None, None),
    *[Doc(6, generate_text(3, 120))] * 3,
    Doc(7, generate_text(4, 100), source="books"),
    Doc(7, generate_text(5, 100), source="books"),
    Doc(-8, generate_text(1, 90), "fr"),
    Doc(2**62, generate_text(6, 70_000)),
]


def create_docs_df(
    spark: SparkSession, docs: list[Doc], clashing: bool = False
) -> DataFrame:
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], SCHEMA)
    extra_columns = [
        lit("mine").alias(name) for name in CONFLICTING_COLUMNS if clashing
    ]
    return spark.createDataFrame(table).select("*", *extra_columns)


def assert_columns_preserved(
    result_df: DataFrame, replaced_columns: tuple[str, ...] = ()
) -> list[dict]:
    """Assert that input columns other than ``replaced_columns`` are preserved, and return the rows."""
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_columns
    ]
    assert result_df.columns == [*SCHEMA.names, *passthrough_columns, *replaced_columns]
    rows = [dict(zip(result_df.columns, row)) for row in result_df.collect()]
    assert all(row[name] == "mine" for row in rows for name in passthrough_columns)
    return rows


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct 64-bit fingerprints in clusters, with about a third in the largest one."""
    rng, fingerprints = random.Random(count), set()
    centres = [rng.getrandbits(64) for _ in range(count // 8)]
    while len(fingerprints) < count:
        centre = centres[0] if rng.random() < 0.4 else rng.choice(centres)
        flipped_bits = rng.sample(range(64), rng.randrange(5))
        fingerprints.add(
            to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
        )
    return sorted(fingerprints)
