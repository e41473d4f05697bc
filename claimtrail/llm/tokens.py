"""Tokenize text with a pretrained vocabulary."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from claimtrail.llm.batches import map_texts

DEFAULT_FILE = "byte_bpe_50k.json"
# Pre-tokenization pattern for byte-level BPE. The group only makes the pattern match faster.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


class Vocabulary:
    """A ``tokenizers`` definition file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    The file is read on the driver and broadcast, so executors don't need a local copy.
    """

    def __init__(self, path: str | None = None):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        self.tokenizer = Tokenizer.from_buffer(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    @property
    def size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def encode(
        self,
        spark: SparkSession,
        text: Column,
        end_id: int,
        id_bytes: int,
        literal: bool = False,
    ) -> Column:
        """Encode non-null text as little-endian unsigned token ids, followed by ``end_id``.

        No other token is added. The ids always match those from ``tokenizers``, but a plain
        byte-level vocabulary uses ``tiktoken``, which is eight times as fast. With ``literal``,
        special token strings are encoded as ordinary text and never produce the special token's id.
        """
        definition = json.loads(self.definition)
        added_tokens = definition["added_tokens"]
        allowed_special = {
            token["content"]
            for token in added_tokens
            if not (literal and token["special"])
        }
        encode_options = {"allowed_special": allowed_special, "disallowed_special": ()}
        tokenizer_bc = spark.sparkContext.broadcast(self.tokenizer)
        tiktoken_bc = spark.sparkContext.broadcast(_as_tiktoken(definition))
        end_bytes = end_id.to_bytes(id_bytes, "little")

        def tokenize(text: str) -> np.ndarray | list[int]:
            if tiktoken_bc.value:
                try:
                    return tiktoken_bc.value.encode_to_numpy(text, **encode_options)
                except ValueError:
                    pass  # tiktoken's regex fails on runs of about a million whitespace characters.
            tokenizer_bc.value.encode_special_tokens = literal
            return tokenizer_bc.value.encode(text, add_special_tokens=False).ids

        def encode_batch(texts: list[str]) -> pa.Array:
            packed = (
                np.asarray(tokenize(text), f"<u{id_bytes}").tobytes() for text in texts
            )
            return pa.array([ids + end_bytes for ids in packed], pa.binary())

        return map_texts(text, encode_batch, "binary")


def _as_tiktoken(definition: dict) -> tiktoken.Encoding | None:
    """Convert to ``tiktoken``, or return None unless it is byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    added_tokens = definition["added_tokens"]
    is_compatible = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    if not is_compatible:
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != list(range(256, len(model["vocab"]))):
        return None
    # Byte-level BPE maps visible bytes to themselves and the others to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "bpe",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
