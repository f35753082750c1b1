"""Byte-level byte-pair encoding as a tree reduction.

A text is encoded in halves, recursively, and neighbours are joined.  Cutting a
text changes the tokens near the cut only: no piece of the split pattern has
white space after another character, so a piece always ends where white space
follows one, whatever stands further left or right.  Joining widens a window
from the seam to the nearest such place on either side, encodes it anew and
keeps all tokens outside.  Blocks at the leaves are encoded by tiktoken.
Decoding joins the bytes of halves.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that the rank file was made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
LEAF_TOKENS = 4096
BATCH_ROWS = 500  # encoded at a time, to bound a worker's memory
# Only characters that are white space to Python and to the split pattern alike.
_PIECE_END = re.compile(r"(?<=[!-~])(?=[ \n])")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.block = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The encoding of ``left + right`` from the encodings of both."""
        encode = self.block.encode_ordinary
        width, start = 64, 0
        while not start and width < 2 * len(left):
            ends = [m.start() for m in _PIECE_END.finditer(left, max(0, len(left) - width))]
            start, width = ends[-1] if ends else 0, 2 * width
        end = _PIECE_END.search(right)
        stop = end.start() if end else len(right)
        before = len(left_ids) - len(encode(left[start:]))
        return left_ids[:before] + encode(left[start:] + right[:stop]) + right_ids[len(encode(right[:stop])) :]

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS or not _PIECE_END.search(text):
            return self.block.encode_ordinary(text)
        left, right = text[: len(text) // 2], text[len(text) // 2 :]
        return self.join(left, self.encode(left), right, self.encode(right))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return self.block.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(2)
def _coder(vocabulary: bytes) -> BytePairs:
    """One coder for each Python worker, kept across its tasks."""
    return BytePairs(parse_ranks(vocabulary))


def read_vocabulary(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """Content of a rank file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoder(vocabulary: bytes):
    """Column function: token ids of a text; none for a null or empty one."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(vocabulary)
        for texts in batches:
            for at in range(0, len(texts), BATCH_ROWS):
                yield pd.Series([np.array(coder.encode(t or ""), np.int32) for t in texts[at : at + BATCH_ROWS]], dtype=object)

    return encode


def decoder(vocabulary: bytes):
    """Column function: the bytes that token ids stand for."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(vocabulary)
        for rows in batches:
            yield pd.Series([coder.decode(ids.tolist()) for ids in rows], dtype=object)

    return decode


def round_trip(vocabulary: bytes):
    """Column function: encode a text, decode the ids, and describe both.

    Gives the number of ids, the SHA-256 of the ids written as little-endian
    unsigned 32-bit integers, and that of the decoded bytes.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(vocabulary)

        def one(text: str | None) -> tuple[int, str, str]:
            ids = coder.encode(text or "")
            written = np.array(ids, "<u4").tobytes()
            return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

        for texts in batches:
            yield pd.DataFrame(map(one, texts), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return describe


def encode_documents(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``token_ids``; all other columns stay.  Null texts count as empty."""
    return documents.withColumn("token_ids", encoder(vocabulary)("text"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode it again and give the digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    vocabulary = read_vocabulary()
    documents = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return documents.select("doc_id", round_trip(vocabulary)("text").alias("tokens")).select("doc_id", "tokens.*")
