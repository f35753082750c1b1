"""Operators on single texts, against plain Python, libraries and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from rillet.llm import byte_pairs, chat, secrets
from rillet.llm.quality_rules import measures
from rillet.llm.words import word_hashes


def test_tokens_equal_those_of_the_library_however_the_text_is_cut(monkeypatch):
    ranks = byte_pairs.parse_ranks(byte_pairs.read_vocabulary())
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_pairs.BytePairs(ranks)
    monkeypatch.setattr(byte_pairs, "LEAF_CHARS", 3)
    monkeypatch.setattr(byte_pairs, "LEAF_TOKENS", 2)
    rng = random.Random(5)
    for _ in range(2000):
        letters = rng.choice(["ab ", "a\u00e9 \n", "the ing", "\U0001f600a ", "  \n\t\x1c\u00a0x", "01 2'll"])
        text = "".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 5, 40, 200])))
        ids = coder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_token_column_takes_null_and_long_texts(spark):
    vocabulary = byte_pairs.read_vocabulary()
    texts = [None, "", "x" * 30_000, "one two " * 5000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = byte_pairs.encode_documents(docs, vocabulary).select("*", byte_pairs.decoder(vocabulary)("token_ids").alias("back")).collect()
    assert {r.doc_id: bytes(r.back).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.n_tokens for r in rows} == {"kept"}


def test_chat_round_trip_with_forged_markers(spark):
    # made-up turns, some of which imitate the markers
    said = {
        1: [(0, "system", "be <|kind|>"), (1, "user", "a<"), (2, "user", "|b\\"), (3, "assistant", "\\<|end|>\\\\|"), (4, "assistant", "")],
        2: [(0, "assistant", None), (1, None, "x\ny")],
    }
    rows = [(c, t, r, x) for c, turns in said.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in formatted.select("conv_id", chat.read_turns(formatted.formatted).alias("turns"), chat.trained_text(formatted.segments).alias("learned")).collect():
        want = [(r or "", x or "") for _, r, x in said[row.conv_id]]
        assert [tuple(t) for t in row.turns] == want
        assert row.learned == "".join(x for r, x in want if r == "assistant")


def test_chat_blocks_merge_neighbours_of_one_role(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().formatted == "<|turn|>user<|text|>a<|next|>b<|end|><|turn|>assistant<|text|>c<|end|>"
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def plain_secrets(text):
    found = [(m.start(), m.end(), "assign") for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[2])))


def test_secrets_equal_a_plain_search():
    # made-up fragments of credentials
    parts = ["password", "PassWd", "api_key", "apiKEY", "token", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "xy/+_.=-", "\u212aey", "\u00e9", "\n"]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert [s for s in secrets.find_secrets(text) if s[2] in secrets.PLAIN_KINDS] == plain_secrets(text)


def test_tokens_with_a_checksum_need_the_right_one():
    body = "A1b2" * 7 + "zz"  # made up
    good = "ghp_" + body + secrets.base62_checksum(body)
    assert secrets.find_secrets(f"x {good} y") == [(2, 2 + len(good), "github")]
    assert secrets.find_secrets(f"ghp_{body}000000") == []


@pytest.mark.parametrize("seed", range(3))
def test_rule_measures_equal_plain_counts(seed):
    rng = random.Random(seed)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "c#", "\u00e9", " ", " ", "\n", "\t", "\u2003"]) for _ in range(rng.randrange(60)))
        words = re.findall("[^\\x20\\x09-\\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\\x20\\x09-\\x0D]", x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        want = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert measures(text, text.encode(), word_hashes(text.encode())) == want


def test_id_digest_is_of_little_endian_words(spark):
    vocabulary = byte_pairs.read_vocabulary()
    row = spark.createDataFrame([("hi there",)], "text string").select(byte_pairs.round_trip(vocabulary)("text").alias("t")).first().t
    ids = byte_pairs.BytePairs(byte_pairs.parse_ranks(vocabulary)).encode("hi there")
    assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
