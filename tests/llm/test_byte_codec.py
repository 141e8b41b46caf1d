"""Byte-pair encoding against the library on whole texts, and exact round trips."""

from __future__ import annotations

import base64
import hashlib

import pytest
import regex
import tiktoken

from hirescope.llm import byte_codec
from hirescope.llm.catalog import tokenizer_file

SCHEMA = "doc_id long, text string, ids string, decoded long"


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def by_definition(ranks):
    """Ids of each match of the split pattern, found one by one and encoded alone."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    single = tiktoken.Encoding("single", pat_str=r"(?s).+", mergeable_ranks=table, special_tokens={})
    cut = regex.compile(byte_codec.PATTERN)
    return lambda text: [i for piece in cut.findall(text) for i in single.encode_ordinary(piece)]


TEXTS = [
    None,
    "",
    " ",
    "\n",
    "It's we'll  they'd\t\tgo \n\n x",
    "<|endoftext|> is plain text",
    "naïve 日本語 🙂🏽 1234 ٣٤ \x00\x85\xa0  \x1c\x1f end ",
    "word " * 60_000 + "'s",
    "a" * 250_000 + " b" * 90_000,
    " " * 6000 + "x" + "\n \t" * 3000,
    "x" + "\n" * 5001 + "'s" + " " * 5000,
    ("é, " * 30 + "\r\n" * 5500) * 4,
]


def test_ids_equal_the_definition(ranks, by_definition, monkeypatch):
    codec = byte_codec.ByteCodec(ranks)
    for size in (byte_codec.PART_CHARS, 7):
        monkeypatch.setattr(byte_codec, "PART_CHARS", size)
        for text in TEXTS[1:]:
            if size > 7 or len(text) < 50_000:
                assert codec.encode(text).tolist() == by_definition(text), (size, text[:40])


def test_runs_of_white_space_that_exhaust_the_pattern(ranks):
    codec = byte_codec.ByteCodec(ranks)
    text = "a" + " " * 1_500_000 + "b"
    ids = codec.encode(text).tolist()
    assert codec.decode(ids) == text.encode()
    assert codec.decode(ids[-1:]) == b" b"


def test_digests_of_documents(spark, ranks, by_definition):
    rows = [(k, t, "x", 1) for k, t in enumerate(TEXTS)] + [(4, "the same id again", None, None), (None, "no id", None, 2)]
    found = byte_codec.byte_digests(spark.createDataFrame(rows, SCHEMA), ranks)
    expected = []
    for k, text, *_ in rows:
        ids = by_definition(text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), (text or "").encode()))
        expected.append((k, len(ids), *digests))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert byte_codec.byte_digests(spark.createDataFrame([], SCHEMA), ranks).count() == 0
