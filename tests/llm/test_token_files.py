"""Token files: documents read back equal those encoded, and sequences are views of equal length."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm import bpe, token_files
from quayside.llm.storage import shared_folder

# Made-up texts, with letters and signs that are rare or have a meaning of their own.
SIGNS = ["a", "b", "B", "é", "é", " ", "  ", "\xa0", "\x1c", "\t", "\n", "'s", "<|endoftext|>", "<|", "1", "!", '"', "ß", "İ", "Σ", "中", "\U0001f600", "\x00"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    short = ["".join(r.choices(SIGNS, k=r.randint(0, 30))) for _ in range(300)]
    return [*short, None, "", " ", "word " * 5000, "x" * 9000, *short[:50]]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


@pytest.mark.parametrize("length", [16, 2048])
def test_documents_come_back_in_order(spark, texts, library, length):
    rows = [(i * 7 - 900, t, "s", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens long").repartition(4)
    files = token_files.write_sequences(docs, shared_folder(spark), bpe.default_tokenizer(), length=length)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_documents(files).collect()}
    start = 0
    for i, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got.pop(i) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got


def test_sequences_are_views_of_the_file(spark, texts, library):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    files = token_files.write_sequences(docs, shared_folder(spark), bpe.default_tokenizer(), length=8).orderBy("partition").collect()
    whole = [i for t in texts for i in [*library.encode(t or "", add_special_tokens=False).ids, 1]]
    for path, _, n_tokens in files:
        file, own = token_files.open_file(path), whole[:n_tokens]
        whole = whole[n_tokens:]
        numbers = range(-(-n_tokens // 8))
        for n in (numbers[0], *random.Random(1).sample(numbers, 30), numbers[-1]):
            ids, mask = token_files.sequence(file, n)
            assert len(ids) == len(mask) == 8 and not ids.flags.owndata
            assert ids[: mask.true_count].tolist() == own[8 * n : 8 * n + 8]
    assert not whole


def test_missing_repeated_and_no_rows(spark):
    rows = [(None, "a"), (None, None), (5, "b c"), (5, "b c"), (1 << 60, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for df, want in ((docs, [None, None, 5, 5, 1 << 60]), (docs.limit(0), [])):
        files = token_files.write_sequences(df, shared_folder(spark), bpe.default_tokenizer())
        got = sorted(token_files.read_documents(files).collect(), key=lambda r: r["start"])
        assert [r["doc_id"] for r in got] == want


def test_digests_of_the_round_trip(spark, texts, library, tmp_path):
    from hashlib import sha256

    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    for r in bpe.token_digests(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        assert tuple(r)[1:] == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded).hexdigest())
