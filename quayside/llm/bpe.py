"""Byte-pair encoding and decoding with the vocabulary file of a tokenizer.

The file is a JSON description as the tokenizers library reads it, of this kind: Unicode NFC,
lower case, words matched by a pattern, bytes written as printable characters, and a suffix on
the last character of every word. Words recur, so each task keeps the ids of those it has met;
new ones are encoded together, each over a contiguous array of the ranks of its adjacent parts.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import count, filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NO_MERGE = 1 << 62
SHORT = 64  # bytes of a word up to which the ranks are scanned; longer ones use a queue
TOGETHER = 4096  # words of similar length that are merged together
AT_ONCE = 1 << 22  # characters of texts whose words lie in memory together
REMEMBERED = 128 << 20  # bytes that the ids of runs, and those of words, may take between batches of texts
ENTRY_BYTES = 180  # what a remembered string takes beside its characters and ids
# Unicode white space beyond ASCII. Letters around it never combine.
OTHER_SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and word pattern of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.text_of_file = f.read()
        spec = json.loads(self.text_of_file)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError(f"{path} describes another kind of tokenizer")
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.pattern = steps[0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.inner = np.array([ids[c] for c in byte_letters()])
        self.final = np.array([ids[c + suffix] for c in byte_letters()])
        # (left id, right id) in one integer -> rank and merged id in one integer
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left] << 32 | ids[right]] = rank << 32 | ids[left + right]
        names = {i: t for t, i in (ids | self.special).items()}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self.text_of_file == other.text_of_file

    def __hash__(self) -> int:
        return hash(self.text_of_file)

    def text(self, ids: np.ndarray) -> str:
        """The tokens of ids, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


class MergeTable:
    """Rank and merged id of adjacent parts, for whole arrays of pairs.

    The row of a left part is laid into one long array where its entries find free places; a pair
    then lies at the row's start plus the right part, and the owner tells whether it is there.
    """

    def __init__(self, merges: dict[int, int]):
        rows: dict[int, list[int]] = {}
        for pair in merges:
            rows.setdefault(pair >> 32, []).append(pair & 0xFFFFFFFF)
        width = 1 + max((max(p >> 32, p & 0xFFFFFFFF, m & 0xFFFFFFFF) for p, m in merges.items()), default=0)
        room, draw = 4 * len(merges) + 1, np.random.default_rng(0)
        self.start = np.zeros(width + 1, np.int64)  # the last entry serves -1, the place after a word's end
        self.owner = np.full(room + width + 1, -2)
        self.found = np.full(room + width + 1, NO_MERGE)
        for left, right in sorted(rows.items(), key=lambda r: -len(r[1])):
            places = np.array(right)
            while (self.owner[(at := int(draw.integers(room))) + places] != -2).any():
                pass
            self.start[left] = at
            self.owner[at + places] = left
            self.found[at + places] = [merges[left << 32 | r] for r in right]

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        place = self.start[left] + right
        return np.where(self.owner[place] == left, self.found[place], NO_MERGE)


def merge_words(parts: np.ndarray, table: MergeTable) -> np.ndarray:
    """The ids left in every row when its lowest-ranked adjacent pair is merged until none can be.

    parts: one word per row, -1 after its end, as in the result. Beside the parts lies the array
    of the ranks of adjacent ones. Each step finds every row's minimum, deletes that boundary from
    both arrays and looks up the two neighbouring ranks again.
    """
    done = np.full_like(parts, -1)
    at, ranks = np.arange(len(parts)), table.find(parts[:, :-1], parts[:, 1:])
    while True:
        best = ranks.argmin(axis=1)[:, None] if ranks.shape[1] else np.zeros((len(parts), 0), np.int64)
        least = np.take_along_axis(ranks, best, 1)
        open_ = (least < NO_MERGE).any(axis=1)
        done[at[~open_], : parts.shape[1]] = parts[~open_]
        if not open_.any():
            return done
        at, parts, ranks, best = at[open_], parts[open_], ranks[open_], best[open_]
        column = np.arange(parts.shape[1] - 1)
        merged = least[open_] & 0xFFFFFFFF
        parts = np.where(column < best, parts[:, :-1], parts[:, 1:])
        np.put_along_axis(parts, best, merged, 1)
        ranks = np.where(column[:-1] < best, ranks[:, :-1], ranks[:, 1:])
        for left in (best - 1, best):
            row = np.flatnonzero((left >= 0) & (left < ranks.shape[1]))
            to = left[row, 0]
            ranks[row, to] = table.find(parts[row, to], parts[row, to + 1])


def merge_long_word(parts: list[int], merges: dict[int, int]) -> list[int]:
    """The same result for one word from a queue of pairs, whose work hardly grows with length."""
    after = [*range(1, len(parts)), -1]
    before = [*range(-1, len(parts) - 1)]
    queue = [(m, i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)) if (m := merges.get(pair[0] << 32 | pair[1]))]
    heapq.heapify(queue)
    while queue:
        merge, i = heapq.heappop(queue)
        j = after[i]
        if parts[i] < 0 or j < 0 or merges.get(parts[i] << 32 | parts[j]) != merge:
            continue  # one side has been merged meanwhile
        parts[i], parts[j], after[i] = merge & 0xFFFFFFFF, -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (m := merges.get(parts[a] << 32 | parts[b])) is not None:
                heapq.heappush(queue, (m, a))
    return [p for p in parts if p >= 0]


class KnownIds:
    """Ids of strings, one after another in one array, found by the strings' numbers."""

    def __init__(self):
        self.number: dict[str, int] = {"": 0}
        self.ids = np.empty(0, np.uint32)
        self.start, self.size = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.bytes = 0

    def new(self, strings: Iterable[str]) -> list[str]:
        return [*filterfalse(self.number.__contains__, strings)]

    def add(self, strings: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.number.update(zip(strings, count(len(self.size))))
        self.start = np.append(self.start, len(self.ids) + sizes.cumsum() - sizes)
        self.size = np.append(self.size, sizes)
        self.ids = np.append(self.ids, ids)
        self.bytes += sum(map(len, strings)) + 4 * len(ids) + ENTRY_BYTES * len(strings)

    def numbers(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.__getitem__, strings), np.int64, len(strings))

    def join(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of these strings in turn, and how many each has."""
        sizes = self.size[numbers]
        ends = sizes.cumsum()
        places = np.repeat(self.start[numbers] - ends + sizes, sizes)
        places += np.arange(len(places))
        return self.ids[places], sizes


def sums_between(sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches of sizes that end before each of ends."""
    return np.diff(np.append(0, sizes.cumsum())[ends], prepend=0)


class RunEncoder:
    """Encodes texts by their runs of characters without white space, which recur.

    encode_runs gives the ids of new runs and how many each has. Ids are kept until they take
    `remembered` bytes.
    """

    def __init__(self, encode_runs: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED):
        self.encode_runs, self.remembered = encode_runs, remembered
        self.known = KnownIds()

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Ids of every text as unsigned 32-bit integers."""
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size > AT_ONCE or end == len(texts):
                ids, sizes = self._encode(texts[start:end])
                yield from np.split(ids, sizes.cumsum()[:-1])
                start, size = end, 0

    def _encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        runs = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
        found = runs.flatten().dictionary_encode()
        strings = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.known.bytes > self.remembered:
            self.known = KnownIds()
        new = self.known.new(strings)
        if new:
            self.known.add(new, *self.encode_runs(new))
        ids, sizes = self.known.join(self.known.numbers(strings)[found.indices.to_numpy()])
        return ids, sums_between(sizes, runs.offsets.to_numpy()[1:] - runs.offsets[0].as_py())


class Encoder(RunEncoder):
    """Encodes texts, keeping the ids of runs and of the words in them.

    One word stands in many runs: capitalised, before a comma, in quotation marks.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(self._learn)
        self.vocabulary, self.table = vocabulary, MergeTable(vocabulary.merges)
        # The blank keeps runs apart when many are matched at once.
        self.pattern = regex.compile(vocabulary.pattern + "| ")
        self.marks = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        self.words = KnownIds()

    def forget(self) -> None:
        """Frees the memory of known ids, for other work that this Python process does later."""
        self.known, self.words = KnownIds(), KnownIds()

    def _learn(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.words.bytes > self.remembered:
            self.words = KnownIds()
        if " " not in self.words.number:
            self.words.add([" "], np.empty(0, np.uint32), np.zeros(1, np.int64))
            self.words.add([*self.vocabulary.special], np.array([*self.vocabulary.special.values()], np.uint32), np.ones(len(self.vocabulary.special), np.int64))
        words: list[str] = []
        plain: list[str] = []
        for run in runs:
            apart = self._apart(run)
            if apart:
                words += [*self._split(plain), *apart, " "]
                plain = []
            else:
                plain.append(run)
        words += self._split(plain)
        new = self.words.new({*words})
        if new:
            self.words.add(*self._merge(new))
        numbers = self.words.numbers(words)
        ids, sizes = self.words.join(numbers)
        return ids, sums_between(sizes, np.flatnonzero(numbers == self.words.number[" "]) + 1)

    def _apart(self, run: str) -> list[str]:
        """Words of a run with special tokens; what lies between them is text of its own."""
        if "<|" not in run or not self.marks.search(run):
            return []
        pieces = filter(None, self.marks.split(run))
        return [w for p in pieces for w in ([p] if p in self.vocabulary.special else self._split([p])[:-1])]

    def _split(self, runs: list[str]) -> list[str]:
        """Words of all runs, with a blank after each run."""
        joined = " ".join([OTHER_SPACES.sub("\n", r) for r in runs] if OTHER_SPACES.search("".join(runs)) else runs)
        if not joined.isascii():
            # Lower-cased letter by letter: a final sigma has no form of its own here.
            joined = unicodedata.normalize("NFC", joined).replace("\u03a3", "\u03c3")
        return self.pattern.findall(joined.lower() + " ") if runs else []

    def _merge(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Words, sorted by length, with their ids and how many each has."""
        inner, final = self.vocabulary.inner, self.vocabulary.final
        letters_of = [w.encode() for w in words]
        lengths = np.fromiter(map(len, letters_of), np.int64, len(words))
        order = lengths.argsort(kind="stable")
        encoded, lengths = [letters_of[i] for i in order.tolist()], lengths[order]
        short, ids, sizes = int(lengths.searchsorted(SHORT, "right")), [], []
        for start in range(0, short, TOGETHER):
            batch = encoded[start : min(start + TOGETHER, short)]
            length = lengths[start : start + len(batch), None]
            letters = np.array(batch).view(np.uint8).reshape(len(batch), -1)
            column = np.arange(letters.shape[1])
            parts = np.where(column < length - 1, inner[letters], final[letters])
            parts[column >= length] = -1
            merged = merge_words(parts, self.table)
            ids.append(merged[merged >= 0])
            sizes.append((merged >= 0).sum(axis=1))
        for word in encoded[short:]:
            letters = np.frombuffer(word, np.uint8)
            ids.append(np.array(merge_long_word([*inner[letters[:-1]].tolist(), int(final[letters[-1]])], self.vocabulary.merges)))
            sizes.append(np.array([len(ids[-1])]))
        return [words[i] for i in order.tolist()], np.concatenate(ids).astype(np.uint32), np.concatenate(sizes)


@lru_cache(maxsize=1)
def encoder_of(vocabulary: Vocabulary, kind: type[Encoder] = Encoder) -> Encoder:
    """The encoder of this Python process, which serves many tasks in turn and keeps what it knows."""
    return kind(vocabulary)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the token ids of every text as little-endian unsigned 32-bit integers.

    tokenizer: path of the vocabulary file, read by the driver. Special tokens are recognised
    but none are added. A NULL or empty text has no ids. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(vocabulary.value)
        for texts in batches:
            yield pd.Series([i.tobytes() for i in encoder.encode(texts.tolist())])

    return docs.select("doc_id", ids(F.coalesce("text", F.lit(""))).alias("ids"))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """encoded (doc_id, ids) with the column text: the tokens joined by spaces, special ones too."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(lambda x: vocabulary.value.text(np.frombuffer(x, "<u4")))

    return encoded.select("doc_id", "ids", text("ids").alias("text"))


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of what `encode` and `decode` give.

    Both run in one function, so that a core needs one Python process and neither ids nor texts
    leave it. A NULL text counts as empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, text = encoder_of(vocabulary.value), vocabulary.value.text
        for texts in batches:
            rows = [(len(i), sha256(i).hexdigest(), sha256(text(i).encode()).hexdigest()) for i in encoder.encode(texts.tolist())]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests(F.coalesce("text", F.lit(""))).alias("d")).select("doc_id", "d.*")


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    """word_bpe_49k.json in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
