"""Collocations: phrases whose words stand together more often than chance has it.

Phrases never cross punctuation or line ends. Every word begins a suffix, the words from there on,
of which the first five count. Suffixes are sent to ranges by their leading words, the language
first, so that equal beginnings meet. A multikey quicksort over pointers then parts each range
three ways, word by word. What is equal in the first words is one phrase and its size the phrase's
count; parts that are too small to hold a frequent phrase are abandoned at once.

A rare word ends every suffix that it is in, since no frequent phrase has one. Which words are rare
is known from a count of all words, kept in a bitmap of fixed size. A rare word that shares its bit
with a frequent one costs some work and changes nothing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored

LONGEST = 5  # words of a phrase
LEAST = 100  # occurrences of a phrase
TOP = 2000  # phrases reported for a language
AT_ONCE = 1 << 22  # characters of texts whose suffixes are sorted together
RANGES = 2  # ranges of suffixes for each shuffle partition
SAMPLED = 50  # suffixes that place the border of a range, about
PARTS = 64  # parts in which a language is ranked first
BITS = 1 << 26  # of the bitmap of frequent words
FOLDED = bytes(ord(".") if c in b".,;:!?\n\v\f\r" else c + 32 if c in range(65, 91) else c for c in range(256))
BLOCKS = "range int, words binary, suffixes binary, counts binary"


def words_of(texts: list[str]) -> pa.LargeListArray:
    """The lower-cased words of every text, with a full stop where a phrase has to end."""
    plain = [t.encode().translate(FOLDED).replace(b".", b" . ") + b" ." for t in texts]
    return pc.ascii_split_whitespace(pa.array(plain, pa.large_binary()).cast(pa.large_string()))


def suffixes_of(texts: list[str], langs: list[str], frequent: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in order, the distinct suffixes in order, one a column, and the count of each.

    A column has the number of the language and of LONGEST words; 0, the empty word, is the end.
    frequent: bytes of the bitmap of frequent words; without it, all words count as frequent.
    """
    split = words_of(texts)
    strings = pa.concat_arrays([split.flatten(), pa.array([*langs, "", "."], pa.large_string())]).dictionary_encode()
    order = pc.sort_indices(strings.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    numbers = rank[strings.indices.to_numpy()]
    sizes = np.diff(split.offsets.to_numpy())
    words, lang = numbers[: sizes.sum()], np.repeat(numbers[sizes.sum() : -2], sizes)
    words = np.where(words == numbers[-1], 0, words)
    real = words > 0
    if frequent is not None:
        bits = np.fromiter((crc32(w.encode()) % BITS for w in strings.dictionary.take(order).to_pylist()), np.int64, len(order))
        words = np.where((frequent[bits >> 3] >> (bits & 7) & 1)[words] > 0, words, 0)
    columns = [words]
    for n in range(1, LONGEST):
        columns.append(np.where(columns[-1] > 0, np.append(words[n:], np.zeros(n, np.int32))[: len(words)], 0))
    columns = [c[real] for c in (lang, *columns)]
    # As many columns as fit are sorted as one integer.
    bits = len(order).bit_length()
    keys = []
    for start in range(0, len(columns), 63 // bits):
        key = np.zeros(len(columns[0]), np.int64)
        for column in columns[start : start + 63 // bits]:
            key = key << bits | column
        keys.append(key)
    order_of = np.lexsort(keys[::-1])
    new = np.ones(len(order_of), bool)
    new[1:] = np.any([np.diff(k[order_of]) != 0 for k in keys], axis=0)
    first = np.flatnonzero(new)
    return strings.dictionary.take(order), np.stack([c[order_of[first]] for c in columns]), np.diff(np.append(first, len(order_of)))


def places_of(borders: list[list[str]], words: list[str], suffixes: np.ndarray) -> list[int]:
    """How many of the sorted suffixes come before each border, itself a suffix."""
    places = []
    for border in borders:
        low, high = 0, suffixes.shape[1]
        for column, word in zip(suffixes, border, strict=True):
            numbers = bisect_left(words, word), bisect_right(words, word)
            low, high = (low + int(n) for n in column[low:high].searchsorted(numbers))
        places.append(low)
    return places


def _blocks(borders: list[list[str]], words: pa.Array, suffixes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """The suffixes of each range that has any, numbered by a word list of its own."""
    places = np.array([0, *places_of(borders, words.to_pylist(), suffixes), len(counts)])
    ranges = np.flatnonzero(np.diff(places))
    lists, packed, zstd = [], [], zstandard.ZstdCompressor(1).compress
    for start, end in zip(places[ranges], places[ranges + 1], strict=True):
        numbers, used = pd.factorize(suffixes[:, start:end].ravel())
        order = used.argsort()
        lists.append(used[order])
        numbers = order.argsort()[numbers]
        packed.append([zstd(a.astype(np.min_scalar_type(a.max())).tobytes()) for a in (numbers, counts[start:end])])
    ends = pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
    strings = pa.ListArray.from_arrays(ends, words.take(pa.array(np.concatenate([np.empty(0, np.int32), *lists]))))
    names = [zstd(w.as_buffer()) for w in pc.binary_join(strings, pa.scalar("\n", pa.large_string()))]
    columns = [pa.array(ranges, pa.int32()), *(pa.array(c, pa.binary()) for c in (names, *([p[i] for p in packed] for i in (0, 1))))]
    return pa.record_batch(columns, ["range", "words", "suffixes", "counts"])


def frequent_beginnings(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(suffix, n, count) for all different first n words of suffixes that occur at least so often."""
    draw, waiting = Random(0).randrange, [(np.arange(suffixes.shape[1]), 0)]
    while waiting:
        own, depth = waiting.pop()
        keys = suffixes[depth][own]
        pivot = sorted(int(keys[draw(len(keys))]) for _ in range(3))[1]
        for part in (own[keys < pivot], own[keys > pivot]):
            if len(part) >= least or (len(part) and counts[part].sum() >= least):
                waiting.append((part, depth))
        equal = own[keys == pivot]
        count = int(counts[equal].sum())
        if count >= least and (pivot or not depth):
            yield int(equal[0]), depth + 1, count
            if depth + 1 < len(suffixes):
                waiting.append((equal, depth + 1))


def beginnings_of(suffix: int, suffixes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The same for all beginnings of one suffix, however rare."""
    own = np.arange(suffixes.shape[1])
    for depth, column in enumerate(suffixes):
        if column[suffix] or not depth:
            own = own[column[own] == column[suffix]]
            yield suffix, depth + 1, int(counts[own].sum())


def count_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(words, count): the language and up to LONGEST words, for phrases with at least that count.

    docs: text and lang; a NULL text is empty, a NULL language `und`. A language without a word
    after it has the count of all its words. Other columns are ignored.
    """
    # Encoded, the name of a language has no line end, which parts the words of a block.
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.url_encode(F.coalesce("lang", F.lit("und"))).alias("lang"))
    shared = docs.sparkSession.sparkContext.broadcast((_borders(docs), _frequent_words(docs, least)))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield _blocks(shared.value[0], *suffixes_of(part["text"].to_pylist(), part["lang"].to_pylist(), shared.value[1]))

    def count(blocks: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        columns = [[unpack(b.as_buffer()) for b in blocks[c]] for c in ("words", "suffixes", "counts")]
        lists = pc.split_pattern(pa.array(columns[0], pa.large_binary()).cast(pa.large_string()), "\n")
        strings = pa.concat_arrays([lists.flatten(), pa.array([""], pa.large_string())]).dictionary_encode()
        order = pc.sort_indices(strings.dictionary).to_numpy()
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        numbers, start, parts = rank[strings.indices.to_numpy()], 0, []
        for size, packed, times in zip(lists.value_lengths().to_pylist(), *columns[1:], strict=True):
            table = np.frombuffer(packed, np.min_scalar_type(size - 1)).reshape(LONGEST + 1, -1)
            times = np.frombuffer(times, f"u{len(times) // table.shape[1]}")
            parts.append((numbers[start : start + size][table], times.astype(np.int64)))
            start += size
        suffixes, counts = np.concatenate([p for p, _ in parts], axis=1), np.concatenate([c for _, c in parts])
        # Beginnings of the first and of the last suffix may go on in the ranges beside this one.
        ends = np.cumsum([len(c) for _, c in parts])
        edges = min(np.append(0, ends[:-1]), key=lambda i: suffixes[:, i].tolist()), max(ends - 1, key=lambda i: suffixes[:, i].tolist())
        found = chain(frequent_beginnings(suffixes, counts, least), *(beginnings_of(int(i), suffixes, counts) for i in edges))
        phrases = {tuple(suffixes[:n, i].tolist()): count for i, n, count in found}
        words = strings.dictionary.take(pa.array(order)).to_pylist()
        texts = pa.array([[words[w] for w in p] for p in phrases], pa.list_(pa.string()))
        return pa.table([texts, pa.array(phrases.values(), pa.int64())], ["words", "count"])

    blocks = docs.mapInArrow(sort, BLOCKS)
    counted = blocks.groupBy("range").applyInArrow(count, "words array<string>, count long")
    counted = counted.groupBy("words").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return counted.select(F.concat(F.array(F.url_decode(F.col("words")[0])), F.expr("slice(words, 2, size(words))")).alias("words"), "count")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about AT_ONCE characters of text."""
    for batch in batches:
        numbers = pc.utf8_length(batch["text"]).to_numpy().cumsum(dtype=np.int64) // AT_ONCE
        starts = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(numbers)], strict=True):
            yield batch.slice(start, end - start)


def _frequent_words(docs: DataFrame, least: int) -> np.ndarray:
    """Bitmap of the words that occur so often, over all languages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield pa.record_batch([f.cast(t) for f, t in zip(words_of(part["text"].to_pylist()).flatten().value_counts().flatten(), (pa.string(), pa.int64()), strict=True)], ["word", "count"])

    words = docs.mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    bit = F.crc32("word") % BITS + 1
    parts = words.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
    bitmap = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for number, part in parts.collect():
        bitmap[number - 1] = np.frombuffer(part, np.uint8)
    return bitmap.ravel()


def _borders(docs: DataFrame) -> list[list[str]]:
    """Suffixes that part all others into ranges of about the same size.

    They come from a sample to which every text adds in proportion to its length. It decides only
    where work is done.
    """
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, lang, picks in batch.itertuples(index=False):
                words, suffixes, counts = suffixes_of([text], [lang])
                if len(counts):
                    picked = np.random.default_rng(len(text)).choice(len(counts), picks, p=counts / counts.sum())
                    yield pd.DataFrame({"suffix": [words.take(pa.array(suffixes[:, i])).to_pylist() for i in picked]})

    picks = (F.octet_length("text") * (SAMPLED * ranges / total) + F.rand(1)).cast("int")
    sample = docs.select("text", "lang", picks.alias("picks")).where("picks > 0").mapInPandas(draw, "suffix array<string>")
    drawn = sorted(r[0] for r in sample.collect())
    return [drawn[len(drawn) * n // ranges] for n in range(1, ranges)] if drawn else []


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The top phrases of two to five words of every language, by how much they exceed chance.

    A phrase is cut in two where it holds together least. a, l, r and n count the phrase, its two
    parts and all words of the language; score is floor(1000 * a * n / (l * r)). Phrases that occur
    only inside one longer phrase are left out. Equal scores are ranked by a, then by the phrase.
    An empty table gives an empty one.
    """
    counts = stored(count_phrases(docs, least))
    lang = F.slice("words", 1, 1)
    cuts = counts.where(F.size("words") > 2).select("words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, size(words) - 2)")).alias("k"))
    cuts = cuts.select("*", lang.alias("lang"), F.expr("slice(words, 1, k + 1)").alias("left"), F.concat(lang, F.expr("slice(words, k + 2, size(words))")).alias("right"))
    for part, name in (("left", "l"), ("right", "r"), ("lang", "n")):
        cuts = cuts.join(counts.select(F.col("words").alias(part), F.col("count").alias(name)), part)
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", exact["a"] * 1000 * exact["n"], exact["l"] * exact["r"])
    cuts = stored(cuts.withColumn("score", score))
    # A longer phrase with the count of a shorter one also gives it to all phrases between them.
    inside = cuts.where("l = a").select(F.col("left").alias("words")).union(cuts.where("r = a").select("right"))
    weakest = cuts.groupBy("words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).join(inside.distinct(), "words", "left_anti")
    phrases = weakest.select(F.col("words")[0].alias("lang"), F.array_join(F.expr("slice(words, 2, size(words))"), " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = F.desc("score"), F.desc("a"), "phrase"
    for keys in (("lang", F.pmod(F.hash("phrase"), F.lit(PARTS))), ("lang",)):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents, for each language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
