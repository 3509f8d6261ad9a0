"""Detect benchmark contamination in documents, tolerating changes in case, punctuation and occasional words.

A passage is a document span with the same length as the benchmark item. It is shorter only if the document is shorter,
or if a matching shingle aligns the item across a document boundary. Each document shingle is looked up in an index of
item shingles. The matches give an upper bound on each passage's cosine similarity, and every passage whose bound
reaches the threshold is verified with the exact cosine, so there are no false negatives.

Several passages can tie, for example around a truncated item. To break ties, a sliding window computes a SimHash of
word bigrams at each position. Multi-index hashing on 16-bit blocks (Norouzi, Punjani and Fleet, 2012) finds every item
fingerprint within a Hamming radius. Item lengths are rounded down to a fixed series of window sizes, and each item is
indexed by all its windows of that size.

Only the benchmark is distributed to executors, in shards of bounded size. Documents are never shuffled.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.blocks import TextBlock, Words, decoded, map_text_blocks, concat_ranges
from tillage.llm.expressions import text_or_empty
from tillage.llm.fuse_filter import mix64
from tillage.session import union_by_name
from tillage.storage.files import Folder
from tillage.storage.scratch import create_scratch_folder, stage

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, similarity: double, first_word: int, words: int>>"
)
_WINDOWS_PER_BATCH = 16_384
# Maximum gap in words between window sizes, so that even a very long item has few windows.
_MAX_SIZE_GAP = 32
# Slack subtracted from bounds, so that rounding errors never exclude a passage exactly at the threshold.
_TOLERANCE = 1e-6
# Fixed-point scale for squared weights, to avoid floating-point drift in sliding-window sums.
_WEIGHT_SCALE = 1 << 60


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching criteria and search settings for leak detection.

    A passage leaks an item if the cosine similarity of their `shingle_words`-word shingles is at least
    `min_similarity`. Shingles are TF-IDF weighted across the items, which downweights common phrases. Window sizes
    grow by the factor `size_step`; at 1, every length has its own size. `size_step` and `radius` only affect
    tie-breaking between passages, never whether a leak is detected. The benchmark is split into shards of about
    `max_share_bytes` of text, with one pass over the documents per shard.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    size_step: float = 1.25
    max_share_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 2
            or not 0 <= self.radius < 64
            or self.size_step < 1
            or self.max_share_bytes < 1
        ):
            raise ValueError(f"unusable settings: {self}")
        if self.min_similarity <= 0:
            raise ValueError(
                "min_similarity must be positive, or every passage would leak every item"
            )

    def window_words(self, item_length: int) -> int:
        """Return the largest window size that fits in an item of `item_length` words."""
        size = self.shingle_words
        while (
            next_size := max(
                size + 1, min(int(size * self.size_step), size + _MAX_SIZE_GAP)
            )
        ) <= item_length:
            size = next_size
        return size


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best passage for each row of `docs` and each `benchmark` item (`item_id`, `text`) that it leaks.

    The output columns are `doc_id`, `item_id`, `similarity`, `first_word` (zero-based offset) and `words` (length).
    Ties are broken by fingerprint distance, then by earliest position. Duplicate documents produce duplicate rows,
    duplicate items are deduplicated, and null ids are preserved. Null or empty texts never match, nor do items shorter
    than one shingle. The result is empty if either input is empty.
    """
    leak_dfs = (
        docs.select("doc_id", F.inline(leaks))
        for leaks in _build_leak_columns(benchmark, config)
    )
    return union_by_name(map(stage, leak_dfs))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak, preserving all columns."""
    for shard, leaks in enumerate(_build_leak_columns(benchmark, config)):
        docs = (stage(docs) if shard else docs).filter(F.size(leaks) == 0)
    return docs


def _build_leak_columns(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    """Yield one expression per benchmark shard that lists the leaks in the `text` column.

    Each shard is indexed in a task and written to the shared folder. The expression references the shard by name only.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    num_items, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + 8)
    ).first()
    num_shards = math.ceil((total_bytes or 1) / config.max_share_bytes)
    items = items.withColumn(
        "share", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    )

    def extract_distinct_shingles(texts: list[bytes]) -> list[list[str]]:
        words = _normalize_and_tokenize(texts)
        return [
            list(_shingles(words.between(*bounds), config.shingle_words))
            for bounds in pairwise(words.firsts)
        ]

    shingles = items.select(
        "share",
        F.explode(
            map_text_blocks(extract_distinct_shingles, "array<string>", "text")
        ).alias("shingle"),
    )
    counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("items"), F.collect_set("share").alias("shares")
    )
    common_shingles = stage(
        counts.filter("items > 1").select(
            F.explode("shares").alias("share"), "shingle", "items"
        )
    )

    def build_shard_index(
        key: tuple, shard_items: pa.Table, shingle_counts: pa.Table
    ) -> pa.Table:
        frequencies = dict(
            zip(
                shingle_counts["shingle"].to_pylist(),
                shingle_counts["items"].to_pylist(),
            )
        )
        finder = _LeakFinder(
            shard_items["item_id"].to_pylist(),
            shard_items["text"].to_pylist(),
            frequencies,
            num_items,
            config,
        )
        return pa.table(
            {"share": [key[0].as_py()], "finder": [cloudpickle.dumps(finder)]}
        )

    spark = benchmark.sparkSession
    folder = Folder(spark, create_scratch_folder(spark, "benchmark"))
    distinct_items = items.select(
        "share", "item_id", F.col("text").cast("binary")
    ).distinct()
    by_shard = distinct_items.groupBy("share").cogroup(common_shingles.groupBy("share"))
    by_shard.applyInArrow(
        build_shard_index, "share bigint, finder binary"
    ).write.parquet(folder.path, "append", "share")
    shard_names = sorted(folder.glob("share=*"))
    if not shard_names:
        yield F.array().cast(_LEAKS_SCHEMA)
    get_local_path = _distribute_folder(spark, folder.path)
    for shard_name in shard_names:
        yield map_text_blocks(
            _LazyLeakFinder(get_local_path, shard_name), _LEAKS_SCHEMA, "text"
        )


def _distribute_folder(spark: SparkSession, folder: str) -> Callable[[], str]:
    """Return a function that resolves a shared folder's local path. Executors fetch a copy unless it is mounted."""
    if folder.startswith("file:"):
        return lambda: folder.removeprefix("file:")
    spark.sparkContext.addFile(folder, recursive=True)
    return lambda: SparkFiles.get(folder.rpartition("/")[2])


class _LazyLeakFinder:
    """Loads a shard's `_LeakFinder` from the shared folder on first use in a task."""

    def __init__(self, get_local_path: Callable[[], str], shard_name: str) -> None:
        self._folder = get_local_path
        self._name = shard_name
        self._finder = None

    def __call__(self, texts: list[bytes]) -> list[list[tuple]]:
        if self._finder is None:
            (path,) = Path(self._folder(), self._name).glob("part-*.parquet")
            with pq.ParquetFile(path) as parquet_file:
                self._finder = cloudpickle.loads(
                    parquet_file.read(use_threads=False)["finder"][0].as_py()
                )
        return self._finder(texts)


class HammingIndex:
    """Finds all indexed 64-bit fingerprints within Hamming distance `radius` of a query.

    Each of the four 16-bit blocks has a tolerance of a quarter of the radius. Two fingerprints that exceed it in every
    block also exceed the radius, so indexing each under all block values within the tolerance gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(1 << 16, dtype=np.uint16)
        for block, keys in enumerate(_blocks(fingerprints)):
            flip_masks = values[
                np.bitwise_count(values).astype(int) <= (radius - block) // 4
            ]
            buckets = (keys[:, None] ^ flip_masks).ravel()
            counts = np.bincount(buckets, minlength=len(values))
            postings = np.argsort(buckets) // max(len(flip_masks), 1)
            offsets = np.append(0, np.cumsum(counts))
            self._tables.append(
                (counts > 0, offsets.astype(np.int32), postings.astype(np.int32))
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (query index, fingerprint index, distance) for every pair within the radius."""
        matches = set()
        for keys, (is_occupied, offsets, postings) in zip(
            _blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(keys))
            buckets = keys[hits].astype(np.intp)
            counts = offsets[buckets + 1] - offsets[buckets]
            query_idx = np.repeat(hits, counts)
            candidate_idx = postings[concat_ranges(offsets[buckets], counts)]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._prints[candidate_idx]
            )
            in_radius = np.flatnonzero(distances <= self._radius)
            matches.update(
                zip(
                    query_idx[in_radius].tolist(),
                    candidate_idx[in_radius].tolist(),
                    distances[in_radius].tolist(),
                )
            )
        return matches


class SlidingSimHash:
    """Computes SimHash fingerprints for sliding windows over word hashes, using per-bit prefix sums."""

    def __init__(self, word_hashes: np.ndarray, max_words: int) -> None:
        bigram_hashes = mix64(word_hashes[:-1] * np.uint64(31) + word_hashes[1:])
        self._count_type = np.min_scalar_type(max_words)
        bits = np.unpackbits(
            np.append(np.uint64(0), bigram_hashes).view(np.uint8)
        ).reshape(-1, 64)
        # Several counters are packed into each 64-bit sum. Overflow between them cancels out when two sums are
        # subtracted, since each window's count fits in its own field.
        self._sums = np.cumsum(
            bits.astype(self._count_type, copy=False).view(np.uint64), axis=0
        )

    def windows(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of every full window of `window_size` words."""
        num_bigrams = window_size - 1
        bit_counts = (
            (self._sums[num_bigrams:] - self._sums[:-num_bigrams])
            .ravel()
            .view(self._count_type)
        )
        return np.packbits(bit_counts > num_bigrams // 2).view(np.uint64)


class _ShingleIndex:
    """Inverted index that finds all passages sharing enough shingles with an item to reach `min_similarity`.

    A shingle's mass is its fraction of the squared norm of the item's vector. By the Cauchy-Schwarz inequality, a
    passage's squared cosine is at most the total mass of its matching shingles. Duplicates and hash collisions can
    only raise that bound.
    """

    def __init__(
        self,
        items: Words,
        squared_weight: Callable[[str], int],
        config: LeakSearchConfig,
    ) -> None:
        self._size = config.shingle_words
        self._spans = np.diff(items.firsts) - self._size + 1
        self._needed = np.full(len(self._spans), config.min_similarity**2 - _TOLERANCE)
        keys = _hash_shingles(_hash_words(items), self._size)
        masses = np.zeros(len(keys))
        for item_idx in np.flatnonzero(self._spans > 0):
            start, stop = items.firsts[item_idx : item_idx + 2]
            shingles = _build_shingles(items.between(start, stop), self._size)
            counts, positions = Counter(shingles), {
                shingle: i for i, shingle in enumerate(shingles, start)
            }
            by_weight = sorted(counts, key=squared_weight)
            item_masses = np.array(
                [
                    counts[shingle] ** 2 * squared_weight(shingle)
                    for shingle in by_weight
                ],
                float,
            )
            item_masses /= item_masses.sum()
            # Prune the most frequent shingles and assume they match, so boilerplate does not retrieve every item.
            is_pruned = np.cumsum(item_masses) < self._needed[item_idx] / 4
            self._needed[item_idx] -= item_masses[is_pruned].sum()
            masses[[positions[shingle] for shingle in by_weight]] = np.where(
                is_pruned, 0, item_masses
            )
        indexed = np.flatnonzero(masses)
        indexed = indexed[np.argsort(keys[indexed])]
        self._keys = keys[indexed]
        self._items = items.owners(indexed)
        self._masses = masses[indexed]
        self._is_listed = np.zeros(16 << len(indexed).bit_length(), bool)
        self._is_listed[self._slots(self._keys)] = True

    def search(
        self, words: Words, word_hashes: np.ndarray
    ) -> dict[tuple[int, int], list[range]]:
        """Return candidate passage start ranges per (text, item). A passage may extend past either end of the text."""
        keys = _hash_shingles(word_hashes, self._size)
        positions = np.flatnonzero(self._is_listed.take(self._slots(keys)))
        starts, stops = (
            np.searchsorted(self._keys, keys[positions], side)
            for side in ("left", "right")
        )
        positions, entries = np.repeat(positions, stops - starts), concat_ranges(
            starts, stops - starts
        )
        order = np.argsort(self._items[entries], kind="stable")
        positions, items, masses = (
            positions[order],
            self._items[entries[order]],
            self._masses[entries[order]],
        )
        # Treat each hit as a passage's first match, and find the hit at which it accumulates the required mass.
        cum_masses = np.cumsum(masses)
        hits = np.arange(len(positions))
        last_hits = np.maximum(
            np.searchsorted(cum_masses, cum_masses - masses + self._needed[items]), hits
        )
        hits = np.flatnonzero(last_hits < np.searchsorted(items, items, "right"))
        items = items[hits]
        max_starts = positions[hits]
        last_positions = positions[last_hits[hits]]
        texts = words.owners(max_starts)
        min_starts = last_positions - self._spans[items] + 1
        is_valid = (min_starts <= max_starts) & (
            texts == words.owners(last_positions + self._size - 1)
        )
        candidates = defaultdict(list)
        for text_idx, item_idx, first, last in np.column_stack(
            [texts, items, min_starts, max_starts]
        )[is_valid].tolist():
            start_ranges = candidates[text_idx, item_idx]
            if start_ranges and first <= start_ranges[-1].stop:
                first = start_ranges.pop().start
            start_ranges.append(range(first, last + 1))
        return candidates

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._is_listed) - 1)


class _LeakFinder:
    """Shingle and window indexes for one benchmark shard. Calling it with texts returns the leaks in each text."""

    def __init__(
        self,
        ids: Sequence[int],
        texts: list[bytes],
        frequencies: Mapping[str, int],
        num_items: int,
        config: LeakSearchConfig,
    ) -> None:
        self._ids = ids
        self._frequencies = frequencies
        self._search = config
        self._squares = {
            n: int(math.log1p(num_items / n) ** 2 * _WEIGHT_SCALE)
            for n in {1, *frequencies.values()}
        }
        self._items = _normalize_and_tokenize(texts)
        self._shingles = _ShingleIndex(self._items, self._square_weight, config)
        hashes = _hash_words(self._items)
        fingerprints = defaultdict(list)
        self._origins = defaultdict(list)
        for item_idx, (start, stop) in enumerate(pairwise(self._items.firsts.tolist())):
            if stop - start >= config.shingle_words:
                size = config.window_words(stop - start)
                fingerprints[size].append(
                    SlidingSimHash(hashes[start:stop], size).windows(size)
                )
                self._origins[size] += [
                    (item_idx, offset) for offset in range(stop - start - size + 1)
                ]
        self._indexes = {
            size: HammingIndex(np.concatenate(arrays), config.radius)
            for size, arrays in fingerprints.items()
        }

    def __call__(self, texts: list[bytes]) -> list[list[tuple]]:
        words = _normalize_and_tokenize(texts)
        hashes = _hash_words(words)
        leaks = [[] for _ in texts]
        for (text_idx, item_idx), start_ranges in self._shingles.search(
            words, hashes
        ).items():
            text_range = range(*words.firsts[text_idx : text_idx + 2].tolist())
            if passage := self._best_passage(
                words, hashes, text_range, item_idx, start_ranges
            ):
                leaks[text_idx].append((self._ids[item_idx], *passage))
        return leaks

    def _best_passage(
        self,
        words: Words,
        hashes: np.ndarray,
        text_range: range,
        item_idx: int,
        start_ranges: list[range],
    ) -> tuple[float, int, int] | None:
        """Return (similarity, word offset, length) of the best candidate passage, or None if none is a leak."""
        item_words = self._items.between(*self._items.firsts[item_idx : item_idx + 2])
        length = len(item_words)
        item_shingles = _build_shingles(item_words, self._search.shingle_words)
        cosines = dict(
            leak
            for starts in start_ranges
            for leak in self._verified(words, text_range, item_shingles, starts)
        )
        if not cosines:
            return None
        max_cosine = max(cosines.values())
        distances = {
            start: math.inf for start, cosine in cosines.items() if cosine == max_cosine
        }
        if len(distances) > 1:
            for starts in start_ranges:
                for start, distance in self._alignments(
                    hashes,
                    _covered_word_range(starts, length, text_range),
                    item_idx,
                    length,
                ):
                    if start in distances:
                        distances[start] = min(distances[start], distance)
        _, start = min((distance, start) for start, distance in distances.items())
        passage = _covered_word_range(range(start, start + 1), length, text_range)
        return max_cosine, passage.start - text_range.start, len(passage)

    def _verified(
        self, words: Words, text_range: range, item_shingles: list[str], starts: range
    ) -> Iterator[tuple[int, float]]:
        """Yield (start, cosine) for each passage that leaks the item, updating the cosine as the window slides."""
        size = self._search.shingle_words
        item_counts = Counter(item_shingles)
        word_range = _covered_word_range(
            starts, len(item_shingles) + size - 1, text_range
        )
        shingles = _build_shingles(
            words.between(word_range.start, word_range.stop), size
        )
        weights = list(map(self._square_weight, shingles))
        item_norm_sq = sum(
            count * count * self._square_weight(shingle)
            for shingle, count in item_counts.items()
        )
        window_counts, dot_product, window_norm_sq, prev_stop = (
            dict.fromkeys(shingles, 0),
            0,
            0,
            0,
        )
        for offset, start in enumerate(starts, starts.start - word_range.start):
            stop = min(offset + len(item_shingles), len(shingles))
            updates = [(i, 1) for i in range(prev_stop, stop)] + (
                [(offset - 1, -1)] if offset > 0 else []
            )
            for i, delta in updates:
                shingle = shingles[i]
                dot_product += delta * item_counts.get(shingle, 0) * weights[i]
                window_norm_sq += (2 * delta * window_counts[shingle] + 1) * weights[i]
                window_counts[shingle] += delta
            prev_stop = stop
            cosine = round(dot_product / math.sqrt(window_norm_sq * item_norm_sq), 9)
            if cosine >= self._search.min_similarity:
                is_full_length = stop - max(offset, 0) == min(
                    len(item_shingles), len(text_range) - size + 1
                )
                if is_full_length or any(
                    map(
                        eq,
                        shingles[max(offset, 0) : stop],
                        item_shingles[max(-offset, 0) :],
                    )
                ):
                    yield start, cosine

    def _alignments(
        self, hashes: np.ndarray, word_range: range, item_idx: int, length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (implied item start, Hamming distance) for each window within the radius of an item window."""
        size = self._search.window_words(length)
        step = max(_WINDOWS_PER_BATCH, size)
        for batch_start in range(word_range.start, word_range.stop - size + 1, step):
            simhash = SlidingSimHash(
                hashes[
                    batch_start : min(batch_start + step + size - 1, word_range.stop)
                ],
                size,
            )
            for window_idx, fingerprint_idx, distance in self._indexes[size].search(
                simhash.windows(size)
            ):
                matched_item_idx, offset = self._origins[size][fingerprint_idx]
                if matched_item_idx == item_idx:
                    yield batch_start + window_idx - offset, distance

    def _square_weight(self, shingle: str) -> int:
        return self._squares[self._frequencies.get(shingle, 1)]


def _covered_word_range(starts: range, length: int, text_range: range) -> range:
    """Return the word range covered by passages of `length` words beginning at `starts`, clipped to the text."""
    return range(
        max(starts[0], text_range.start), min(starts[-1] + length, text_range.stop)
    )


def _normalize_and_tokenize(texts: list[bytes]) -> Words:
    return TextBlock(
        [unicodedata.normalize("NFKC", text).casefold() for text in decoded(texts)]
    ).words


def _hash_words(words: Words) -> np.ndarray:
    vocabulary = words.spellings.cast("large_binary").to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]


def _shingles(words: list[str], size: int) -> Counter[str]:
    return Counter(_build_shingles(words, size))


def _build_shingles(words: list[str], size: int) -> list[str]:
    return list(map(" ".join, zip(*(words[shift:] for shift in range(size)))))


def _hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    keys = np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64)
    for shift in range(size):
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys += word_hashes[shift : shift + len(keys)]
    return keys


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, 4).T
