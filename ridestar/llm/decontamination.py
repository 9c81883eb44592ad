"""Finds benchmark items inside documents.

Each item is compared with all windows of its own length.  To find them, the
SimHash of every window is looked up in a multi-index of the items' SimHashes:
64 bits are cut into four blocks, and if two fingerprints differ in at most
``RADIUS`` bits, some block differs in at most its share of them.  So looking up
the near values of every block finds all items within the radius, and few others.
Weighted-shingle similarity then decides: shingles of five words, each counted
as often as it occurs.

Items of nearly equal length share fingerprinted windows, so that there are few
lengths.  An item has two fingerprints of such a length, one from its first word on
and one up to its last, so every word counts and a copy may be damaged at either end.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
SHINGLE = 5
# Of copies damaged down to a similarity of 0.8 or a little more, 98 % are within this distance.
RADIUS = 13
BLOCKS = 4
# What to flip in each block to get all its near values.  If every block differed in more bits, all would in more than RADIUS.
NEAR = [np.array([v for v in range(1 << 16) if v.bit_count() <= (RADIUS - block) // BLOCKS], np.uint16) for block in range(BLOCKS)]
MIX = np.uint64(0x9E3779B97F4A7C15)
TOGETHER = 20_000  # words of short documents that are searched in one go
STEP = 16_384  # windows of one length that are fingerprinted in one go


def split_words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads numbers evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_keys(words: np.ndarray, width: int) -> np.ndarray:
    """A number for each run of ``width`` word numbers."""
    n = max(0, len(words) - width + 1)
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key = (key + words[i : i + n] + np.uint64(1)) * MIX
        key ^= key >> np.uint64(29)
    return key


def tell_repeats_apart(keys: np.ndarray) -> np.ndarray:
    """Numbers the shingles of a phrase repeated without a break, such as a row of
    equal words.  As one shingle they would outweigh all others in a fingerprint."""
    repeats = np.zeros(len(keys), bool)
    for period in range(1, SHINGLE + 1):
        repeats[period:] |= keys[period:] == keys[:-period]
    place = np.arange(len(keys))
    since = place - np.maximum.accumulate(np.where(repeats, 0, place))
    return keys + since.astype(np.uint64) * MIX


def votes(keys: np.ndarray) -> np.ndarray:
    """For each shingle, 1 or -1 for every bit of its hash."""
    bits = np.unpackbits(mixed(keys).astype("<u8").view(np.uint8), bitorder="little")
    return (2 * bits.view(np.int8) - 1).reshape(-1, 64)


def window_prints(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` shingles, from the running sums of their votes."""
    return np.packbits(sums[length:] - sums[:-length] > 0, bitorder="little").view("<u8")


def running_sums(ballots: np.ndarray, longest: int) -> np.ndarray:
    """Sums may wrap around: differences over up to ``longest`` shingles are right all the same."""
    kind = np.int8 if longest < 128 else np.int16 if longest < 32_768 else np.int64
    # Sums within groups of 64 shingles, all groups at once, then over the groups before.
    groups = np.zeros((len(ballots) // 64 + 1, 64, 64), kind)
    groups.reshape(-1, 64)[1 : len(ballots) + 1] = ballots
    for i in range(1, 64):
        groups[:, i] += groups[:, i - 1]
    groups[1:] += np.cumsum(groups[:-1, -1], axis=0, dtype=kind)[:, None]
    return groups.reshape(-1, 64)[: len(ballots) + 1]


def length_to_look_up(size: int) -> int:
    """How many of an item's ``size`` words, four fifths or more, each of its two fingerprints covers."""
    length = after = 1
    while after <= size:
        length, after = after, max(after + 1, after * 5 // 4)
    return length


class Blocks:
    """Fingerprints, found by the near values of each of their blocks."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        # By block: whether a value is near any fingerprint, where its fingerprints begin, and the fingerprints by value.
        self.tables = []
        for own, flips in zip(self.values(prints), NEAR):
            near = (own[:, None] ^ flips).ravel()
            count = np.bincount(near, minlength=1 << 16)
            first = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            self.tables.append((count > 0, first, np.argsort(near, kind="stable") // len(flips)))

    @staticmethod
    def values(prints: np.ndarray) -> np.ndarray:
        """The values of each block."""
        return prints.astype("<u8", copy=False).view(np.uint16).reshape(-1, BLOCKS).T

    def within_radius(self, found: np.ndarray) -> list[tuple[int, int]]:
        """(place in ``found``, number of the fingerprint) of all pairs that differ in at most ``RADIUS`` bits."""
        pairs = set()
        for values, (is_near, first, holders) in zip(self.values(found), self.tables):
            at = np.flatnonzero(is_near.take(values))
            begin = first[values[at]]
            count = first[1:][values[at]] - begin
            which = holders[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]
            at = np.repeat(at, count)
            close = np.flatnonzero(np.bitwise_count(found[at] ^ self.prints[which]) <= RADIUS)
            pairs.update(zip(at[close].tolist(), which[close].tolist()))
        return sorted(pairs)


class Items:
    """Benchmark items with their words, shingles and fingerprints.  Items without words are left out."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.words: dict[str, int] = {}
        self.ids, self.sizes, self.shingles, self.prints = [], [], [], []
        for item_id, text in items:
            found = split_words(text)
            if not found:
                continue
            for word in found:
                self.words[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) >> 1
            words = self.numbers(found)
            keys = shingle_keys(words, min(SHINGLE, len(words)))
            self.ids.append(item_id)
            self.sizes.append(len(words))
            self.shingles.append(Counter(keys.tolist()))
            count = max(1, length_to_look_up(len(words)) - SHINGLE + 1)
            found = window_prints(running_sums(votes(tell_repeats_apart(keys)), count), count)
            # By the word where it begins; one if it covers the whole item.
            self.prints.append({at: int(found[at]) for at in (0, len(found) - 1)})

    def numbers(self, words: list[str]) -> np.ndarray:
        """A number for each word.  Words that no item has are told apart by Python's
        hash, whose seed is the same for all of Spark's workers."""
        return np.fromiter(map(self.words.get, words, map(hash, words)), np.int64, len(words)).view(np.uint64)


class ItemSearch:
    """Looks for items in texts."""

    def __init__(self, items: Items, similarity: float):
        self.items, self.similarity = items, similarity
        self.longest = max(items.sizes, default=0)
        by_length = defaultdict(list)
        for item, size in enumerate(items.sizes):
            by_length[length_to_look_up(size)] += [(item, offset, value) for offset, value in items.prints[item].items()]
        # By shingle width: length to look up, its items with the places of their fingerprints, and these.
        self.lengths = defaultdict(list)
        for length, own in sorted(by_length.items()):
            blocks = Blocks(np.array([value for *_, value in own], np.uint64))
            self.lengths[min(length, SHINGLE)].append((length, [place for *place, _ in own], blocks))

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, int, int]]:
        """(place of the text, item_id, similarity, first word, words) of the best window of each item found."""
        some, size = {}, 0
        for number, text in enumerate(texts):
            words = self.items.numbers(split_words(text))
            if len(words) and self.longest:
                some[number] = words
                size += len(words)
            if size >= TOGETHER:
                yield from self._search(some)
                some, size = {}, 0
        if some:
            yield from self._search(some)

    def _search(self, texts: dict[int, np.ndarray]) -> Iterator[tuple[int, int, float, int, int]]:
        numbers = list(texts)
        sizes = np.array([len(w) for w in texts.values()])
        # The texts stand in a row, each with room for the longest item.
        room = np.maximum(sizes, self.longest)
        begins = np.cumsum(room) - room
        words = np.zeros(room.sum() + self.longest, np.uint64)
        for begin, own in zip(begins.tolist(), texts.values()):
            words[begin : begin + len(own)] = own
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for width, lengths in self.lengths.items():
            keys = shingle_keys(words, width)
            told_apart = tell_repeats_apart(keys)
            outside = np.ones(len(keys), bool)
            for begin, size in zip(begins.tolist(), sizes.tolist()):
                outside[begin : max(begin, begin + size - width + 1)] = False
            for low in range(0, int(room.sum()), STEP):
                part = slice(low, low + STEP + self.longest)
                ballots = votes(told_apart[part])
                ballots[outside[part]] = 0
                sums = running_sums(ballots, self.longest)
                for length, own, blocks in lengths:
                    shingles = length - width + 1
                    for at, which in blocks.within_radius(window_prints(sums[: STEP + shingles], shingles)):
                        (item, offset), at = own[which], low + at
                        text = int(np.searchsorted(begins, at, "right")) - 1
                        begin = int(begins[text])
                        # A window is as long as the item and within the text, or a whole text that is shorter.
                        size = min(self.items.sizes[item], int(sizes[text]))
                        start = min(max(0, at - begin - offset), int(sizes[text]) - size)
                        score = self._similarity(keys[begin + start : begin + start + max(0, size - width + 1)], item)
                        if score >= self.similarity and score > best.get((text, item), (0.0,))[0]:
                            best[text, item] = (score, start, size)
        for (text, item), found in sorted(best.items()):
            yield numbers[text], self.items.ids[item], *found

    def _similarity(self, keys: np.ndarray, item: int) -> float:
        own, wanted = Counter(keys.tolist()), self.items.shingles[item]
        common = (own & wanted).total()
        return common / (len(keys) + wanted.total() - common)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, items_per_pass: int = 20_000
) -> DataFrame:
    """One row for each document and benchmark item found in it: ``doc_id``,
    ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of the best window found.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are runs of letters, digits and underscores, in lower case.
    An item under five words is one shingle, so only its exact words match.
    Texts without words match nothing; repeated rows give repeated matches; an
    empty table gives an empty result.

    The documents are read once for every ``items_per_pass`` items, which bounds
    what is sent to each task.  No document is moved or compared with another.
    """
    spark = documents.sparkSession
    passes = -(-benchmark.count() // items_per_pass) or 1
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found = None
    for number in range(passes):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        items = spark.sparkContext.broadcast(Items([(r["item_id"], r["text"]) for r in part.select("item_id", "text").collect()]))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = ItemSearch(items.value, similarity)
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(ids[at], *hit) for at, *hit in finder.search(text.as_py() for text in batch.column(1))]
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        hits = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)
        found = hits if found is None else found.unionByName(hits)
    return found
