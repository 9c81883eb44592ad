"""Scores texts for toxicity with a lexicon that tolerates misspellings.

The lexicon is learned from labelled documents: words, and stems that many
words share, which occur in toxic texts and hardly elsewhere.  It is kept as a
trie.  A word is looked up by walking the trie together with the Levenshtein
automaton of the word, so terms one edit away are found without trying them
one by one.  The words around a hit tell abuse from quotation.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.config import checkpoint_root
from ridestar.llm.samples import even_sample

EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_~`/\\“”„«»‘’…"
QUOTES = "\"“”„«»"
# Words before a hit that report or discuss a term, and words near it that address a reader.
REPORTING = frozenset("said says called word term quote quoted wrote insult slur dit mot sagte wort dijo palabra".split())
ADDRESS = frozenset("you your you're u du dein dich tu te vous eres usted".split())
WINDOW = 5  # words on either side of a hit
STEM = (4, 8)  # lengths of stems
FUZZY = 5  # shortest term for which one edit is allowed
SKETCH = 32  # shingle hashes by which near copies are told


class Lexicon:
    """Weighted words and stems in a trie, intersected with Levenshtein automata.

    A state is the set of (trie node, edits spent) that the letters read so far
    can lead to, with at most one edit; nodes that no edit can save drop out.
    States and their transitions are made when first needed and kept, so that
    looking up a word takes one step per letter.
    """

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        self.words, self.stems = words, stems
        self.children: list[dict[str, int]] = [{}]
        self.depth = [0]
        self.term, self.stem = {}, {}  # weight by the node where a word or stem ends
        for terms, ends in ((words, self.term), (stems, self.stem)):
            for text, weight in terms.items():
                node = 0
                for char in text:
                    if char not in self.children[node]:
                        self.children[node][char] = len(self.children)
                        self.children.append({})
                        self.depth.append(self.depth[node] + 1)
                    node = self.children[node][char]
                ends[node] = weight
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: dict[tuple[int, str], int] = {}
        self.ends: list[tuple[float, float]] = []  # by state: weight of a stem reached, and of the word if it ends here
        self.start = self._number({(0, 0)})

    def _number(self, state: set[tuple[int, int]]) -> int:
        """The number of a state, after adding what skipping a letter of the lexicon reaches."""
        state = frozenset(state | {(c, 1) for n, e in state if e == 0 for c in self.children[n].values()})
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            reached = lambda ends: [ends[n] / (1 + e) for n, e in state if n in ends and (e == 0 or self.depth[n] >= FUZZY)]
            self.ends.append((max([0.0, *reached(self.stem)]), max([0.0, *reached(self.term)])))
        return self.numbers[state]

    def _step(self, state: int, char: str) -> int:
        after = set()
        for n, e in self.states[state]:
            if char in self.children[n]:
                after.add((self.children[n][char], e))
            if e == 0:
                after.add((n, 1))  # a letter too many
                after.update((c, 1) for c in self.children[n].values())  # another letter
        return self._number(after)

    def weight(self, word: str) -> float:
        """Of the best entry that ``word`` matches: itself or a stem it starts
        with, or half that of a word or stem one edit away."""
        state, best = self.start, 0.0
        for char in word:
            after = self.steps.get((state, char))
            if after is None:
                after = self.steps[state, char] = self._step(state, char)
            state = after
            if not self.states[state]:
                return best
            best = max(best, self.ends[state][0])
        return max(best, self.ends[state][1])


class Matcher:
    """Remembers the weight of every token it has met, up to ``most`` tokens."""

    def __init__(self, lexicon: Lexicon, most: int = 1_000_000):
        self.lexicon, self.most, self.known = lexicon, most, {}

    def hits(self, tokens: list[str]) -> list[tuple[int, float]]:
        """(position, weight) of the tokens that match."""
        new = set(tokens).difference(self.known)
        if len(self.known) + len(new) > self.most:
            self.known = {}
            new = set(tokens)
        for token in new:
            self.known[token] = self.lexicon.weight(token.strip(EDGES))
        weights = np.fromiter(map(self.known.__getitem__, tokens), float, len(tokens))
        return [(int(i), float(weights[i])) for i in np.flatnonzero(weights)]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Weight of the strongest hit, and of all hits per word and in total
        on a logarithmic scale; hits are weighed by their context."""
        tokens = (text or "").lower().split()
        found = [w * context(tokens, i) for i, w in self.hits(tokens)]
        if not found:
            return 0.0, 0.0, 0.0
        return max(found), float(np.log1p(100 * sum(found) / len(tokens))), float(np.log1p(sum(found)))


def quoted(before: list[str], token: str, after: list[str]) -> bool:
    """Whether the nearest mark before the token opens a quotation and the
    nearest after it closes one.  A mark that stands alone may do either."""
    opens = lambda t: t[0] in QUOTES
    closes = lambda t: t.rstrip(".,;:!?").endswith(tuple(QUOTES))
    alone = lambda t: not t.strip(EDGES)
    marked = lambda t: opens(t) or closes(t)
    left, right = next(filter(marked, reversed(before)), None), next(filter(marked, after), None)
    opened = opens(token) or (left is not None and (alone(left) or not closes(left)))
    closed = closes(token) or (right is not None and (alone(right) or not opens(right)))
    return opened and closed


def context(tokens: list[str], at: int) -> float:
    """1 for a plain hit, less where the words around it quote or report the
    term, more where they address someone."""
    before, after = tokens[max(0, at - WINDOW) : at], tokens[at + 1 : at + 1 + WINDOW]
    score = 1.0
    if quoted(before, tokens[at], after):
        score *= 0.3
    if any(t.strip(EDGES) in REPORTING for t in before):
        score *= 0.5
    if any(t.strip(EDGES) in ADDRESS for t in [*before, *after]):
        score *= 1.5
    return score


def entries(text: str | None) -> Iterable[str]:
    """Candidate lexicon entries of a text: its words, marked by a final space, and their stems."""
    for word in {t.strip(EDGES) for t in (text or "").lower().split()}:
        if word:
            yield word + " "
            yield from (word[:n] for n in range(STEM[0], min(STEM[1], len(word)) + 1))


def sketch(text: str | None) -> list[int]:
    """The smallest hashes of the text's three-word shingles."""
    words = (text or "").lower().split()
    shingles = {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
    return sorted(xxhash.xxh64_intdigest(s.encode()) >> 1 for s in shingles)[:SKETCH]


def one_of_near_copies(texts: DataFrame) -> DataFrame:
    """``texts`` (``text``, ``toxic``) without those that share half their
    sketch with another of the same label.  Only sketches come to the driver."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sketch(t.as_py()) for t in batch.column(2)], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), batch.column(1), found], names=["key", "toxic", "sketch"])

    keyed = texts.withColumn("key", F.xxhash64("text"))
    rows = keyed.select("key", "toxic", "text").mapInArrow(sketches, "key long, toxic int, sketch array<long>").collect()
    holders: dict[tuple[int, int], list[int]] = defaultdict(list)
    copies = []
    for key, toxic, hashes in sorted(rows):
        shared = Counter(other for h in hashes for other in holders.get((toxic, h), ()))
        if shared and 2 * max(shared.values()) >= len(hashes):
            copies.append((key, toxic))
            continue
        for h in hashes:
            holders[toxic, h].append(key)
    left_out = texts.sparkSession.createDataFrame(copies, "key long, toxic int")
    return keyed.join(F.broadcast(left_out), ["key", "toxic"], "left_anti").select("text", "toxic")


def learn_lexicon(sample: DataFrame, least_documents: int = 5, most: int = 20_000) -> Lexicon:
    """The entries that mark toxic texts of the sample: found in at least
    ``least_documents`` of them, 50 times as often as in clean ones, and too
    often for chance.  The ``most`` frequent ones are looked at.

    How large a part of all toxic texts an entry marks doesn't matter, so the
    terms of a rare language enter too.  Near copies count once: they share all
    their words, which would look like terms of many texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                found[label].update(set(entries(text.as_py())))
        for label, counts in found.items():
            if counts:
                names = ["entry", "n_toxic", "n_clean"]
                numbers = pa.array(counts.values(), pa.int64())
                none = pa.array(np.zeros(len(counts), np.int64))
                yield pa.record_batch([pa.array(counts, pa.string()), *((numbers, none) if label else (none, numbers))], names=names)

    checkpoint_root(sample.sparkSession)
    texts = one_of_near_copies(sample.select("text", F.col("toxic").cast("int").alias("toxic")).distinct().checkpoint())
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return Lexicon({}, {})
    rate = lambda n, total: (F.col(n) + 0.1) / (total + 1)
    counts = (
        texts.mapInArrow(count, "entry string, n_toxic long, n_clean long")
        .groupBy("entry")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .filter(F.col("n_toxic") + F.col("n_clean") >= least_documents)
        .checkpoint()
    )
    # Chernoff's bound on the chance that an entry as common in clean texts is found in so many toxic ones.
    # With the chance under one in all entries tried, less than one gets in by luck.
    n = F.col("n_toxic") + F.col("n_clean")
    part = lambda name, total: F.when(F.col(name) > 0, F.col(name) * F.log(F.col(name) * (toxic + clean) / (n * total))).otherwise(0.0)
    surprise = part("n_toxic", toxic) + part("n_clean", clean)
    found = (
        counts.filter((F.col("n_toxic") >= least_documents) & (rate("n_toxic", toxic) >= 50 * rate("n_clean", clean)))
        .filter(surprise > float(np.log(max(1, counts.count()))))
        .orderBy(F.desc("n_toxic"), "entry")
        .limit(most)
        .collect()
    )
    return Lexicon(*most_telling({r["entry"]: r["n_toxic"] for r in found}))


def most_telling(counts: dict[str, int]) -> tuple[dict[str, float], dict[str, float]]:
    """Words and stems to keep of a family of entries that start alike.

    All whole words stay, so that each is also found when its end is misspelled.
    A stem gives way to a longer entry that is nearly as frequent, which says
    the same more exactly.  Of the other stems, only the shortest is kept.
    """
    replaced = {e[:-1] for e, n in counts.items() if n >= 0.9 * counts.get(e[:-1], n + 1e9)}
    words, stems = {e[:-1]: 1.0 for e in counts if e.endswith(" ")}, {}
    for entry in sorted(set(counts) - replaced, key=len):
        if not entry.endswith(" ") and not any(entry[:n] in stems for n in range(STEM[0], len(entry))):
            stems[entry] = 1.0
    return words, stems


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    slopes: np.ndarray
    offset: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.slopes + self.offset, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, documents_per_label: int = 3000) -> ToxicityModel:
    """Learns the lexicon and how much hits count, from ``documents``
    (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    The sample is bounded: about ``documents_per_label`` documents of each
    label.
    """
    # Labels are sampled before texts are looked up, so only the sample's size is sent around.
    chosen = even_sample(labels.select("doc_id", "toxic"), "toxic", documents_per_label)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    lexicon = learn_lexicon(sample)
    rows = _with_features(sample.select("toxic", "text"), lexicon).toPandas().sort_values(["key", "f0", "f1", "f2"])
    x, y = rows[["f0", "f1", "f2"]].to_numpy(), rows["key"].to_numpy(float)
    slopes, offset = np.zeros(3), 0.0
    if len(rows) and 0 < y.mean() < 1:
        balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        for _ in range(3000):
            miss = balance * (1 / (1 + np.exp(-(x @ slopes + offset))) - y)
            slopes = np.maximum(0, slopes - 0.5 * (x.T @ miss / len(y) + 1e-3 * slopes))
            offset -= 0.5 * miss.mean()
    return ToxicityModel(lexicon, slopes, float(offset) if len(rows) else -1.0)


def _with_features(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``key`` (the first column) and the features of the text in the second."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            found = np.array([matcher.features(t.as_py()) for t in batch.column(1)], float).reshape(-1, 3)
            yield pa.record_batch([batch.column(0), *map(pa.array, found.T.copy())], names=["key", "f0", "f1", "f2"])

    key, text = rows.columns
    return rows.select(F.col(key).cast("long"), text).mapInArrow(find, "key long, f0 double, f1 double, f2 double")


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row of ``documents``
    (``doc_id``, ``text``).  A null or empty text has no hits and gets the
    score of any text without hits.  Whole texts are read, however long."""
    odds = F.lit(model.offset)
    for i, slope in enumerate(model.slopes):
        odds = odds + F.lit(float(slope)) * F.col(f"f{i}")
    return _with_features(documents.select("doc_id", "text"), model.lexicon).select(
        F.col("key").alias("doc_id"), (1 / (1 + F.exp(-odds))).alias("score")
    )
