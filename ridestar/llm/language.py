"""Names the language of documents with a small recurrent network over bytes.

Two gated recurrent units read the bytes of a word, one from each end, and
every byte position gets a probability for each language.  A document's
probabilities are the mean over all its positions.  The network is trained
with numpy by backpropagation through time on words of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.llm.samples import even_sample

LETTERS = re.compile(r"[^\W\d_]+")
PIECE = 32  # bytes the network reads at once; longer words are read piece by piece
UNDETERMINED = "und"


def words_of(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case."""
    found = LETTERS.findall((text or "").lower())
    if all(map(str.isalpha, found)):
        return found
    # ``\w`` takes signs such as fractions and circled digits for letters.
    return [word for word in ("".join(filter(str.isalpha, w)) for w in found) if word]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Reader:
    """One gated recurrent unit.  ``inputs`` has a row per byte value."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.hidden = hidden
        self.inputs = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
        self.state = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 3 * hidden)).astype(np.float32)

    def forward(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each of the bytes ``x`` (words, length), with what
        ``backward`` needs appended to ``keep``."""
        k = self.hidden
        h = np.zeros((len(x), k), np.float32)
        out = np.empty((len(x), x.shape[1], k), np.float32)
        for t in range(x.shape[1]):
            a, u = self.inputs[x[:, t]], h @ self.state
            gates = _sigmoid(a[:, : 2 * k] + u[:, : 2 * k])
            update, reset = gates[:, :k], gates[:, k:]
            new = np.tanh(a[:, 2 * k :] + reset * u[:, 2 * k :])
            if keep is not None:
                keep.append((h, update, reset, new, u[:, 2 * k :]))
            h = new + update * (h - new)
            out[:, t] = h
        return out

    def backward(self, x: np.ndarray, keep: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``inputs`` and ``state``, back through all positions."""
        d_inputs, d_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        dh = np.zeros((len(x), self.hidden), np.float32)
        for t in reversed(range(x.shape[1])):
            h, update, reset, new, u = keep[t]
            dh = dh + d_out[:, t]
            d_new = dh * (1 - update) * (1 - new * new)
            d_update = dh * (h - new) * update * (1 - update)
            d_reset = d_new * u * reset * (1 - reset)
            np.add.at(d_inputs, x[:, t], np.concatenate([d_update, d_reset, d_new], axis=1))
            d_u = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_state += h.T @ d_u
            dh = dh * update + d_u @ self.state.T
        return [d_inputs, d_state]


class ByteTagger:
    """Bidirectional reader with a language probability for every byte."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [Reader(hidden, rng), Reader(hidden, rng)]
        self.out = rng.normal(0, 0.1, (2 * hidden, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def label(self, x: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (words, length, languages) and the states behind them."""
        ahead = self.readers[0].forward(x, keep and keep[0])
        back = self.readers[1].forward(x[:, ::-1], keep and keep[1])[:, ::-1]
        states = np.concatenate([ahead, back], axis=2)
        scores = states @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradients in the order of ``weights``."""
        keep: tuple[list, list] = ([], [])
        p, states = self.label(x, keep)
        rows = np.arange(len(x))
        loss = -np.log(np.maximum(p[rows, :, y], 1e-9)).mean()
        d = p.copy()
        d[rows, :, y] -= 1
        d /= x.size
        d_states = d @ self.out.T
        k = self.readers[0].hidden
        return float(loss), [
            *self.readers[0].backward(x, keep[0], d_states[:, :, :k]),
            *self.readers[1].backward(x[:, ::-1], keep[1], d_states[:, ::-1, k:]),
            np.einsum("ntk,ntc->kc", states, d),
            d.sum(axis=(0, 1)),
        ]

    def weights(self) -> list[np.ndarray]:
        return [w for r in self.readers for w in (r.inputs, r.state)] + [self.out, self.bias]

    def train(self, words: list[bytes], labels: np.ndarray, steps: int = 1500, batch: int = 256, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on batches of words of one length."""
        rng = np.random.default_rng(seed)
        lengths = np.array([len(w) for w in words])
        groups = {}
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            groups[n] = (np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(-1, n), labels[at])
        sizes = np.array([len(x) * n for n, (x, _) in groups.items()], float)
        mean = [np.zeros_like(w) for w in self.weights()]
        square = [np.zeros_like(w) for w in self.weights()]
        for step in range(1, steps + 1):
            x, y = groups[rng.choice(list(groups), p=sizes / sizes.sum())]
            pick = rng.integers(0, len(x), min(batch, len(x)))
            _, found = self.gradients(x[pick], y[pick])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1))) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, g, m, s in zip(self.weights(), found, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= pace * m / (np.sqrt(s) + 1e-8)

    def pool(self, words: list[str]) -> np.ndarray:
        """For each word, the sum of its positions' probabilities and their number."""
        total = np.zeros((len(words), len(self.languages) + 1), np.float32)
        pieces: dict[int, tuple[list[int], list[bytes]]] = {}
        for i, word in enumerate(words):
            data = word.encode("utf-8", "surrogatepass")
            for start in range(0, len(data), PIECE):
                piece = data[start : start + PIECE]
                at, texts = pieces.setdefault(len(piece), ([], []))
                at.append(i)
                texts.append(piece)
        for n, (at, texts) in pieces.items():
            for start in range(0, len(at), 8192):
                part = slice(start, start + 8192)
                x = np.frombuffer(b"".join(texts[part]), np.uint8).reshape(-1, n)
                np.add.at(total[:, :-1], at[part], self.label(x)[0].sum(axis=1))
                np.add.at(total[:, -1], at[part], n)
        return total


class Pooled:
    """Word sums by word, so that a repeated word is read once.  Starts anew
    when it holds ``most`` words, which bounds its memory."""

    def __init__(self, model: ByteTagger, most: int = 400_000):
        self.model, self.most = model, most
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.sums = np.zeros((0, len(self.model.languages) + 1), np.float32)

    def learn(self, words: set[str]) -> None:
        """Reads those of ``words`` that are new, all in one go."""
        new = [w for w in words if w not in self.rows]
        start = len(self.rows)
        if start + len(new) > self.most and start:
            self.clear()
            new, start = list(words), 0
        if start + len(new) > len(self.sums):
            grown = np.zeros((max(2 * len(self.sums), start + len(new)), self.sums.shape[1]), np.float32)
            grown[:start] = self.sums[:start]
            self.sums = grown
        self.sums[start : start + len(new)] = self.model.pool(new)
        self.rows.update(zip(new, range(start, start + len(new))))

    def document(self, words: list[str]) -> np.ndarray:
        """The mean of all positions of known words."""
        total = self.sums[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
        return total[:-1] / total[-1]


def train_on(labelled: DataFrame, documents_per_language: int = 1000, words_per_document: int = 60) -> ByteTagger | None:
    """Trains on rows with ``doc_id``, ``text`` and ``lang``; None without any word.

    The sample is bounded: about ``documents_per_language`` documents of each
    language, each with ``words_per_document`` words from all over its text.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, languages = [], []
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                all_words = words_of(text)
                picked = all_words[:: -(-len(all_words) // words_per_document) or 1]
                found += [w.encode("utf-8", "surrogatepass")[:PIECE] for w in picked]
                languages += [language] * len(picked)
            yield pa.record_batch([pa.array(found, pa.binary()), pa.array(languages, pa.string())], names=["word", "lang"])

    sample = even_sample(labelled.select("doc_id", "text", "lang"), "lang", documents_per_language)
    rows = sample.select("text", "lang").mapInArrow(words, "word binary, lang string").toPandas().sort_values(["lang", "word"])
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    model = ByteTagger(languages)
    model.train([bytes(w) for w in rows["word"]], rows["lang"].map(languages.index).to_numpy())
    return model


def language_of(model: ByteTagger | None) -> Callable[[Column], Column]:
    """A column function: the (``lang``, ``score``) of a text, where ``score`` is
    the language's pooled probability.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.  Whole texts are read, however long.
    """

    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pooled = model and Pooled(model)
        for part in parts:
            found = []
            for start in range(0, len(part), 500):
                texts = [words_of(t) for t in part.iloc[start : start + 500]]
                if pooled:
                    pooled.learn(set().union(*texts))
                for p in (pooled.document(words) if words and pooled else None for words in texts):
                    found.append((UNDETERMINED, 0.0) if p is None else (model.languages[int(p.argmax())], min(1.0, float(p.max()))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predict.asNondeterministic()  # keeps filters on the result from reading texts twice


def identify(documents: DataFrame, model: ByteTagger | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each row of ``documents``
    (``doc_id``, ``text``); see ``language_of``."""
    found = documents.select("doc_id", language_of(model)(F.col("text")).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")
