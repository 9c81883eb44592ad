"""Text operators against plain versions of themselves, on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridestar.llm import decontamination, language, mixing, passages, quality, simhash, toxicity

DOCS = "doc_id long, text string"
WORDS = [f"w{i}" for i in range(40)]


def made_up(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "é ☃"), (5, "x" * 100_000), (6, "a b"), (6, "a b"), (-7, "A B")]


def plain_removal(rows):
    windows = {i: [tuple(w[a : a + 50]) for a in range(len(w) - 49)] for i, w in ((i, (t or "").split()) for i, t in rows)}
    first = {}
    for i in sorted(windows):
        for w in windows[i]:
            first.setdefault(w, i)
    kept = {}
    for i, text in rows:
        words = (text or "").split()
        gone = {a + k for a, w in enumerate(windows[i]) if first[w] < i for k in range(50)}
        kept[i] = [w for a, w in enumerate(words) if a not in gone]
    return kept


def test_repeated_passages_match_a_plain_search(spark):
    base = made_up(1, 400).split()
    rows = [(i, t) for i, t in dict(ODD).items()]
    rows += [(10, " ".join(base[:200])), (12, " ".join(["a"] * 120)), (13, "b " + " ".join(["a"] * 70)), (11, " ".join(base[50:180]) + "\n tail")]
    rng = random.Random(2)
    for i in range(20, 60):
        a = rng.randrange(300)
        rows.append((i, " ".join([*base[a : a + rng.randrange(40, 100)], made_up(i, rng.randrange(30)), *base[: rng.randrange(80)]])))
    frame = spark.createDataFrame([(i, t, "kept") for i, t in rows], DOCS + ", cuts string")
    got = passages.remove_repeats(frame).collect()
    assert {r["doc_id"]: (r["text"] or "").split() for r in got} == plain_removal(rows)
    assert {r["cuts"] for r in got} == {"kept"} and len(got) == len(rows)
    assert passages.remove_repeats(frame.limit(0)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rows = [*ODD, *((100 + i, made_up(i % 30, 60) + (" x" if i % 3 else "")) for i in range(90))]
    got = [(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert sorted(got) == sorted((i, prints[i], label[i]) for i, _ in rows)


@pytest.mark.parametrize("levels", [1, 2, 3, 5])
def test_tree_shards_lose_no_pair(levels):
    rng = np.random.default_rng(levels)
    base = rng.integers(0, 2**63, 40).astype(np.uint64)
    near = base ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64))
    branch = lambda p: np.array([((int(p) ^ simhash.VANTAGE) & m).bit_count() for m, _ in simhash.segments(levels)])
    moves = {tuple(m) for m in simhash.visits(levels, 2)}
    for a, b in zip(base, near):
        away = branch(b) - branch(a)
        assert (tuple(away) in moves) or (tuple(-away) in moves)


def test_dense_groups_give_few_links():
    shard = simhash.Shard(2)
    prints = np.arange(4, dtype=np.uint64).repeat(1)
    shard.settle(prints, np.arange(4))
    assert len(shard.meet(prints, np.arange(4), 0)) == 3


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, ["a", "b", None][i % 3], 1 + i % 50) for i in range(3000)] + [(9000, "empty", None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.mix_sources(frame, mixing.cycle_weights((3, 1, 2)))
    got = mix.toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 2).all()
    taken = got.assign(taken=got["copies"] * got["size"]).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(taken["taken"] - taken["target"]) <= 0.02 * taken["target"] + 1).all()
    assert sorted(map(tuple, mix.collect()), key=str) == sorted(map(tuple, got.astype(object).where(got.notna(), None).values), key=str)
    assert mixing.emit_copies(frame, mix).count() == got["copies"].sum()


def test_targets_share_the_excess_by_weight():
    assert mixing.share_out({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 150, 2) == pytest.approx({"a": 20, "b": 130 / 3, "c": 260 / 3})


def test_benchmark_items_are_found_and_near_misses_are_not(spark):
    item = made_up(3, 45)
    words = item.split()
    rows = [*ODD, (20, f"{made_up(4, 30)} {item.upper()} {made_up(5, 30)}"), (21, " ".join([*words[:44], "changed"])), (22, " ".join(words[:30])), (23, made_up(6, 500))]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    got = decontamination.find_contamination(spark.createDataFrame(rows, DOCS), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(20, 1), (21, 1)}
    assert {r["doc_id"]: r["first_word"] for r in got}[20] == 30


def test_short_items_match_their_exact_words_only(spark):
    bench = spark.createDataFrame([(1, "w1 w2"), (2, "w3"), (3, "w4 w5 w6 w7")], "item_id long, text string")
    rows = [*ODD, (20, "w0 W1, w2"), (21, "w2 w1 w33"), (22, "w3"), (23, "w4 w5 w6 w8 w4 w5 w6 w7")]
    got = decontamination.find_contamination(spark.createDataFrame(rows, DOCS), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in got) == [(20, 1, 1, 2), (22, 2, 0, 1), (23, 3, 4, 4)]
    assert decontamination.find_contamination(spark.createDataFrame(rows, DOCS), bench.limit(0)).count() == 0


def search_for(items, similarity=0.8):
    return decontamination.ItemSearch(decontamination.Items(items), similarity)


@pytest.mark.parametrize("tail", ["0", "w1", "x{}"])
def test_long_items_are_found_before_repeated_or_unknown_words(tail):
    items = [(i, made_up(i, 200)) for i in range(30)]
    copies = [" ".join([*text.split()[:180], *(tail.format(k) for k in range(60))]) for _, text in items]
    assert [hit[:2] for hit in search_for(items).search(copies)] == [(i, i) for i in range(30)]


def plain_search(items, texts, similarity):
    """Similarity of every item's best window, by comparing all windows."""
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    found = {}
    for number, text in enumerate(texts):
        words = text.split()
        for item, wanted in items:
            own, size = shingles(wanted.split()), len(wanted.split())
            for start in range(max(1, len(words) - size + 1)):
                window = shingles(words[start : start + size])
                score = (own & window).total() / max(1, (own | window).total())
                if score >= similarity:
                    found[number, item] = max(score, found.get((number, item), 0))
    return found


def test_damaged_items_match_a_search_of_all_windows():
    rng = random.Random(5)
    items = [(i, made_up(i, rng.randrange(12, 70))) for i in range(25)]
    texts = []
    for number in range(300):
        words = items[number % 25][1].split()
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choices(WORDS, k=rng.randrange(1, 3))
        texts.append(" ".join([made_up(1000 + number, rng.randrange(40)), *words, made_up(2000 + number, rng.randrange(40))]).strip())
    texts += [f"{made_up(9, 8150)} {items[4][1]} {made_up(8, 300)}", " ".join(items[3][1].split()[2:])]
    expected = plain_search(items, texts, 0.8)
    found = {(number, item): score for number, item, score, _, _ in search_for(items).search(texts)}
    assert len(expected) > 150 and found[300, 4] == 1
    assert all(0.8 <= score <= expected[pair] for pair, score in found.items())
    assert len(found) >= 0.98 * len(expected)


@pytest.mark.parametrize("end", ["first", "last"])
def test_items_are_found_by_their_undamaged_end(end):
    items = [(i, made_up(i, 120)) for i in range(200)]
    damaged = {"first": lambda words, new: [*new, *words[12:]], "last": lambda words, new: [*words[:-12], *new]}[end]
    texts = [" ".join([made_up(1000 + i, 20), *damaged(text.split(), made_up(2000 + i, 12).split()), made_up(3000 + i, 20)]) for i, text in items]
    assert [hit[:2] for hit in search_for(items).search(texts)] == [(i, i) for i in range(200)]


def test_blocks_find_everything_within_the_radius():
    prints = np.random.default_rng(1).integers(0, 2**63, 60).astype(np.uint64)
    prints[1] = prints[0]
    values = []
    for seed in range(400):
        value = int(prints[seed % 60])
        for bit in random.Random(seed).sample(range(64), seed % 25):
            value ^= 1 << bit
        values.append(value)
    near = lambda a, b: (a ^ int(b)).bit_count() <= decontamination.RADIUS
    expected = [(at, i) for at, value in enumerate(values) for i, p in enumerate(prints) if near(value, p)]
    assert decontamination.Blocks(prints).within_radius(np.array(values, np.uint64)) == expected


def test_quality_measures_and_votes(spark):
    assert dict(zip(quality.MEASURES, quality.measure("a b c a b c\nx.\nx.\n\n#"))) == {
        "n_words": 9, "word_chars": 11, "n_symbols": 1, "n_lines": 4, "n_dup_lines": 1, "n_repeat_words": 6, "n_letters": 8, "n_capitals": 0, "n_stops": 2,
    }
    clean = [(i, ". ".join(made_up(10 * i + k, 12).capitalize() for k in range(8)).replace("w", "word") + ".") for i in range(200)]
    clean = [(i, "".join(c if not c.isdigit() else "abcdefghij"[int(c)] for c in t)) for i, t in clean]
    junk = [(1000 + i, " ".join(f"{w}###" for w in ["SPAM"] * 40)) for i in range(40)]
    rows = quality.judge(quality.with_measures(spark.createDataFrame(clean + junk + [(-1, None)], DOCS))).collect()
    good = {r["doc_id"]: r["quality"] >= 0.5 for r in rows}
    assert all(good[i] for i, _ in clean) and not any(good[i] for i, _ in junk) and len(rows) == 241


def test_language_on_held_out_texts(spark):
    # Made-up languages that differ in their letters.
    text = lambda letters, seed: " ".join("".join(random.Random(f"{seed}{k}").choices(letters, k=5)) for k in range(30))
    rows = [(i, text("abcdeé" if i % 2 else "abcxyz", i), "l1" if i % 2 else "l2") for i in range(120)]
    frame = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language.train_on(frame.filter("doc_id < 80"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(frame, model).collect()}
    assert sum(got[i] == lang for i, _, lang in rows[80:]) >= 38
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(spark.createDataFrame([*ODD, (8, "1 2 _ ½ ① ²")], DOCS), model).collect()}
    assert [odd[i] for i in (1, 2, 3, 8)] == ["und"] * 4 and odd[5] != "und"
    assert {r["score"] for r in language.identify(frame, language.train_on(frame.limit(0))).collect()} == {0.0}


def test_network_gradients():
    model = language.ByteTagger(["a", "b", "c"], hidden=3)
    for reader in model.readers:
        reader.inputs, reader.state = reader.inputs.astype(float), reader.state.astype(float)
    x, y = np.random.default_rng(0).integers(97, 100, (5, 4)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    for weights, found in zip(model.weights(), model.gradients(x, y)[1]):
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        own = weights[at]
        losses = []
        for step in (0.01, -0.01):
            weights[at] = own + step
            losses.append(model.gradients(x, y)[0])
        weights[at] = own
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(found[at], rel=0.05, abs=1e-3)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_words_one_edit_away():
    terms = {"abcab": 1.0, "bcabca": 1.0}
    lexicon = toxicity.Lexicon(terms, {"ccc": 0.7})
    rng = random.Random(4)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randrange(1, 8)))
        near = min(edits(word, t) for t in terms)
        assert lexicon.weight(word) == max(0.7 if word.startswith("ccc") else 0.0, {0: 1.0, 1: 0.5}.get(near, 0.0)), word


def test_misspelled_long_and_inflected_terms_are_found():
    # "grobnikant" and the forms of "zwurbel" are invented insults.
    texts = {"grobnikant": 20, "zwurbel": 9, "zwurbels": 8, "zwurbelig": 7}
    counts = Counter(e for word, n in texts.items() for e in toxicity.entries(word) for _ in range(n))
    lexicon = toxicity.Lexicon(*toxicity.most_telling(counts))
    assert [lexicon.weight(w) for w in ("grobnikant", "grobnikants", "zwurbelung")] == [1.0] * 3
    assert [lexicon.weight(w) for w in ("grbnikant", "grubnikant", "grobnikkant", "zwurbl", "zwirbelig", "zwrbelung")] == [0.5] * 6
    assert lexicon.weight("grabnukant") == lexicon.weight("zirkel") == 0.0


def test_rare_terms_enter_the_lexicon_and_words_of_near_copies_do_not(spark):
    # "grobnik" and "zwurbel" are invented insults; "plimsa" stands in near copies of one text.
    toxic = [made_up(i, 30) + (" zwurbel" if i < 12 else " grobnik") for i in range(1000)]
    copies = [f"{made_up(5000, 60)} plimsa {made_up(5001, 60)} {w}" for w in WORDS]
    rows = [*((t, 1) for t in toxic + copies), *((made_up(i, 30), 0) for i in range(2000, 3000))]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(lexicon.words) == {"grobnik", "zwurbel"} and not lexicon.stems


@pytest.mark.parametrize(
    "text, inside",
    [
        ('"grobnik"', True),
        ('"a grobnik b".', True),
        ('« grobnik »', True),
        ('"hello" you grobnik "bye"', False),
        ('"hello you" grobnik', False),
        ('grobnik "bye"', False),
        ('"hello" and "a grobnik", "bye"', True),
    ],
)
def test_quotation_marks_are_paired(text, inside):
    # "grobnik" is an invented insult.
    tokens = text.split()
    at = next(i for i, t in enumerate(tokens) if "grobnik" in t)
    assert toxicity.quoted(tokens[:at], tokens[at], tokens[at + 1 :]) == inside


def test_long_terms_enter_the_lexicon():
    assert "x" * 60 + " " in set(toxicity.entries("a " + "x" * 60))


def test_toxic_texts_are_told_from_quotation_and_clean_ones(spark):
    # "grobnik" is an invented insult.
    rows = [(i, made_up(i, 30) + (" grobnik " if i % 4 == 0 else " ") + made_up(i + 500, 10)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    frame = spark.createDataFrame([*rows, (900, "you grobnok"), (901, None)], DOCS)
    model = toxicity.train(frame, labels)
    got = {r["doc_id"]: r["score"] for r in toxicity.score_documents(frame, model).collect()}
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert got[900] >= 0.5 > got[901]
    assert toxicity.context('he said "grobnik" loudly'.split(), 2) < 1 < toxicity.context("you grobnik".split(), 1)
