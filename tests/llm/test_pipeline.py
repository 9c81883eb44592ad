"""Each stage of the corpus pipeline by value, with columns whose names could clash.  All texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_removed string, `a.b` string, _copy string, document string"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "n_removed", "a.b", "_copy", "document"]


def documents(spark, texts, lang="en"):
    extra = lambda i: (f"r{i}", f"ab{i}", None, f"d{i}")
    rows = [(i, t, lang if isinstance(lang, str) else lang(i), f"s{i % 2}", len(t or ""), *extra(i)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n, letters="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))


def checked(frame):
    """The stage's texts by id; every extra column is as it was."""
    rows = frame.collect()
    assert frame.columns == COLUMNS
    assert all((r["n_removed"], r["a.b"], r["_copy"], r["document"]) == (f"r{r.doc_id}", f"ab{r.doc_id}", None, f"d{r.doc_id}") for r in rows)
    assert all(r.n_chars == len(r.text or "") for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_languages(spark):
    texts = [(i, words(i, 30, "abcde" if i % 2 else "vwxyz")) for i in range(120)] + [(200, None), (201, "1 2 ½")]
    found = checked(pipeline.keep_known_languages(spark, documents(spark, texts, lambda i: "odd" if i % 2 else "even"), ""))
    assert found == dict(texts[:120])


def test_near_duplicates_and_repeated_rows(spark):
    texts = [(i, words(i, 80)) for i in range(20)]
    copies = [(i + 100, t) for i, t in texts[:5]]
    repeats = [texts[7], texts[7], (8, words(99, 80))]
    frame = documents(spark, texts + copies + repeats)
    kept = pipeline.keep_one_of_near_duplicates(spark, frame, "")
    assert kept.count() == 20
    found = checked(kept)
    assert {i: found[i] for i in found if i != 8} == {i: t for i, t in texts if i != 8}
    assert found[8] == min(texts[8][1], repeats[2][1])


def test_repeated_passages(spark):
    passage = words(1, 60)
    texts = [(1, f"{words(2, 5)} {passage}"), (2, f"{words(3, 5)} {passage} {words(4, 5)}"), (3, words(5, 70)), (4, None)]
    found = checked(pipeline.cut_repeated_passages(spark, documents(spark, texts), ""))
    assert found == {1: texts[0][1], 2: f"{words(3, 5)} {words(4, 5)}", 3: texts[2][1], 4: None}


def test_benchmark_items(spark, tmp_path):
    item = words(1, 40)
    spark.createDataFrame([(1, item), (2, words(2, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, f"{words(3, 90)} {item} {words(4, 90)}"), (2, words(5, 200)), (3, None)]
    assert set(checked(pipeline.drop_contaminated(spark, documents(spark, texts), str(tmp_path)))) == {2, 3}


def test_source_mix(spark):
    texts = [(i, words(i, 50)) for i in range(40)]
    mixed = pipeline.mix_to_weights(spark, documents(spark, texts), "")
    checked(mixed)
    taken = Counter(r.source for r in mixed.collect())
    # 150 % of all words, three parts to one, but no source more than twice.
    assert taken == {"s0": 40, "s1": 20}


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_of_an_empty_table(spark, small, name, stage):
    assert stage(spark, documents(spark, []), small).count() == 0
