"""Stages of the corpus pipeline on rows whose ids repeat or are missing.  All texts are made up."""

from __future__ import annotations

from corpus_pipeline import cut_repeated_passages, drop_benchmark_leaks, keep_known_languages, keep_one_of_each_group


def test_one_row_of_each_group_is_kept(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(90))
    rows = [(1, text("a")), (1, text("a")), (7, text("b")), (None, text("b")), (3, text("b")), (None, text("c")), (None, text("c")),
            (None, text("d")), (1, text("e")), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(1, text("a")), (3, text("b")), (None, text("c")), (None, text("d")), (1, text("e")), (None, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "été", None), (5, "", None), (6, "long " * 9000, "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 4, 6]


def test_texts_of_no_main_language_go(spark):
    words = {"en": "the house and green water", "fr": "être élève château où garçon", "de": "straße über größe jahr zwölf"}
    learned = [(10 + i, f"{text} " * 20, lang) for i, (lang, text) in enumerate(words.items())]
    mixed = " ".join(f"{text} " * 4 for text in words.values())
    docs = spark.createDataFrame([*learned, (1, mixed, None), (2, words["fr"] + " " + words["fr"] + " the", None)], "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [2, 10, 11, 12]


def test_passages_of_over_fifty_words_are_cut(spark, tmp_path):
    word = lambda name, i: f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)}"
    words = lambda name, many: " ".join(word(name, i) for i in range(many))
    passage, shorter, long_words = words("p", 55), words("s", 45), " ".join(word("longestwords", i) for i in range(30))
    assert len(passage) < 400 < len(long_words)
    rows = [(1, f"{words('a', 60)} {passage}\n{words('b', 60)}"), (2, f"{words('é', 9)}\n{passage} {words('d', 70)}"), (3, passage),
            (4, f"{words('e', 60)} {shorter} {words('f', 60)}"), (5, f"{words('g', 60)} {shorter} {words('h', 60)}"),
            (6, f"{words('i', 20)}\n{long_words}\n{words('j', 20)}"), (7, f"{words('k', 20)} {long_words} {words('l', 20)}"), (8, None), (9, ""),
            (10, f"{words('m', 20)} {words('q', 55)}"), (11, f"{words('q', 55)} {words('n', 20)}")]
    spark.createDataFrame([("item", words("q", 55))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id bigint, text string, n_chars bigint")
    cut = cut_repeated_passages(spark, docs, str(tmp_path))
    kept = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and sorted(kept) == [1, 2, 4, 5, 6, 7, 8, 9, 10, 11]
    left = {i: kept[i].text and kept[i].text.split() for i in kept}
    assert left[1] == f"{words('a', 60)} {words('b', 60)}".split()
    assert left[2] == f"{words('é', 9)} {words('d', 70)}".split()
    assert left[6] == f"{words('i', 20)} {words('j', 20)}".split()
    assert all(kept[i].text == t for i, t in rows if i in (4, 5, 8, 9, 10, 11))
    assert kept[1].n_chars == len(kept[1].text)
    assert sorted(r.doc_id for r in drop_benchmark_leaks(spark, cut, str(tmp_path)).collect()) == [1, 2, 4, 5, 6, 7, 8, 9]
