"""Languages of made-up texts: accuracy on texts the model has not seen, and odd rows."""

import random

from civiclake.llm import languages

SCHEMA = "doc_id long, text string, lang string, Score string, letters int"
SYLLABLES = {"aa": "ka lo mi tu ren".split(), "bb": "sch ung ße er tz".split(), "cc": "ção nh lh ões ai".split()}


def made_up(seed: int, count: int, name: str) -> list[str]:
    rng = random.Random(f"{seed}{name}")
    return [" ".join("".join(rng.choices(SYLLABLES[name], k=3)) for _ in range(rng.choice([2, 30, 200]))) for _ in range(count)]


def test_unseen_texts_get_their_language(spark):
    rows = [(at, text, name, None, 1) for name in SYLLABLES for at, text in enumerate(made_up(1, 60, name))]
    rows += [(900, None, "aa", None, 1), (901, "12 34", "bb", None, 1), (902, "kalo", None, None, 1), (903, rows[0][1], "cc", None, 1)]
    model = languages.learn_languages(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert set(model.names) == set(SYLLABLES)
    asked = [(at, text, name, "x", 2) for name in SYLLABLES for at, text in enumerate(made_up(2, 40, name))]
    found = languages.identify_languages(spark.createDataFrame(asked, SCHEMA), model)
    assert found.columns == ["doc_id", "lang", "lang_pred", "score", "in_range"]
    answers = found.collect()
    assert sum(row.lang == row.lang_pred for row in answers) >= 0.98 * len(asked)
    assert all(0 < row.score <= 1 for row in answers)
    # Letters that no language of the model uses lie outside every cluster's range.
    strange = [(1, "ωψχ φξζ " * 50, None, None, 1), (2, None, None, None, 1), (3, "", None, None, 1), (4, "7 ! 8", None, None, 1), (5, made_up(3, 1, "bb")[0] * 3000, None, None, 1)]
    found = {row.doc_id: row for row in languages.identify_languages(spark.createDataFrame(strange, SCHEMA), model).collect()}
    assert not found[1].in_range and found[1].lang_pred in SYLLABLES
    assert all((found[i].lang_pred, found[i].score, found[i].in_range) == ("und", 0.0, False) for i in (2, 3, 4))
    assert found[5].lang_pred == "bb"


def test_without_labels_every_text_is_undetermined(spark):
    table = spark.createDataFrame([(1, "kalo mitu", None, None, 1)], SCHEMA)
    model = languages.learn_languages(table)
    assert [row.lang_pred for row in languages.identify_languages(table, model).collect()] == ["und"]
    assert languages.identify_languages(table.limit(0), model).count() == 0


def test_long_texts_count_like_their_pieces():
    import numpy as np
    import pyarrow as pa

    text = " " + "kalo mitu " * 150_000
    [(_, whole)] = languages._counts(languages.Texts(pa.array([text])))
    assert whole.sum() == sum(len(text) - size + 1 for size in languages.GRAMS)
    assert np.count_nonzero(whole) < 80
