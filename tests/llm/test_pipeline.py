"""The whole way from documents to tokens, over a small folder that the test writes.

All texts and credentials are made up for the test.
"""

import random

import corpus_pipeline
import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "rate double, drawn_value string, secret_spans int, spans int, component_id long")
WORDS = {"en": "the house with a garden stands near this river and many people walk there every morning".split(),
         "de": "das haus mit einem garten steht nahe diesem fluss und viele leute gehen dort jeden morgen".split()}
ITEM = "Which of the four rivers named below carries most water to the northern sea in an ordinary spring"


def prose(pick, lang, size=60):
    return " ".join(pick.choices(WORDS[lang], k=size))


def write(spark, folder, rows):
    table = spark.createDataFrame([(i, text, lang, "s", len(text or ""), 0.5, "x", 1, 2, 3) for i, text, lang in rows], COLUMNS)
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return table


def test_documents_become_tokens(spark, tmp_path):
    pick = random.Random(1)
    clean = [(i, prose(pick, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(40)]
    copy = clean[5][1]
    dirty = [(100, copy, "en"), (101, copy, "en"), (102, f"{clean[3][1]} {ITEM} {clean[7][1]}", "en"), (103, None, None),
             (104, "", "en"), (105, "12 34 !", None), (106, f"{prose(pick, 'en')} password = hunter22 {prose(pick, 'en')}", "en")]
    table = write(spark, tmp_path, clean + dirty + [clean[0]])
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {i for i, _, _ in clean} | {106}
    assert all(found[i].decoded == text for i, text, _ in clean)
    assert "hunter22" not in found[106].decoded and "[secret]" in found[106].decoded
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns, name


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", None)]])
def test_nothing_to_keep(spark, tmp_path, rows):
    write(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
