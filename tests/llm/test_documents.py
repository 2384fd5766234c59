"""Text operations against brute force, round trips and planted cases.

All texts, credentials among them, are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cdcweave.llm import blocks, passages
from cdcweave.llm.bpe import BytePairCodec, encode_documents
from cdcweave.llm.components import connected_components
from cdcweave.llm.contamination import find_leaks
from cdcweave.llm.language import fit_languages, predict_languages
from cdcweave.llm.passages import remove_repeated_passages
from cdcweave.llm.phrases import remove_repeated_phrases
from cdcweave.llm.secrets import KINDS, find_secrets, redact_secrets
from cdcweave.llm.simhash import near_duplicates, simhash
from cdcweave.llm.sketches import edit_comparison, likeness, sketch
from cdcweave.llm.token_totals import TokenTotals, count_tokens, signed_changes
from cdcweave.llm.toxicity import fit_examples, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def frame(spark, texts):
    """Documents with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], SCHEMA)


def corpus(seed=3, documents=60):
    """Texts that share passages, with copies, repeats, odd rows and a long text."""
    pick = random.Random(seed)
    words = ["ab", "cde", "fé", "gh", "ijklm", "no", "Pq", "日本", "r."]
    shared = [" ".join(pick.choices(words, k=40)) for _ in range(4)]
    texts = [None, "", " \t\n", "ab", "ab " * 300, "é" * 400]
    for _ in range(documents):
        parts = [" ".join(pick.choices(words, k=pick.randrange(30)))]
        if pick.random() < 0.6:
            passage = pick.choice(shared).split()
            cut = pick.randrange(20)
            parts += [" ".join(passage[cut:cut + pick.randrange(5, 40)]), " ".join(pick.choices(words, k=9))]
        texts.append("\n".join(parts))
    return [*texts, texts[10], texts[10], shared[0], shared[0] * 30]


def test_phrases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BUCKET_HASHES", 100)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    texts = corpus()
    found = {r.doc_id: r for r in remove_repeated_phrases(frame(spark, texts)).collect()}
    first = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), doc_id) < doc_id:
                gone[at:at + 13] = [True] * 13
        kept = " ".join(w for w, lost in zip(words, gone) if not lost)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept) == (len(words), sum(gone), kept)
    assert len(found) == len(texts)


def test_anchors_fill_buckets_evenly():
    pick = random.Random(8)
    texts = ["".join(pick.choices("abcdefgh ij", k=20_000)) for _ in range(40)]
    anchors = passages.ByteBlock(pa.table({"doc_id": range(40), "text": texts})).anchors
    filled = np.bincount((anchors >> np.uint64(58)).astype(int), minlength=64)
    assert filled.max() < 2 * filled.mean() and filled.min() > 0


def test_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BUCKET_HASHES", 100)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 2000)
    texts = corpus(seed=5)
    found = {r.doc_id: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert bytes(row.kept) == bytes(b for b, lost in zip(data, gone) if not lost)
    assert len(found) == len(texts)


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    for result in (remove_repeated_phrases(none), remove_repeated_passages(none), near_duplicates(none),
                   find_secrets(none), edit_comparison(none), encode_documents(none, VOCABULARY),
                   find_leaks(none, spark.createDataFrame([], "item_id long, text string")),
                   predict_languages(none, fit_languages(none)),
                   score_toxicity(none, fit_examples(none, spark.createDataFrame([], "doc_id long, toxic int")))):
        assert result.count() == 0


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(8)
    base = [" ".join(pick.choices(["a", "bb", "c,", "Dd", "é"], k=300)) for _ in range(12)]
    texts = [None, "", "one", "ONE", *base, *(b + " tail" for b in base), *(b.replace("bb", "x", 1) for b in base)]
    found = {r.doc_id: r for r in near_duplicates(frame(spark, texts)).collect()}
    prints = [simhash(t or "") for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            root[a] = min(root[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 2)
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(root))
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (9, 8), (9, 8)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}}


def test_encoding_is_that_of_the_tokenizer_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    texts = [t or "" for t in corpus()] + ["<|endoftext|>a<|endoftext|>", "don't  I'LL\r\n ²½٣ 🙂‍♂️\x1c\x85", "ab" * 900 + " z"]
    found = {r.doc_id: r for r in encode_documents(frame(spark, texts), VOCABULARY).collect()}
    for doc_id, text in enumerate(texts):
        assert found[doc_id].token_ids == library.encode(text, add_special_tokens=False).ids
        assert found[doc_id].decoded == text
    assert BytePairCodec.read(VOCABULARY).encode("") == []


def test_strong_secrets_match_brute_force_and_weak_ones_need_a_partner(spark):
    weak = "Zk3" + "aB7x" * 9
    texts = [None, "", "é token: abc token='abcdef12' " + "0a" * 14, "token=token:abcdefg PASSWORD = \"hunter22\"",
             "AKIA" + "Q7" * 9 + " AKIAX", f"🙂 {weak} and nothing else", f"https://example.org/x {weak}",
             weak + " " * 500 + "https://example.org/y"]
    docs = frame(spark, texts)
    found = {r.doc_id: [(s.start, KINDS[s.kind].name, s.end) for s in r.found] for r in find_secrets(docs).collect()}
    for doc_id, text in enumerate(texts):
        want = []
        for kind in KINDS[:3]:
            for m in re.finditer(kind.pattern, text or ""):
                if not kind.value_size or len(m[2]) >= kind.value_size:
                    want.append((m.start(), kind.name, m.end()))
        assert sorted(s for s in found[doc_id] if s[1] in ("assign", "access", "hex")) == sorted(want)
    assert [kind for _, kind, _ in found[5]] == []
    assert [kind for _, kind, _ in found[6]] == ["endpoint", "random"]
    assert found[7] == []
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[0] is None and clean[5] == texts[5] and weak not in clean[6] and "hunter22" not in clean[3]
    assert clean[6] == "https://example.org/x [secret]"


def test_long_parts_are_linked_to_what_follows_them(spark):
    # Made-up credentials.
    token, key = "Zk3" + "aB7x" * 75, "Qw9" + "eR5t" * 9 + "Z"
    link = "https://example.org/x?sign=" + "~b" * 200
    texts = [f"{token} https://example.org/x", f"{link} {key}", token + " " * 201 + "https://example.org/x"]
    found = {r.doc_id: [KINDS[s.kind].name for s in r.found] for r in find_secrets(frame(spark, texts)).collect()}
    assert found == {0: ["random", "endpoint"], 1: ["endpoint", "random"], 2: []}


def test_sketches_of_edited_texts(spark):
    texts = [t for t in corpus()]
    rows = {r.doc_id: r for r in edit_comparison(frame(spark, texts)).withColumn(
        "near", likeness(F.col("kept"), F.col("edited_kept"))).collect()}
    for doc_id, text in enumerate(texts):
        own, after = text or "", texts[(doc_id + 1) % len(texts)] or ""
        quarter = len(own) // 4
        assert rows[doc_id].edited == own[:len(own) - quarter] + after[:quarter]
        assert 0 <= rows[doc_id].near <= 1
    assert rows[10].kept == rows[len(texts) - 4].kept and rows[0].kept == []


def test_short_texts_have_their_true_likeness(spark):
    pick = random.Random(5)
    pairs = []
    for i in range(60):
        words = [f"w{pick.randrange(10**6)}" for _ in range(20 if i < 50 else 3000)]
        pairs.append((" ".join(words), " ".join([*words[:len(words) // 2], "other", *words[len(words) // 2 + 1:]])))
    table = spark.createDataFrame(pairs, "a string, b string").select(sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"))
    found = [r.near for r in table.select(likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert all(abs(near - 11 / 21) < 1e-9 for near in found[:50]) and min(found[50:]) > 0.95


def test_leaks_with_other_numbers_but_not_with_mixed_up_ones(spark):
    item = "A train leaves the station at 40 km per hour and another follows at 60 km per hour after 40 minutes have gone by"
    items = spark.createDataFrame([(1, item), (2, None), (3, "what is gravity"), (None, item)], "item_id long, text string")
    texts = [f"Here it is. {item}. Done.", item.replace("40", "35").replace("60", "75"),
             item.replace("40", "35", 1).replace("60", "35"), "nothing of the kind is here at all", None, "So what is gravity anyway?"]
    found = {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, texts), items).collect()}
    assert found == {(0, 1), (1, 1), (5, 3)}


def test_verbatim_leaks_of_mostly_numbers_and_names(spark):
    texts = ["What is 12 + 35 - 7?", "Solve 3x + 5 = 20.", "Who won the 1998 FIFA World Cup?",
             "Add 12, 15, 18, 21, 24, 27, 30, 33, 36 and 39."]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = frame(spark, [f"It goes on. {text} Then it ends." for text in texts] + ["What is 13 + 36 - 8?"])
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(i, i) for i in range(4)}


def test_leaks_with_names_at_sentence_starts(spark):
    problem = ("Tom has 5 apples and buys 7 more. Tom then gives 4 apples to Anna. "
               "How many apples does Tom have left?")
    question = "What is the boiling point of water?"
    items = spark.createDataFrame([(1, problem), (2, question), (3, "What is the capital of France?")], "item_id long, text string")
    docs = frame(spark, [problem.replace("Tom", "Ben"), f'He asked, "{question}"', "Paris is the capital of Italy."])
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(0, 1), (1, 2)}


def test_a_long_quotation_of_a_longer_item_is_a_leak(spark):
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = frame(spark, ["So: " + " ".join(words[100:250]), " ".join(words[100:130]) + " or " + " ".join(words[140:170])])
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(0, 1)]


def test_token_totals_follow_signed_changes(spark, tmp_path):
    def counted(*rows):
        return spark.createDataFrame([(s, "en", "t", n) for s, n in rows], "source string, lang string, tokenizer string, n_tokens long")
    none = counted(("x", 1)).where("false")
    store = TokenTotals(spark, str(tmp_path))
    assert store.totals().count() == 0
    store.commit("load", signed_changes(none, counted(("a", 5), ("a", 7), (None, 2))))
    store.commit("revised", signed_changes(counted(("a", 7), (None, 2)), counted(("a", 9))))
    store.commit("revised", signed_changes(counted(("a", 7), (None, 2)), counted(("a", 9))))
    assert [(r.source, r.n_docs, r.n_tokens) for r in store.totals().collect()] == [("a", 2, 14)]


def labelled(kind, pick, words, extra):
    return " ".join(pick.choices(words, k=40) + pick.choices(extra, k=4 if kind else 0))


def test_language_and_toxicity_on_held_out_texts(spark):
    pick = random.Random(2)
    tongues = {"en": ["the", "house", "with", "throng", "thing"], "de": ["der", "schach", "und", "lichkeit", "zung"]}
    docs = [(i, labelled(i % 7 == 0, pick, tongues["en" if i % 2 else "de"], ["oafish", "oafling"]), "en" if i % 2 else "de")
            for i in range(300)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None), (901, "12 !"), (902, "schachzung lichkeiten")], "doc_id long, text string")
    model = fit_languages(table.where("doc_id < 200"))
    assert {r.doc_id: r.lang_pred for r in predict_languages(odd, model).collect()} == {900: "und", 901: "und", 902: "de"}
    right = Counter(r.lang_pred == docs[r.doc_id][2] for r in predict_languages(table.where("doc_id >= 200"), model).collect())
    assert right[True] == 100
    marks = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(200)] + [(5, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in score_toxicity(table.union(odd.withColumn("lang", F.lit(None))), fit_examples(table, marks)).collect()}
    assert all((scores[i].score >= 0.5) == (i % 7 == 0) for i in range(200, 300))
    assert scores[900].score < 0.5 and len(scores[300 - 1].evidence) == 15


def test_a_rare_language_is_learned_from_a_large_table(spark):
    docs = [(i, "talo on suuri" if i % 500 == 0 else "the house is big" if i % 2 else "das haus ist gross",
             "fi" if i % 500 == 0 else "en" if i % 2 else "de") for i in range(3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = fit_languages(table, sample_rows=60)
    assert {r.lang_pred for r in predict_languages(table.where("lang = 'fi'"), model).collect()} == {"fi"}
    assert model.languages == ["de", "en", "fi"]


def test_ordinary_links_and_long_names_are_no_secrets(spark):
    """Overlapping parts do not complement each other; parts side by side do. The credentials are made up."""
    name = "Ab3dEf6hIj9kLmNoPqRsTuVwXyZ012345678"
    texts = [f"see https://docs.example.org/document/{name}/edit now", f"client_id={name}",
             f"user=bob {name}", f"{name}\n" + "x " * 150 + "user=bob"]
    docs = spark.createDataFrame([(i, t, 1, 2.0) for i, t in enumerate(texts)], "doc_id long, text string, secret_spans int, rate double")
    clean = {r.doc_id: r for r in redact_secrets(docs).collect()}
    assert [clean[i].text for i in range(4)] == [texts[0], texts[1], "user=bob [secret]", texts[3]]
    assert clean[0].secret_spans == 1 and redact_secrets(docs).columns == docs.columns


def brute_links(text, scope=200):
    """All spans that hold, by comparing each part with each other one."""
    parts = []
    for place, kind in enumerate(KINDS):
        for m in re.finditer(kind.pattern, text):
            if not kind.value_size or len(m.group(2)) >= kind.value_size:
                parts.append((m.start(), place, m.end()))

    def complements(a, b):
        gap = b[0] - a[2] if b[0] >= a[2] else a[0] - b[2]
        return KINDS[a[1]].role != KINDS[b[1]].role and 0 <= gap <= scope

    return sorted(p for p in parts if KINDS[p[1]].strong or any(complements(p, other) for other in parts))


def test_linked_spans_match_brute_force(spark):
    pick = random.Random(8)
    bits = ["user=bob ", "https://a.example/x ", "Zz9" * 12 + " ", "password=hunter22 ", "AKIA" + "Q" * 16 + " ", "word " * 30, "é " * 70, "ab12" * 8 + " "]
    texts = ["".join(pick.choices(bits, k=pick.randrange(12))) for _ in range(80)]
    found = {r.doc_id: [tuple(s) for s in r.found] for r in find_secrets(frame(spark, texts)).collect()}
    assert all(found[i] == brute_links(text) for i, text in enumerate(texts))


def test_token_counts_match_the_codec(spark):
    """Texts with very long runs of blanks are counted too, and an empty table gives no counts."""
    texts = [None, "", "two words", "a" + " " * 2_000_000 + "b", "é\n\n" * 50]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = {r.doc_id: r.n_tokens for r in count_tokens(frame(spark, texts), ranks).collect()}
    ids = {r.doc_id: len(r.token_ids) for r in encode_documents(frame(spark, texts), VOCABULARY).collect()}
    assert counted == ids
    assert count_tokens(frame(spark, []), ranks).count() == 0


def test_languages_of_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "the house" if i % 2 else "das haus", "en" if i % 2 else "de", 1, 2) for i in range(40)],
                                 "doc_id long, text string, lang string, rate int, drawn_value int")
    model = fit_languages(docs, sample_rows=20)
    assert {(r.doc_id % 2, r.lang_pred) for r in predict_languages(docs, model).collect()} == {(0, "de"), (1, "en")}


def test_very_short_items_only_match_texts_without_other_words(spark):
    docs = frame(spark, ["I said yes to that.", "Yes!", "yes yes"])
    items = spark.createDataFrame([(1, "Yes.")], "item_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, items).collect()] == [1]
