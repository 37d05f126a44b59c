"""What is found in texts: near-duplicates, quality, personal data, languages, lengths and neighbours."""

import re

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.language import LanguageModel, _Scorer, fit_languages, identify_languages
from tillroll.llm.lengths import context_limits, length_quantiles
from tillroll.llm.near_duplicates import aligned_similarity, keep_one_of_each, near_duplicates, shingles
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.privacy import find_personal_data, hide_personal_data
from tillroll.llm.quality import count_text, judge_documents, keep_good_documents
from tillroll.llm.tokens import tokenizer_file

from tests.llm.conftest import prose


def test_alignment_needs_the_same_order():
    words = [f"w{i}" for i in range(200)]
    text = shingles(" ".join(words))
    assert aligned_similarity(text, shingles(" ".join(words))) == 1.0
    assert aligned_similarity(text, shingles(" ".join(words[:100] + ["new"] + words[100:]))) > 0.9
    assert aligned_similarity(text, shingles(" ".join(words[100:] + words[:100]))) == 0.0
    assert len(np.unique(shingles("a b c d e " * 9))) == len(shingles("a b c d e " * 9))


def test_near_duplicates_find_copies_and_edits_only(spark, odd_docs, no_docs):
    base = prose(3, 300).split()
    edited = [" ".join(base[: 7 * k] + ["edit"] + base[7 * k + 1 :]) for k in range(1, 12)]
    rows = [(500, " ".join(base)), *((501 + i, t) for i, t in enumerate(edited)), (600, " ".join(base)), (601, " ".join(base[:60]) + " " + prose(9, 200))]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert {classes[i] for i in [*range(500, 512), 600]} == {500} and classes[601] == 601
    assert classes[104] == 2 and classes[100] == 100 and classes[101] == 101 and classes[None] is None
    assert keep_one_of_each(odd_docs).columns == odd_docs.columns
    assert near_duplicates(no_docs).count() == 0


def test_near_copies_are_found_among_pages_of_one_template(spark):
    # Made-up pages: 200 words are the same on all, 30 are a page's own, and each page has a copy with three edits.
    template, rows = " ".join(f"t{i}" for i in range(200)), []
    for page in range(400):
        own = [f"p{page}w{i}" for i in range(30)]
        rows.append((2 * page, f"{template} {' '.join(own)}"))
        own[5] = own[15] = own[25] = f"edit{page}"
        rows.append((2 * page + 1, f"{template} {' '.join(own)}"))
    classes = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["class_id"] == r["doc_id"] // 2 * 2 for r in classes)


def test_counts_match_a_plain_reading():
    text = "a b c\nx # y\na b c\n\n\na b c d"
    # The window "a b c" stands three times.
    assert count_text(text) == (13, 13, 1, 1, 9, 4)
    assert count_text(None) == count_text("") == (0, 0, 0, 0, 0, 0)
    assert count_text("a b\x1cc") == (1, 5, 0, 0, 0, 1)


def test_limits_follow_each_language_and_reject_outliers(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 80), "en", "a") for i in range(60)]
    # Made-up junk: every word carries symbols.
    rows += [(90, " ".join(w + "###" for w in prose(5, 80).split()), "en", "a"), (91, prose(6, 10), "en", "a"), (92, None, None, None)]
    # Made-up menu: two lines in three repeat an earlier one, but few words do.
    menu = [x for i in range(12) for x in (f"{i} " + prose(i, 9), "home", "about")]
    rows.append((93, "\n".join(menu), "en", "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    verdict = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_documents(docs).collect()}
    assert all(verdict[i] == (False, True) for i in range(60))
    assert verdict[90] == verdict[93] == (False, False) and verdict[91] == verdict[92] == (True, False)
    assert keep_good_documents(docs).count() == 60
    assert keep_good_documents(odd_docs).columns == odd_docs.columns and judge_documents(no_docs).count() == 0


def test_personal_data_by_form_and_by_what_gives_it_away(spark, odd_docs, no_docs):
    # Made-up contacts: "Zoltanka" stands beside one address and nowhere else, the other words all over.
    beside = ["one red fox", "two blue cats", "three green owls", "four grey dogs"]
    rows = [(i, f"{b} Zoltanka zk@mail.example.org {b}") for i, b in enumerate(beside)] + [(10 + i, b) for i, b in enumerate(beside * 3)]
    rows += [(50, "ask zoltanka"), (51, "1.2.3.4.5.6.7.8 a@b.c%d@e.f 300.1.1.1 +1 (509) 555-6973 é4111111111111112"), (52, "7" * 60_000 + " " + "q" * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in find_personal_data(docs, disclosure=0.8).collect()}
    assert spans[50] == [("term", 4, 12)] and spans[52] == [] and spans[10] == []
    text = rows[-2][1]
    want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert spans[51][: len(want)] == want
    assert [text[a:b] for _, a, b in spans[51][len(want) :]] == ["1.2.3.4", "5.6.7.8", "+1 (509) 555-6973"]
    hidden = {r["doc_id"]: r["text"] for r in hide_personal_data(docs, disclosure=0.8).collect()}
    assert hidden[0] == "one red fox [TERM] [EMAIL] one red fox" and hidden[10] == "one red fox"
    assert hide_personal_data(odd_docs).columns == odd_docs.columns and hide_personal_data(no_docs).count() == 0


def test_names_in_repeated_texts_and_signatures_are_hidden(spark):
    # Made-up signature with the same words around the address in every text; one text has many copies.
    sign = "please write soon to our friend Quillonby quill@mail.example.org with all your news and questions"
    common = sign.replace("Quillonby quill@mail.example.org ", "")
    rows = [(i, f"{prose(i, 20)} {sign}") for i in [1, 2, 3, *[4] * 30]] + [(100 + i, f"{prose(i, 20)} {common}") for i in range(60)]
    hidden = hide_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id < 100").collect()
    assert len(hidden) == 33 and all(r["text"].endswith(sign.replace("Quillonby quill@mail.example.org", "[TERM] [EMAIL]")) for r in hidden)


def test_short_names_are_hidden(spark):
    # Made-up contact with a name of two letters.
    rows = [(i, f"{prose(i, 20)} ask Ng ng@mail.example.org today") for i in range(4)] + [(100 + i, f"{prose(i, 20)} ask today") for i in range(60)]
    hidden = hide_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id < 100").collect()
    assert len(hidden) == 4 and all(r["text"].endswith("ask [TERM] [EMAIL] today") for r in hidden)


def test_a_name_far_from_its_address_is_hidden(spark):
    # Made-up contact whose name stands 130 dots before the address.
    rows = [(i, f"{prose(i, 20)} ask Quillonby{'.' * 130} quill@mail.example.org today") for i in range(4)]
    rows += [(100 + i, f"{prose(i, 20)} ask today") for i in range(60)]
    hidden = hide_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id < 100").collect()
    assert len(hidden) == 4 and all("ask [TERM]..." in r["text"] for r in hidden)


def test_forward_sum_equals_all_segmentations():
    pieces = tokenizer_file("piece_bpe_32k.model")
    model = LanguageModel(["a"], np.full((32_000, 1), 1 / 32_000), pieces)
    scorer = _Scorer(model)
    known = {p: 1 / 32_000 for p in SentencePieceProcessor(model_file=pieces).id_to_piece(list(range(32_000)))}

    def brute(word: str) -> float:
        return 1.0 if not word else sum(known.get(word[:i], 0) * brute(word[i:]) for i in range(1, len(word) + 1))

    for word in ("the", "token", "house"):
        assert np.isclose(scorer.score([word])[0, 0], np.log(brute("▁" + word)))
    assert np.allclose(scorer.score(["token", "the house house"])[:, 0], [np.log(brute("▁token")), np.log(brute("▁the")) + 2 * np.log(brute("▁house"))])


def test_long_words_are_scored_whole():
    pieces = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    names = pieces.id_to_piece(list(range(32_000)))
    chances = np.random.default_rng(8).uniform(1e-6, 1e-4, (32_000, 2))
    scorer = _Scorer(LanguageModel(["a", "b"], chances, tokenizer_file("piece_bpe_32k.model")))
    place, word = {p: i for i, p in enumerate(names)}, "thehouseofthetoken\U00012345" * 12
    logs = np.zeros((1, 2))
    for end in range(1, len(word) + 2):
        text, ways = "▁" + word, []
        for start in range(max(0, end - 40), end):
            piece = text[start:end]
            if piece in place or end - start == 1:
                ways.append(logs[start] + np.log(chances[place[piece]] if piece in place else 1e-7))
        logs = np.vstack([logs, np.logaddexp.reduce(ways)])
    assert np.allclose(scorer.score([word])[0], logs[-1])
    # Characters that the vocabulary lacks cost the same in every language, however many there are.
    assert np.ptp(scorer.score(["\U00012345" * 500 + "the"])[0] - scorer.score(["\U00012345" * 90 + "the"])[0]) < 1e-6


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    lines = {"en": "the cat and the dog went over there with this thing", "fr": "le chat et la souris sont dans une maison avec nous"}
    rows = [(lang, " ".join(np.random.default_rng(i).permutation(line.split()))) for lang, line in lines.items() for i in range(30)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"), tokenizer_file("piece_bpe_32k.model"))
    asked = spark.createDataFrame([(1, "with the other thing"), (2, "dans la maison"), (3, "12 !?"), (4, None), (5, "a" * 5000)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in identify_languages(asked, model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "fr", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    none = fit_languages(no_docs, tokenizer_file("piece_bpe_32k.model"))
    assert identify_languages(odd_docs, none).select("lang_pred").distinct().collect()[0][0] == "und"


def test_context_limits_match_brute_force(spark):
    lengths = np.random.default_rng(4).integers(1, 5000, 700)
    histogram = spark.createDataFrame([(int(n),) for n in lengths], "length long").groupBy("length").agg(F.count(F.lit(1)).alias("docs"))
    for r in context_limits(histogram).collect():
        n = r["length"]
        assert r["docs_from"] == (lengths >= n).sum() and r["tokens_from"] == lengths[lengths >= n].sum()
        assert r["tokens_kept"] == np.minimum(lengths, n).sum() and r["tokens_cut"] == np.maximum(lengths - n, 0).sum()
        assert np.isclose(r["share_below"], (lengths < n).mean())
    assert context_limits(histogram.limit(0)).count() == 0
    costs = context_limits(histogram, [4096, 8192])
    asked = {r["length"]: r for r in costs.filter("length in (4096, 8192)").collect()}
    assert asked[8192]["docs_from"] == asked[8192]["tokens_cut"] == 0 and asked[8192]["tokens_kept"] == lengths.sum()
    assert asked[4096]["tokens_kept"] == np.minimum(lengths, 4096).sum()
    quantiles = {r["share"]: r["length"] for r in length_quantiles(costs, [0, 0.5, 1]).collect()}
    assert quantiles == {0.0: lengths.min(), 0.5: np.sort(lengths)[350], 1.0: lengths.max()}


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(6).standard_normal((600, 24))
    vectors[50:70] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest_neighbours(table, table.filter("vec_id % 100 = 0"), block=3).toPandas()
    assert sorted(found["query_id"].unique()) == [0, 100, 200, 300, 400, 500]
    hits = 0
    for q, own in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], distance[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 54
    assert nearest_neighbours(table.limit(0), table).count() == 0
