"""Language identification and benchmark leaks."""

from __future__ import annotations

import random

from cartwheel.llm import decontamination, language

SYLLABLES = {"north": ["ska", "vik", "fjor", "en", "ot"], "south": ["lla", "ero", "ci", "en", "ota"]}


def sentence(rng, kind, words):
    parts = SYLLABLES[kind]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def phrases(parser, text, sample):
    """Longest matches by searching the sample; a letter that it lacks ends the match before."""
    codes, known = parser.codes(text).tolist(), parser.codes(sample).tolist()
    known, count = "".join(map(chr, known)), 0
    for at in range(0, len(codes), parser.window):
        window, i = "".join(map(chr, codes[at : at + parser.window])), 0
        while i < len(window):
            n = 0
            while i + n < len(window) and window[i : i + n + 1] in known:
                n += 1
            i, count = i + n, count + 1
            i += i < len(window) and window[i] not in known
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(1)
    samples = tuple((kind, sentence(rng, kind, 60)) for kind in SYLLABLES)
    parser = language.CrossParser(samples, window=32)
    texts = [sentence(rng, kind, n) for kind in SYLLABLES for n in (1, 5, 80)] + ["Ωmega! 12", "x", ""]
    want = [[phrases(parser, text, sample) for _, sample in samples] for text in texts]
    assert parser.phrases(texts).tolist() == want


def test_language_of_held_out_texts(spark, documents, no_documents):
    rng = random.Random(2)
    rows = [(i, sentence(rng, kind, rng.randint(4, 60)), kind) for i in range(100) for kind in SYLLABLES]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tests = [(i, sentence(rng, kind, 8), kind) for i in range(100) for kind in SYLLABLES]
    tests += [(-1, None, "und"), (-2, "12 ... !", "und"), (-3, "", "und")]
    held_out = spark.createDataFrame(tests, "doc_id long, text string, lang string")
    found = language.identify_language(held_out, labelled).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(tests)
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == "und" for r in found if r.doc_id < 0)

    wide = language.identify_language(documents, labelled)
    assert sorted(wide.columns) == sorted({*documents.columns, "lang_pred"})
    assert wide.count() == documents.count()
    unknown = language.identify_language(held_out, no_documents).select("lang_pred").distinct()
    assert [r.lang_pred for r in unknown.collect()] == ["und"]


def test_a_language_with_one_short_text_leaves_the_others_whole(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, kind, 40), kind) for i in range(100) for kind in SYLLABLES]
    labelled = spark.createDataFrame([*rows, (-1, "Umbra quozip", "rare")], "doc_id long, text string, lang string")
    samples = dict(language.training_samples(labelled))
    assert samples["rare"] == "Umbra quozip\n" and min(len(samples[kind]) for kind in SYLLABLES) > 10_000
    tests = [(i, sentence(rng, kind, 8), kind) for i in range(100) for kind in SYLLABLES]
    tests += [(-1, "Quozip umbra, umbra quozip!", "rare")]
    found = language.identify_language(spark.createDataFrame(tests, labelled.schema), labelled).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(tests)
    assert all(r.lang_pred == "rare" for r in found if r.doc_id < 0)


def test_leaks_are_found_and_clean_texts_are_not(spark, documents, no_documents):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(2, 7))) for _ in range(2000)]
    vocabulary += ["the", "of", "and"] * 300

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, f"{text(rng.randint(12, 50))}? {text(rng.randint(1, 6))}.") for i in range(120)]
    docs, want = [], set()
    for i in range(200):
        body = text(rng.randint(0, 900)).split()
        if i % 4 == 0:
            item, question = rng.choice(items)
            at = rng.randint(0, len(body))
            body[at:at] = question.upper().split() if i % 8 else question.split()
            want.add((i, item))
        if i % 4 == 1:  # half an item is no leak
            body += rng.choice(items)[1].split()[:10]
        docs.append((i, " ".join(body)))
    docs += [(900, None), (901, ""), (902, "?!"), (903, text(60_000))]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame([*items, (500, None), (501, " ?")], "item_id long, text string")
    for at_once in (4096, 50):
        found = decontamination.find_leaks(df, bench, items_at_once=at_once).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want
        assert all(r.question_overlap >= 0.8 and r.answer_overlap == 1 for r in found)
    assert decontamination.find_leaks(df, bench.where("item_id < 0")).count() == 0
    assert decontamination.find_leaks(no_documents, bench).count() == 0
    assert decontamination.find_leaks(documents, bench).count() == 0


def test_short_items_and_scripts_without_spaces_leak_from_long_documents(spark):
    rng = random.Random(6)
    # Questions and documents invented for the test.
    items = {
        1: "Who tamed Lake Orvin?",
        2: "Quorvex",
        3: "湖の名前は何ですか？青い湖です。",
        4: "谁驯服了湖",
        5: "ใครตั้งชื่อทะเลสาบ",
        6: "Which of the seven rivers reaches Lake Orvin first? The Tamsel.",
    }
    filler = [sentence(rng, "north", 400), sentence(rng, "south", 400)]
    docs = [(i, f" {text} ".join(filler)) for i, text in items.items()]
    docs += [(10, "昨日、" + items[3][:-1] + "と聞きました。" * 50), (11, "Lake Orvin tamed who? ".join(filler))]
    docs += [(12, "湖青名前何" * 40), (13, "Tamed Lake")]
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((i, i) for i in items), (10, 3)}
    assert all(r.answer_overlap == 1 for r in found if r.item_id in (3, 6))


def test_leaks_are_the_same_for_any_number_of_items_at_once(spark):
    rng = random.Random(9)
    items = [(i, sentence(rng, rng.choice(list(SYLLABLES)), rng.randint(5, 40))) for i in range(60)]
    docs = []
    for i, text in items:
        words = text.split()
        kept = words[: max(5, int(len(words) * rng.choice([0.6, 0.8, 0.9, 1])))]
        docs.append((i, " ".join([sentence(rng, "north", 50), *kept, sentence(rng, "south", 50)])))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [
        {(r.doc_id, r.item_id): (round(r.overlap, 9), round(r.score, 5)) for r in leaks.collect()}
        for leaks in (decontamination.find_leaks(docs, benchmark, items_at_once=n) for n in (4096, 7))
    ]
    assert found[0] == found[1]

    # Every pair of document and item, without an index.
    want = {}
    for doc_id, text in map(tuple, docs.collect()):
        passage = decontamination.words_of(text)
        for item_id, item in items:
            words = decontamination.words_of(item)
            runs = decontamination.shingles(words, 5)
            share = len(runs & decontamination.shingles(passage, min(5, len(words)))) / len(runs)
            if share >= 0.8:
                want[doc_id, item_id] = round(share, 9)
    assert len(want) > 20 and {pair: overlap for pair, (overlap, _) in found[0].items()} == want
