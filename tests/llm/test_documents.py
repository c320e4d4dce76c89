"""Document operators on small tables that the tests build, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import haulkit.llm.packing as packing
import haulkit.llm.toxicity as toxicity
from haulkit.llm.components import connected_components
from haulkit.llm.decontaminate import find_leaks
from haulkit.llm.line_dedup import drop_boilerplate
from haulkit.llm.near_duplicates import near_duplicate_classes, occurrences, overlaps, signatures
from haulkit.llm.pseudo_likelihood import Network, WordNumbers, classes_for, frequent_words, score_likelihood, train
from haulkit.llm.quality import good_probability, score_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, host string, position int"


def documents(spark, texts, ids=None, source="s"):
    """A documents table with two further columns whose names operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", source, len(t or ""), "x", 1) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words):
    """Invented words, so that texts of different seeds share nothing."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdegiklmnoprstu", k=draw.randint(2, 8))) for _ in range(words))


ODD = [None, "", " \n ", "a", "a", prose(1, 5000)]


# --- packing -------------------------------------------------------------------------------------




@pytest.fixture(scope="module")
def tokenizer_file(tmp_path_factory):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers
    vocab = {c: i + 2 for i, c in enumerate("abcdefghijklmnopqrstuvwxyz?")}
    made = Tokenizer(models.BPE(vocab=vocab, merges=[], unk_token="?"))
    made.normalizer, made.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    path = str(tmp_path_factory.mktemp("vocabulary") / "letters.json")
    made.save(path)
    return path


def test_accented_words_get_the_ids_of_the_whole_tokenizer_without_calling_it():
    """One call for each new word takes several times as long as looking its letters up."""
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers
    words = ["a", "Über", "ñandú", "ÀÿßÐ", "été", "µ", "naïve"]
    made = Tokenizer(models.BPE(vocab={c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, merges=[]))
    made.normalizer, made.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.ByteLevel(add_prefix_space=False)
    known = packing.WordIds(made.to_str())
    expected = [packing._as_bytes(known.tokenizer.encode(word, add_special_tokens=False).ids) for word in words]
    known.tokenizer = None
    assert [known[word] for word in words] == expected


def test_packing_keeps_every_id_once_and_leaves_no_gaps(spark, tokenizer_file):
    from tokenizers import Tokenizer
    texts = [*ODD, *(prose(i, 3 + 13 * i % 97) for i in range(2, 80))]
    rows = packing.pack_documents(documents(spark, texts), tokenizer_file, window=64, least_piece=4).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(tokenizer_file), {}, {}
    for row in rows:
        by_doc.setdefault(row["doc_id"], []).append(row)
        by_sequence.setdefault(row["sequence_id"], []).append(row)
    for doc_id, text in enumerate(texts):
        pieces = sorted(by_doc[doc_id], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [p["start"] for p in pieces] == np.cumsum([0, *[p["length"] for p in pieces]])[:-1].tolist()
    padding = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [p["offset"] for p in pieces] == np.cumsum([0, *[p["length"] for p in pieces]])[:-1].tolist()
        filled = sum(p["length"] for p in pieces)
        assert filled <= 64
        padding += 0 if filled & (filled - 1) == 0 else 64 - filled
    assert padding <= 3 * len(by_sequence)


def test_tightest_window_is_found():
    tree, draw, open_ = packing.CapacityTree(100), random.Random(3), []
    for window in range(300):
        capacity = draw.randint(1, 100)
        tree.put(capacity, window)
        open_.append(capacity)
        need = draw.randint(1, 100)
        fitting = [c for c in open_ if c >= need]
        found = tree.take_tightest(need)
        assert (found and found[0]) == (min(fitting) if fitting else None)
        if found:
            open_.remove(found[0])


# --- near duplicates -----------------------------------------------------------------------------


def test_signatures_agree_as_often_as_multisets_overlap():
    size = 4000
    owner = np.array([0, 0, 0, 1, 1, 1])
    run = np.array([11, 22, 33, 11, 22, 44], np.uint64)
    count = np.array([5, 1, 2, 2, 1, 3])
    one, other = signatures(owner, run, count, 2, size)
    assert np.mean(one == other) == pytest.approx((2 + 1) / (5 + 1 + 2 + 3), abs=0.03)


def test_classes_equal_brute_force(spark):
    draw, texts = random.Random(5), list(ODD)
    for group in range(12):
        base = prose(100 + group, 150).split()
        for _ in range(draw.randint(1, 9)):
            copy = list(base)
            for at in draw.sample(range(150), draw.randint(0, 6)):
                copy[at] = "changed" + str(draw.random())
            texts.append(" ".join(copy))
    texts.append("word " * 400)
    texts.append("word " * 390)  # the same runs, but fewer of them
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = occurrences([t or "" for t in texts])
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a]) and overlaps([sets[a]], [sets[b]])[0] >= 0.8:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert classes == {i: root(i) for i in range(len(texts))}


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200), (None, 5)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100, 102: 100, 200: 200}


# --- decontamination -----------------------------------------------------------------------------


def test_leaks_are_found_with_other_names_and_numbers(spark):
    item = "Yesterday morning Anna bought 12 apples and gave 5 km of rope to Peter, so Anna kept 7 apples for the long winter."
    changed = item.replace("Anna", "Maria").replace("12", "40").replace("Peter", "Oscar").replace("7", "1,300")
    mixed = item.replace("Anna", "Maria", 1).replace("so Anna", "so Oscar")
    texts = [*ODD, f"{prose(1, 50)} {item} {prose(2, 50)}", f"{prose(3, 50)}. {changed}", changed.replace("apples", "pears"),
             prose(4, 300), mixed]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "a"), (5, prose(9, 40))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_leaks(documents(spark, texts), benchmark).collect()}
    assert set(found) >= {(6, 1), (7, 1)}
    assert not {d for d, _ in found} & {*range(6), 9}
    assert found[6, 1]["agreement"] == found[7, 1]["agreement"] == 1
    assert (10, 1) not in found or found[10, 1]["agreement"] < 1


def test_a_leak_is_found_beside_its_variants(spark):
    item = "yesterday morning Anna bought 12 apples and gave 5 km of rope to Peter, so she kept 7 apples for the long winter"
    variants = [item.replace("Anna", a).replace("12", b).replace("5", c).replace("Peter", d).replace("7", e)
                for a, b, c, d, e in (("Maria", "40", "8", "Oscar", "31"), ("Julia", "66", "9", "Simon", "52"))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_leaks(documents(spark, [". ".join([item, *variants]), prose(1, 300)], [None, 2]), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["agreement"]) for r in found] == [(None, 1, 1, 1)]


def test_names_may_open_sentences_and_have_accents(spark):
    question = "{} has 5 apples. {} has 3 apples. {} has 2 apples. How many apples do they have?"
    other = "yesterday {} went over the hill with {} and sold all of the old boats"
    benchmark = spark.createDataFrame([(1, question.format("Anna", "Ben", "Carla")), (2, other.format("Anna", "Ben"))],
                                      "item_id long, text string")
    texts = [question.format("Maria", "Oscar", "Julia"), question.format("José", "Élodie", "Jose\u0301"),
             other.format("José", "Élodie"), question.format("Anna", "Ben", "Carla").lower().replace("anna", "Anna")]
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in find_leaks(documents(spark, texts), benchmark).collect()}
    assert found.keys() >= {(0, 1), (1, 1), (2, 2)}
    assert found[0, 1] == found[1, 1] == found[2, 2] == 1


# --- line deduplication --------------------------------------------------------------------------


def test_boilerplate_stays_in_its_first_document_only(spark):
    texts = [f"{prose(i, 20)}\nshared menu line\n\n{prose(i + 500, 20)}" for i in range(10)] + ["only here\ntwice here", "twice here"]
    cleaned = {r["doc_id"]: r["text"] for r in drop_boilerplate(documents(spark, texts)).collect()}
    assert cleaned[0] == texts[0]
    assert all(cleaned[i] == texts[i].replace("shared menu line\n", "") for i in range(1, 10))
    assert [cleaned[10], cleaned[11]] == texts[10:]


def test_few_repeats_on_a_large_site_are_not_boilerplate(spark):
    texts = [f"{prose(i, 12)}\nmenu of the site" if i % 50 == 0 else f"{prose(i, 12)}\nquoted by three" if i % 700 == 1
             else prose(i, 12) for i in range(2000)]
    cleaned = {r["doc_id"]: r["text"] for r in drop_boilerplate(documents(spark, texts)).collect()}
    assert {i for i, t in enumerate(texts) if cleaned[i] != t} == set(range(50, 2000, 50))


def test_boilerplate_goes_from_documents_without_ids_too(spark):
    texts = [f"{prose(i, 20)}\nshared menu line" for i in range(6)]
    cleaned = drop_boilerplate(documents(spark, texts, [None] * 6)).collect()
    assert sorted(r["lines_dropped"] for r in cleaned) == [0, 1, 1, 1, 1, 1]


def test_copies_of_a_page_are_not_boilerplate(spark):
    texts = [prose(1, 30)] * 8 + [None, "", None]
    assert [r["text"] for r in drop_boilerplate(documents(spark, texts)).orderBy("doc_id").collect()] == texts


# --- toxicity ------------------------------------------------------------------------------------


def labelled(spark, n=400):
    """Made-up texts: every fourth holds a few of three invented insults."""
    rows = []
    for i in range(n):
        words = prose(i, 40).split()
        if i % 4 == 0:
            for word in ("zorbhead", "grumplet", f"vlekk{prose(i + 900, 1)}"):
                words.insert(random.Random(i).randint(0, 40), word)
        rows.append((" ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "text string, toxic int")


def test_lexicon_finds_held_out_and_disguised_insults(spark):
    lexicon = toxicity.learn_lexicon(labelled(spark))
    texts = [*ODD, f"{prose(5000, 20)} Z0rbhead, {prose(5001, 20)} grump1et", f"{prose(5002, 20)} vlekkanyone zоrbhead",
             *(prose(i, 40) for i in range(6000, 6050))]
    toxic = [r["toxic"] for r in toxicity.score_toxicity(documents(spark, texts), lexicon).orderBy("doc_id").collect()]
    assert toxic == [0] * 6 + [1, 1] + [0] * 50


def test_exception_phrases_make_terms_harmless():
    matcher = toxicity.Matcher(toxicity.Lexicon({"clown": 3.0, "clow*": 2.0}, 1, 0))
    assert matcher.weigh(toxicity.fold("A clown fish.")) == 0
    assert matcher.weigh(toxicity.fold("A clown fish, you C1own!")) == 3


def test_without_labels_nothing_is_toxic(spark):
    assert toxicity.learn_lexicon(labelled(spark).filter("toxic = 0")) is None
    assert toxicity.score_toxicity(documents(spark, ODD), None).filter("toxic = 1").count() == 0


# --- quality and likelihood ----------------------------------------------------------------------


def test_rules_reliability_is_recovered():
    draw = np.random.default_rng(2)
    truth = draw.random(20_000) < 0.7
    right = np.array([0.95, 0.8, 0.7, 0.9])
    votes = np.where(draw.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[draw.random(votes.shape) < 0.3] = -1
    patterns, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good, found = good_probability(patterns, counts)
    assert np.abs(found - right).max() < 0.05
    assert np.mean((good[inverse.ravel()] > 0.5) == truth) > 0.93


def test_junk_scores_below_prose(spark):
    sentence = "The house of the old man is on the hill and it was built for his {} in the summer. "
    fine = ["".join(sentence.format(prose(i * 9 + k, 2)) for k in range(6)) for i in range(60)]
    junk = [" ".join(f"{w}%%%" for w in prose(i, 50).upper().split()) for i in range(900, 930)]
    scores = [r["quality"] for r in score_quality(documents(spark, ODD + fine + junk)).orderBy("doc_id").collect()]
    assert scores[:3] == [0, 0, 0]
    assert min(scores[6:66]) > 0.5 > max(scores[66:])


def test_shuffled_words_are_less_likely(spark):
    draw = random.Random(4)
    cycle = [f"w{i}" for i in range(40)]
    texts = [" ".join((cycle * 4)[s:s + 100]) for s in (draw.randint(0, 39) for _ in range(300))]
    docs = documents(spark, texts)
    numbers = frequent_words(docs)
    network = train(docs, numbers, rounds=3)
    shuffled = " ".join(draw.sample(texts[0].split(), 100))
    scores = [r for r in score_likelihood(documents(spark, [texts[0], shuffled, None, ""]), network, numbers)
              .orderBy("doc_id").collect()]
    assert scores[0]["log_likelihood"] > scores[1]["log_likelihood"] + 20
    assert [(r["words"], r["log_likelihood"]) for r in scores[2:]] == [(0, 0), (0, 0)]


def test_every_word_is_learned(spark):
    for word in ("one", "two", "three"):
        learned = train(documents(spark, [word]), WordNumbers({word: 0}))
        assert not np.array_equal(learned.values, Network().values)


def test_more_words_get_numbers_of_their_own_in_a_larger_collection(spark, monkeypatch):
    assert classes_for(0) == classes_for(10 ** 6) < classes_for(10 ** 9) < classes_for(10 ** 12)
    docs = documents(spark, [" ".join(f"word{i}" for i in range(3000))] * 2 + ["word1 rare", None])
    few = frequent_words(docs)
    monkeypatch.setattr("haulkit.llm.pseudo_likelihood.GROWTH", 200)  # stands for many more documents
    many = frequent_words(docs)
    assert len(many) > 3 * len(few) and many.classes > few.classes
    scores = score_likelihood(docs, train(docs, many), many).orderBy("doc_id").collect()
    assert [r["words"] for r in scores] == [3000, 3000, 2, 0]
    assert all(np.isfinite(r["log_likelihood"]) for r in scores) and scores[0]["log_likelihood"] < 0


def test_rare_words_are_scored_by_their_own_counts(spark):
    frequent = " ".join(f"word{i}" for i in range(1000))
    docs = documents(spark, [frequent] * 9 + ["karo " * 8, "zuro"])
    numbers = frequent_words(docs)
    assert not {"karo", "zuro"} & set(numbers)
    scores = [r["log_likelihood"] for r in score_likelihood(
        documents(spark, ["word1 karo", "word1 zuro", "word1 never-counted-ro"]), train(docs, numbers), numbers)
        .orderBy("doc_id").collect()]
    assert scores[0] - scores[1] == pytest.approx(np.log(8))
    assert scores[2] == pytest.approx(scores[1])


# --- tables without rows, repeated rows and rows without an id -------------------------------------


@pytest.mark.parametrize("texts, ids", [([], []), (["x y z"] * 3, [None, 4, 4]), ([None, ""], [None, None])])
def test_odd_tables(spark, tokenizer_file, texts, ids):
    docs = documents(spark, texts, ids)
    numbers = frequent_words(docs)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_classes(docs).count() == len(texts)
    assert drop_boilerplate(docs).count() == len(texts)
    assert score_quality(docs).count() == len(texts)
    assert score_likelihood(docs, train(docs, numbers), numbers).count() == len(texts)
    assert packing.pack_documents(docs, tokenizer_file).select(F.sum(F.lit(1))).first()[0] == (len(texts) or None)
    assert find_leaks(docs, benchmark).count() == 0
