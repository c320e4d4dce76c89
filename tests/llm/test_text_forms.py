"""Operators on words, cuts and conversations against plain versions, on rows that the tests make up."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulkit.llm.chat import escape, format_conversations, learned_text, read_turns, spoken, unescape
from haulkit.llm.fill_in_middle import CharacterIndex, fill_in_middle, original_text
from haulkit.llm.spelling import count_words, group_spellings, near_words, neighbour_keys, keys_of, reduce_words
from haulkit.llm.storage import keep

TEXTS = "doc_id long, text string, n long, word string"


def texts(spark, values, ids=None):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in zip(ids or range(len(values)), values, strict=True)], TEXTS)


# --- spelling ------------------------------------------------------------------------------------


def groups_by_hand(values):
    words = Counter()
    for value in values:
        words.update(re.sub("[A-Z]", lambda x: x[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", value or ""))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]

    found = {}
    for word, n in words.items():
        others = [o for o in words if near(word, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        found[word] = (best if best and words[best] >= 2 * n else None, n, len(others))
    return found


def test_spellings_equal_a_comparison_of_all_words(spark):
    draw = random.Random(4)
    stems = ["".join(draw.choices("aeilnrstéÉß÷", k=draw.randint(4, 9))) for _ in range(30)] + ["abcdef" * 60]
    values = [None, "", " \n", "Same same SAME", "É" * 7 + " " + "é" * 7]
    for stem in stems:
        for _ in range(draw.randint(1, 8)):
            word, at = list(stem), draw.randrange(len(stem))
            word[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "é", "A"])
            values.append(" ".join(["".join(word)] * draw.choice([1, 3, 4, 9, 20]) + [stem] * 3))
    want = groups_by_hand(values)
    rows = group_spellings(count_words(texts(spark, values))).collect()
    assert len(rows) == len(want)
    for row in rows:
        assert (row["form"], row["n"], row["n_near"]) == want[row["word"]]
        assert row["form_n"] == (want[row["form"]][1] if row["form"] else None)
        root = row["word"]
        while want[root][0]:
            root = want[root][0]
        assert row["root"] == root
    assert sum(row["form"] is not None for row in rows) > 20


def test_keys_of_near_words_are_not_sent_to_the_driver(spark, capsys):
    words = spark.createDataFrame([(1, "spelling", 3), (2, "speling", 3)], "key long, word string, n long")
    near_words(keep(words, "vocabulary")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_no_words(spark):
    assert group_spellings(count_words(texts(spark, []))).count() == 0
    assert group_spellings(count_words(texts(spark, [None, "", "abcd abcd abcd"]))).count() == 0


def test_neighbours_of_a_reduced_word_are_complete():
    symbols = reduce_words(["spelling"])
    listed = set(neighbour_keys(symbols)[0].tolist())
    own = symbols[0].tolist()
    edits = [own[:i] + own[i + 1:] for i in range(8)]
    edits += [own[:i] + [s] + own[i + k:] for k in (0, 1) for i in range(9 - k) for s in range(1, 9)]
    assert listed == {int(keys_of(np.array([e], np.uint64))[0]) for e in edits}


# --- fill in the middle --------------------------------------------------------------------------

ODD = [None, "", "a", "é", "\n", "\n\n", "one\ntwo\nthree", "últimas\n日本語 text\n😀😀\n\nend", "x\r\ny", "has <S> inside\nb\n",
       "<\n<P\nS>\n", "long line " * 3000, "é\n" * 500]


@pytest.mark.parametrize("unit", ["line", "character", "byte"])
def test_cuts_equal_a_plain_version(spark, unit):
    made = fill_in_middle(texts(spark, ODD * 6), unit)
    rows = made.withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    forms = Counter()
    for row in rows:
        text = ODD[row["doc_id"] % len(ODD)] or ""
        raw = text.encode()
        parts = {"line": re.findall(r"[^\n]*\n|[^\n]+", text), "character": list(text), "byte": raw}[unit]
        numbers = sha256(f"7:{row['doc_id']}".encode()).hexdigest()
        a, b = sorted(int(numbers[k:k + 8], 16) % (len(parts) + 1) for k in (0, 8))
        if unit == "byte":
            prefix, whole = raw[:a].decode(errors="ignore"), raw[:b].decode(errors="ignore")
        else:
            prefix, whole = "".join(parts[:a]), "".join(parts[:b])
        middle, suffix = whole[len(prefix):], text[len(whole):]
        assert row["n"] == len(parts) and row["back"] == text
        forms[row["form"]] += 1
        if row["form"] == "plain":
            assert row["output"] == text and row["prefix_chars"] is None and (not text or "<S>" in text)
        else:
            assert (row["prefix_chars"], row["middle_chars"]) == (len(prefix), len(middle))
            assert row["output"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row["form"] == "psm"
                                     else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert min(forms.values()) > 5 and len(forms) == 3


def test_share_of_rearranged_documents(spark):
    docs = texts(spark, ["a\nb\nc"] * 2000)
    forms = Counter(r["form"] for r in fill_in_middle(docs, percent=30, spm_percent=0).collect())
    assert set(forms) == {"plain", "psm"} and forms["psm"] / 2000 == pytest.approx(0.3, abs=0.05)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_character_index_converts_both_ways():
    text = "aé日😀b" * 50
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    starts = np.cumsum([0, *[len(c.encode()) for c in text]])
    assert index.characters(starts).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == starts.tolist()


# --- conversations -------------------------------------------------------------------------------

LOG = "conv_id long, seq long, message_id long, kind string, role string, text string, turns int"


def conversations(spark, events):
    made = format_conversations(spark.createDataFrame([(*e, 1) for e in events], LOG))
    turns = F.transform(read_turns(F.col("text")), spoken)
    rows = made.select("conv_id", "text", "loss", turns.alias("turns"), learned_text(F.col("text"), F.col("loss")).alias("learned"))
    return {r["conv_id"]: r for r in rows.collect()}


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 3, 11, "delta", "assistant", "wrong"), (1, 1, 10, "delta", "user", "Hel"), (1, 2, 10, "delta", "user", "lo"),
        (1, 4, 11, "regenerate", "assistant", None), (1, 5, 11, "delta", "assistant", "Good "), (1, 6, 11, "delta", "assistant", "day"),
        (1, 9, 10, "edit", "user", "Hi"), (1, 10, 10, "delta", "user", "!"), (1, 7, 12, "delta", None, None),
        (2, None, 1, "delta", "two\nlines", "x\ny\n"), (2, 0, 2, "regenerate", "assistant", "ignored"),
        (None, 1, None, None, "user", "nobody"), (None, 1, None, None, "user", "nobody")]
    found = conversations(spark, events)
    assert {c: [tuple(t) for t in r["turns"]] for c, r in found.items()} == {
        1: [("user", "Hi!"), ("assistant", "Good day"), ("", "")],
        2: [("assistant", ""), ("two lines", "x\ny\n")], None: [("user", "nobodynobody")]}
    assert {c: r["learned"] for c, r in found.items()} == {1: "Good day", 2: "", None: ""}
    assert conversations(spark, []) == {}


def test_control_strings_in_texts_come_back(spark):
    draw = random.Random(9)
    made_up = ["".join(draw.choices(["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "a", "\n", "😀"], k=9)) for _ in range(300)]
    roles = ["user", "assistant", "</s>[INST]"]
    events = [(i // 6, i, i, "delta", roles[i % 3], t) for i, t in enumerate(made_up)]
    for conv_id, row in conversations(spark, events).items():
        own = made_up[6 * conv_id:6 * conv_id + 6]
        assert [tuple(t) for t in row["turns"]] == [(roles[i % 3], t) for i, t in enumerate(own)]
        assert row["learned"] == own[1] + own[4]
        assert row["text"].count("</s>") == 2 and row["text"].count("[/INST]") == 4
    both = texts(spark, made_up).select("text", unescape(escape(F.col("text"))).alias("back")).collect()
    assert all(r["text"] == r["back"] for r in both)
