"""Language, quality and chat operators: held-out accuracy, brute force and exact round trips."""

import json
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewise.llm import chat, languages, quality, rules
from tests.llm.conftest import prose

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": "ta ri no ke mu", "bb": "sch ung ein acht", "cc": "éau ois que ère"}


def spoken(lang, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=3)) for _ in range(40))


def test_language_of_unseen_texts(spark, no_docs):
    rows = [(i, spoken(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 40)] + [(900, None, "aa"), (901, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = languages.learn_languages(docs.where("doc_id < 60 or doc_id >= 900"))
    new = docs.where("doc_id between 60 and 899").select("lang", languages.language(F.col("text"), known).alias("found"))
    for row in new.collect():
        assert row["found"]["lang_pred"] == row["lang"] and 0.5 < row["found"]["score"] <= 1
    assert [known.predict(text) for text in (None, "", " 12 ?!\n")] == [("und", 0.0)] * 3
    assert known.predict("x")[0] in SYLLABLES
    nothing = languages.learn_languages(no_docs.withColumn("lang", F.lit(None).cast("string")))
    assert nothing.predict("some text") == ("und", 0.0)


def test_two_hundred_languages(spark):
    # Made-up languages, each with a few words of its own.
    rows = [(i, " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{c}o" for c in "bcdfg" * 8), f"l{i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = languages.learn_languages(docs)
    assert sum(known.predict(text)[0] == lang for _, text, lang in rows) >= 198


def test_quality_of_unseen_texts(spark, docs, no_docs):
    noisy = lambda i: re.sub(" ", " *** ", prose(i, 60)) if i % 3 else prose(i, 8).upper() + "!!" * 9
    rows = [(i, prose(i, 60) if i % 2 else noisy(i)) for i in range(400)] + [(1000, None), (1001, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert len(scored) == 402 and all(0 <= r["score"] <= 1 for r in scored)
    new = [r for r in scored if 200 <= r["document"]["doc_id"] < 1000]
    assert sum((r["score"] >= 0.5) == r["document"]["doc_id"] % 2 for r in new) / len(new) > 0.97
    assert {r["score"] for r in quality.score_documents(docs, labels.where("false")).collect()} == {0.5}
    assert quality.score_documents(no_docs, labels).count() == 0


def test_isotonic_fit():
    at, value = quality.isotonic(np.array([1.0, 2, 3, 4, 4]), np.array([0.0, 1, 0, 1, 1]))
    assert at.tolist() == [1, 2.5, 4] and value.tolist() == [0, 0.5, 1]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_counts(spark, docs, texts, no_docs):
    # Made up: repeated lines and words, and blank lines.
    more = [(20, "a b c d\na b c d\n\n \n\na b c e"), (21, "go " * 60), (22, "one two three one two three one")]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    found = rules.apply_rules(rows).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r["doc_id"], *(r[f] for f in fields)) for r in found) == Counter((i, *counts(t)) for i, t in texts + more)
    for row in found:
        assert row["base_failed"] == (row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])
    assert rules.apply_rules(no_docs).count() == 0


def test_rules_go_by_line(spark):
    body = "\n".join(prose(i, 30) for i in range(4))
    bars = "\n".join(f"Home | About {i} | Contact | {prose(i, 30)}" for i in range(9))
    cases = {1: body, 2: body + "\nHome | About | Contact\nAll rights reserved.", 3: body + "\n" + bars}
    found = {r["doc_id"]: r for r in rules.apply_rules(spark.createDataFrame(list(cases.items()), "doc_id long, text string")).collect()}
    assert found[1]["kept"] and found[2]["kept"] and not found[3]["kept"]
    assert found[1]["cleaned_text"] == found[2]["cleaned_text"] == body


# Made up: pieces of control strings, to build texts that try to leave their turn.
PARTS = ["<", "[", "\\", "/", "s>", "INST]", "<SYS>>", "\n", "a", " ", "%", "%0A", chat.OPEN, chat.CLOSE, "<|endoftext|>"]
attacks = st.lists(st.sampled_from(PARTS), max_size=10).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), attacks), attacks), max_size=4))
def test_chats_read_back(turns):
    formatted, mask = chat.render(turns)
    assert chat.parse(formatted) == turns
    said = [text for role, text in turns if role == "assistant"]
    assert [chat.unescape(formatted[at : at + n]) for at, n in mask] == said


def test_layouts_give_the_same_turns(spark):
    turns = [{"role": "user", "text": "Hi"}, {"role": "assistant", "text": "Hello."}]
    records = [
        {"id": 1, "prompt": "Hi", "response": "Hello."},
        {"instruction": "Hi", "input": "", "output": "Hello."},
        {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello."}]},
        {"source": {"url": "x"}, "conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello."}]},
    ]
    rows = [(json.dumps(r),) for r in records] + [('{"unknown": 1}',), ("no json",), (None,)]
    found = spark.createDataFrame(rows, "record string").coalesce(1).select(chat.format_chats(F.col("record")).alias("c")).select("c.*")
    back = [r[0] for r in found.select(chat.read_chats(F.col("formatted"), F.col("loss_mask"))).collect()]
    for row in back[:4]:
        assert [t.asDict() for t in row["turns"]] == turns and row["loss_text"] == "Hello."
    unknown = found.collect()[4:]
    assert [(r["layout"] is None, r["formatted"]) for r in unknown] == [(False, None), (True, None), (True, None)]


def test_conversation_rows_become_records(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "b"), (1, 0, "user", "a"), (None, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r[0]: json.loads(r[1])["messages"] for r in table.groupBy("conv_id").agg(chat.conversation_records()).collect()}
    assert [(m["role"], m["content"]) for m in found[1]] == [("user", "a"), ("user", "b"), ("assistant", "")]
    assert [(m["role"], m["content"]) for m in found[None]] == [("", "x")]


@pytest.mark.parametrize(
    "record, turns",
    [  # made-up records
        ({"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}, "b", {"type": "image"}]}]}, [("user", 'ab{"type": "image"}')]),
        ({"messages": [{"role": "human", "content": 7}, "loose", None]}, [("user", "7"), ("", "loose"), ("", "")]),
        ({"messages": []}, []),
        ({"messages": "loose"}, [("", "loose")]),
        ({"system": "s", "messages": [{"role": 3, "content": None}]}, [("system", "s"), ("3", "")]),
        ({"prompt": ["x", "y"], "response": False, "id": 4}, [("user", "xy"), ("assistant", "false")]),
        ({"prompt": "\ud800", "response": "b"}, [("user", "?"), ("assistant", "b")]),
    ],
)
def test_unusual_records(record, turns):
    assert chat.parse(chat.format_record(json.dumps(record))[1]) == turns


def test_records_that_cannot_be_read():
    deep = '{"messages": ' + "[" * 90_000 + "]" * 90_000 + "}"
    for record in (None, "", "[1]", "{", deep):
        assert chat.format_record(record) == (None, None, None)
