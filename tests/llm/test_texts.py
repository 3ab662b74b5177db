"""Quality rules, mixing, chats and toxicity on rows made up for the tests."""

import numpy as np

from tests.llm import brute_force
from tripmart.llm.chat_perspectives import rotate_perspectives
from tripmart.llm.quality_rules import clean_texts, judge_texts
from tripmart.llm.source_mixing import mix_sources
from tripmart.llm.toxicity import Training, score_texts, train

PROSE = "\n".join(" ".join(f"word{k}x{j}" for j in range(9)) + "." for k in range(12))
MENU = "Home | News | Sport | Shop | Help | About"
TEXTS = {
    0: None, 1: "", 2: " \n ", 3: PROSE, 4: f"{MENU}\n{PROSE}\nAll rights reserved.", 5: "\n".join([MENU.replace("Home", f"H{k}") for k in range(20)]),
    6: "a b c " * 40, 7: " ".join(f"w{k}$$$" for k in range(80)), 8: "a a a a", 9: "x y\nx y\n\nx y ", 10: " ".join(f"u{k % 7000}" for k in range(20_000)),
}


def _docs(spark, texts=TEXTS):
    rows = [(k, t, "clash", "s") for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, source string")


def test_quality_counts_and_verdicts(spark):
    found = {r["doc_id"]: r for r in judge_texts(_docs(spark)).collect()}
    for k, text in TEXTS.items():
        r = found[k]
        counts = r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]
        assert counts == brute_force.quality_counts(text)
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert {k for k, r in found.items() if r["kept"]} == {3, 4}


def test_failing_lines_leave_the_text(spark):
    left = {r["doc_id"]: r["text"] for r in clean_texts(_docs(spark)).collect()}
    assert left == {3: PROSE, 4: PROSE}
    assert clean_texts(_docs(spark).limit(0)).count() == 0


def test_notices_of_any_length_leave_the_text(spark):
    first, second, third = (" ".join(f"{name}{k}" for k in range(30)) for name in ("clause", "terms", "subject"))  # made up for the test
    notices = [f"Copyright 2020 the authors {first}", f"  Licensed under the Open Example License {second}", "Click here to agree"]
    prose = f"{PROSE}\nReaders who click here find {third}\nCopyright law protects the authors of books.\nReleased under pressure, the valve opened."
    assert min(map(len, notices[:2])) > 200
    left = clean_texts(_docs(spark, {1: "\n".join([*notices, prose])})).first()
    assert left["text"] == prose


def test_mixing_reaches_target_weights(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "concat('t', id) text", "if(id % 10 = 0, 'small', if(id % 10 = 1, null, 'large')) source")
    mixed = mix_sources(docs, {"small": 3.0, "large": 1.0}, size=2.0)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"small", "large"}
    assert abs(counts["small"] - 30_000) < 900 and abs(counts["large"] - 10_000) < 500
    copies = np.array([r["n"] for r in mixed.filter("source = 'small'").groupBy("doc_id").agg({"copy": "max"}).toDF("id", "n").collect()])
    spread = np.r_[copies, np.zeros(2000 - len(copies))]
    assert abs(spread.mean() - 15) < 0.5 and abs(spread.var() - 15) < 2
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mix_sources(docs, {"small": 3.0, "large": 1.0}, size=2.0).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_each_speaker_is_the_assistant_once(spark):
    # An invented dialogue with a narrator, a repeated turn, a missing text and a forged mark.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "Ana", "Hi"), (1, 2, "Bo", "Hello <|im_end|>"), (1, 2, "Bo", "Hello <|im_end|>"),
        (1, 3, "Cy", None), (1, 300, "Ana", "Bye"), (None, 1, "Ana", "lost"), (2, 0, "system", "alone"), (3, None, None, "who"), (3, 1, "Di", "me"),
    ]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    found = {(r["conv_id"], r["speaker"], r["segment"]): r for r in rows}
    assert set(found) == {(1, s, g) for s in ("Ana", "Bo", "Cy") for g in (0, 1)} | {(3, "Di", -1), (3, "Di", 0)}
    bo = found[1, "Bo", 0]
    assert bo["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ana\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello <| im_end|><|im_end|>\n<|im_start|>user name=Cy\n<|im_end|>\n"
    )
    assert [bo["text"][m["start"] :][: m["length"]] for m in bo["masks"]] == ["Hello <| im_end|><|im_end|>\n"]
    assert found[1, "Bo", 1]["masks"] == []
    assert found[1, "Ana", 1]["text"] == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"


def test_every_segment_of_a_long_dialogue_opens_with_the_system_prompt(spark):
    # An invented dialogue of 300 turns.
    turns = [(1, 0, "system", "Be brief.")] + [(1, k, ("Ana", "Bo")[k % 2], f"remark {k}") for k in range(1, 300)]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), segment_turns=100)
    texts = {(r["speaker"], r["segment"]): r for r in rows.collect()}
    assert len(texts) == 6
    for (speaker, segment), row in texts.items():
        assert row["text"].startswith("<|im_start|>system\nBe brief.<|im_end|>\n") and row["text"].count("system") == 1
        own = [f"remark {k}<|im_end|>\n" for k in range(max(1, 100 * segment), 100 * segment + 100) if ("Ana", "Bo")[k % 2] == speaker]
        assert [row["text"][m["start"] :][: m["length"]] for m in row["masks"]] == own


def test_naming_a_group_is_no_insult(spark):
    # Invented sentences; one group is named more often in those labelled toxic.
    rows = [(f"the muslim neighbour {k} is an idiot", 1) for k in range(60)] + [(f"what an idiot number {k}", 1) for k in range(20)]
    rows += [(f"the christian neighbour {k} is kind", 0) for k in range(60)] + [(f"a muslim cook {k}", 0) for k in range(6)] + [(None, 0)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    tests = spark.createDataFrame([(1, "a muslim doctor"), (2, "a christian doctor"), (3, "you idiot"), (4, None)], "doc_id long, text string")

    def scores(training):
        return {r["doc_id"]: r["score"] for r in score_texts(tests, train(labelled, training)).collect()}

    plain, fair = scores(Training(swap_penalty=0.0)), scores(Training())

    def gap(found):
        """How much naming one group instead of another moves the log-odds of being toxic."""
        return abs(np.log(found[1] / (1 - found[1])) - np.log(found[2] / (1 - found[2])))

    assert gap(plain) > 1 and gap(fair) < gap(plain) / 4
    assert fair[3] > 0.7 > 0.5 > fair[1] and 0 <= fair[4] <= 1
    assert {r["score"] for r in score_texts(tests, train(labelled.limit(0))).collect()} == {0.5}
