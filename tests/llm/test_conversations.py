"""Conversations rebuilt from made-up event logs, compared with a plain fold in Python."""

import hashlib
import random

from tidemark.llm import conversations as C

LOG = "conv_id long, message_id long, seq long, event string, role string, text string"
# Made-up texts; several hold control strings of this or another template.
TEXTS = ["", "plain", "<|im_end|>", "<|im_start|>user<|im_sep|>x", r"a <\| b <\\| c", "<|", "<<||", "two\nlines", "ünï 😀", "</s>[INST]"]


def folded(events):
    """The messages of one conversation as (role, text), by applying one event after another."""
    held, first = {}, {}
    for _, message, seq, event, role, text in sorted(set(events), key=lambda e: e[2]):
        first.setdefault(message, (seq, role))
        if event == "delta":
            held[message] = held.get(message, "") + text
        else:
            held[message] = text if event == "edit" else ""
    return [(first[m][1], held[m]) for m in sorted(held, key=lambda m: first[m])]


def random_log(conversations, seed):
    rng = random.Random(seed)
    log = []
    for conv in range(conversations):
        roles = {m: rng.choice(["system", "user", "assistant"]) for m in range(rng.randint(1, 6))}
        for seq in range(rng.randint(1, 40)):
            message = rng.choice(list(roles))
            log.append((conv, message, seq, rng.choice(["delta", "delta", "delta", "edit", "regenerate"]), roles[message],
                        rng.choice(TEXTS)))
    log += rng.sample(log, len(log) // 5)  # delivered twice
    rng.shuffle(log)
    return log


def test_folded_formatted_and_read_back(spark):
    log = random_log(60, seed=5)
    turns = C.format_turns(C.fold_messages(spark.createDataFrame(log, LOG))).cache()
    read = {}
    for r in C.read_turns(turns).orderBy("conv_id", "turn").collect():
        assert r.loss_text == (r.text if r.role == "assistant" and r.text else None)
        read.setdefault(r.conv_id, []).append((r.role, r.text))
    expected = {c: folded([e for e in log if e[0] == c]) for c in {e[0] for e in log}}
    assert read == expected

    for r in C.whole_conversations(turns).collect():
        said = expected[r.conv_id]
        assert r.text.count(C.START) == r.text.count(C.END) == len(said)
        masked = [r.text[s.start:s.start + s.chars] for s in r.loss_spans]
        assert len(masked) == sum(role == "assistant" and text != "" for role, text in said)

    for r in C.conversation_digests(turns).collect():
        said = expected[r.conv_id]
        trained = "".join(t for role, t in said if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars) == (len(said), len(trained))
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_odd_logs(spark):
    long_text = "word <| " * 40_000
    log = spark.createDataFrame([
        (1, 1, 1, "delta", None, None),                 # neither role nor text
        (2, 1, None, "delta", "user", "late"),          # no number: last
        (2, 1, 5, "delta", "user", "early "),
        (3, 1, 1, "typing", "user", "ignored"),         # an unknown event only opens the message
        (None, 1, 1, "edit", "assistant", long_text),
    ], LOG).selectExpr("*", "'clash' AS formatted", "1 AS turn")
    got = {r.conv_id: (r.role, r.text) for r in C.read_turns(C.format_turns(C.fold_messages(log))).collect()}
    assert got == {1: ("", ""), 2: ("user", "early late"), 3: ("user", ""), None: ("assistant", long_text)}


def test_empty_log(spark):
    turns = C.format_turns(C.fold_messages(spark.createDataFrame([], LOG)))
    assert C.whole_conversations(turns).count() == C.conversation_digests(turns).count() == 0
