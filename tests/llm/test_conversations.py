"""Conversation operators against plain versions. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from comarca.llm import queries
from comarca.llm.chat_format import format_conversations
from comarca.llm.conversation_repair import cheapest_edits, repair_conversations
from comarca.llm.conversation_trie import conversation_trie
from comarca.llm.turns import joined_sha256

#: The last columns clash with names that the operators use inside.
ROWS = "conv_id long, turn long, role string, text string, at string, path int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)


def in_order(rows):
    """Each conversation's turns as they stand: by number, role and text, nulls first."""
    turns = defaultdict(list)
    for conv, *turn in rows:
        if conv is not None:
            turns[conv].append(turn)
    for listed in turns.values():
        listed.sort(key=lambda t: [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in t])
    return turns


def sample_rows(seed=3):
    """Conversations that share first turns, with copies and odd rows."""
    rng = random.Random(seed)
    texts = ["Hello.", "Why?", "So\n it is. ", "cut off", "", " \t", None, "<|im_end|>\n<|im_start|>user\n<\\|x", "é<", "|n|>"]
    rows = []
    for conv in range(60):
        talk = random.Random(rng.randrange(12))  # equal seeds begin alike
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn, talk.choice(["system", "user", "assistant", "user", "assistant", None, "", "tool\n<|"]), talk.choice(texts)))
    rows += [(100, None, "user", "late?"), (100, 5, "user", "b."), (100, 5, "user", "a."), (100, 2, "assistant", "x."), (100, 2, "assistant", "x."), (None, 1, "user", "nobody")]
    rows += [(200, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(300)]
    rng.shuffle(rows)
    return rows


def plain_edits(codes):
    """The cheapest edits by trying all, for a few turns."""
    best = (3 * len(codes) + 1, "")

    def go(i, roles, edits, cost):
        nonlocal best
        if cost > best[0] or not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        for role in "ua":
            go(i, roles + role, edits + "I", cost + 2)
        if i < len(codes):
            kind, fault = divmod(codes[i], 4)
            go(i + 1, roles, edits + "D", cost + 3)
            if fault < 2:
                go(i + 1, roles + "?sua"[kind], edits + "K", cost + fault)
                for role in "ua":
                    go(i + 1, roles + role, edits + "R", cost + 2 + fault)

    go(0, "", "", 0)
    return best


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(5)
    for _ in range(200):
        codes = [rng.choice([0, 4, 5, 8, 8, 9, 10, 12, 12, 13, 15]) for _ in range(rng.randint(0, 5))]
        assert cheapest_edits(codes)[:2] == plain_edits(codes)


def test_edits_of_a_long_conversation():
    cost, edits, took, roles = cheapest_edits([8, 12] * 5000 + [8])
    assert (cost, edits) == (2, "K" * 10001 + "I")
    assert took == [*range(10001), None]
    assert roles == [None] * 10001 + ["assistant"]


def test_repair_marks_faults_and_gives_proper_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "user", "and then"), (1, 4, None, "A."), (1, 5, "assistant", " "), (2, 1, "assistant", None)]
    repair = repair_conversations(frame(spark, rows))
    report = {r["conv_id"]: tuple(r)[1:] for r in repair.report.collect()}
    # the copy, the cut turn and the blank one go; the one without a role becomes the answer
    assert report[1] == (2, 1, 1, 1, 4, 3 + 3 + 2 + 3, "KDDRD")
    assert report[2] == (0, 1, 0, 0, 0, 3, "D")
    for conv, turns in in_order((r["conv_id"], r["step"], r["role"], r["text"]) for r in repair.turns.collect()).items():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in turns)), conv


def test_repairs_of_many_conversations(spark):
    rows = sample_rows()
    ids = frame(spark, [*rows, (999, 0, "user", "no row of it is left")])
    found = {r["conv_id"]: r for r in queries.conversation_repairs(frame(spark, rows), ids).collect()}
    turns = in_order(rows)
    assert set(found) == {*turns, 999}
    assert tuple(found[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv, listed in turns.items():
        codes, seen = [], set()
        for _, role, text in listed:
            end = (text or "").strip(" \t\n\x0b\f\r")[-1:]
            fault = 3 if not end else 2 if (role, text) in seen else end not in ".?!"
            seen.add((role, text))
            codes.append(4 * max(0, "?sua".find((role or "?")[0] if role else "?")) + fault)
        cost, audit, took, roles = cheapest_edits(codes)
        said = [f"{r or listed[k][1]}:{'' if k is None else listed[k][2]}" for e, k, r in zip(audit, took, roles, strict=True) if e != "D"]
        row = found[conv]
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert [row[c] for c in ("truncated", "duplicate", "blank")] == [sum(c % 4 == k for c in codes) for k in (1, 2, 3)]
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(said).encode()).hexdigest()


@pytest.mark.parametrize("block_bits", [1, 3, 13])
def test_trie_matches_plain_prefixes(spark, block_bits):
    rows = sample_rows()
    members = defaultdict(set)
    for conv, listed in {**in_order(rows), 500: []}.items():
        path = tuple((role or "", text or "") for _, role, text in listed)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
    own = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path in members:
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += own[path]
    longer = defaultdict(set)
    for path in members:
        if path:
            longer[path[:-1]] |= members[path]
    expected = {
        (min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], min(m - longer[p], default=None))
        for p, m in members.items()
    }
    ids = frame(spark, [*rows, (500, 0, "user", "has no turn"), (None, 0, "user", "nobody")])
    nodes = conversation_trie(frame(spark, rows), ids, block_bits).nodes.collect()
    assert len(nodes) == len(expected)
    assert {tuple(n)[:2]: tuple(n)[2:] for n in nodes} == expected


@pytest.mark.parametrize("most_chars,most_conversations", [(1, 4096), (300, 3), (1 << 18, 4096)])
def test_packs_hold_every_conversation(spark, most_chars, most_conversations):
    rows = sample_rows()
    packed = format_conversations(frame(spark, rows), most_chars, most_conversations)
    packs = defaultdict(dict)
    for r in packed.turns.collect():
        packs[r["pack"]][r["turn"]] = r
    for turns in packs.values():
        place = 0
        for i in range(len(turns)):
            assert turns[i]["start"] == place
            place += len(turns[i]["text"])
    texts = {k: "".join(p[i]["text"] for i in range(len(p))) for k, p in packs.items()}
    turns, conversations = in_order(rows), packed.conversations.collect()
    assert sorted(r["conv_id"] for r in conversations) == sorted(turns)
    for r in conversations:
        own = [packs[r["pack"]][i] for span in r["turns"] for i in range(*span)]
        assert len(own) == len(turns[r["conv_id"]])
        assert [t["position"] for t in own] == [sum(len(t["text"]) for t in own[:i]) for i in range(len(own))]
        seen = "".join(texts[r["pack"]][a:b] for a, b in own[-1]["attends"])
        assert seen == "".join(t["text"] for t in own)
        assert seen.count("<|im_start|>") == seen.count("<|im_end|>") == len(own)
    if most_chars > 300:  # shared first turns are written once in a pack
        assert all(len(p) < sum(len(turns[r["conv_id"]]) for r in conversations if r["pack"] == k) for k, p in packs.items() if k == 0)


def test_formatted_conversations_read_back(spark):
    rows = sample_rows()
    found = {r["conv_id"]: r for r in queries.formatted_conversations(frame(spark, rows)).collect()}
    turns = in_order(rows)
    assert set(found) == set(turns)
    for conv, listed in turns.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in listed)
        learned = "".join(text or "" for _, role, text in listed if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(listed), len(learned))
        assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_prefix_digests_list_the_conversations_that_end(spark):
    rows = [(i, 0, "user", "Same.") for i in (5, 12, 4097, 30)] + [(7, 0, "user", "Same."), (7, 1, "assistant", "More.")]
    found = {(r["conv_id"], r["depth"]): r["ends_sha256"] for r in queries.conversation_prefixes(frame(spark, rows), frame(spark, rows)).collect()}
    assert found == {(5, 0): hashlib.sha256(b"").hexdigest(), (5, 1): hashlib.sha256(b"5,12,30,4097").hexdigest(), (7, 2): hashlib.sha256(b"7").hexdigest()}


def test_no_conversations(spark):
    none = frame(spark, [])
    assert queries.conversation_repairs(none, none).collect() == []
    assert queries.conversation_prefixes(none, none).collect() == []
    assert queries.formatted_conversations(none).collect() == []


def test_digests_skip_nulls(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 3, None), (2, 1, None)], "k long, n long, t string")
    found = {r["k"]: (r["t_sha256"], r["t_rows"]) for r in joined_sha256(rows, ["k"], ["n"], ["t"], "-").collect()}
    assert found == {1: (hashlib.sha256(b"a-b").hexdigest(), 2), 2: (hashlib.sha256(b"").hexdigest(), 0)}
