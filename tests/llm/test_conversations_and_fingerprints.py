"""Prefix trie, conversation repair and text fingerprints on small rows made up for these tests."""

import hashlib
import random
from collections import defaultdict

from terrascreen.llm.conversation_repair import least_audit, repair_conversations
from terrascreen.llm.digests import ordered_sha256
from terrascreen.llm.order_minhash import PARTS, fingerprint, likeness, order_minhash
from terrascreen.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"
#: Columns that the operators use inside; a caller's columns of these names must not matter.
CLASHING = "key string, path string, sizes string, n string, chain string, turns string, step string, end string"


def with_clashes(spark, rows):
    return spark.createDataFrame([(*r, *"abcdefgh") for r in rows], f"{TURNS}, {CLASHING}")


def nodes(convs):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    out = set()
    for p, m in members.items():
        below = [q for q in members if q[: len(p)] == p]
        ends = ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(p))
        out.add((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), sum(not children[q] for q in below),
                 sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_plain_count_whatever_the_shards(spark):
    rng = random.Random(7)
    convs = {c: [(rng.choice(["user", "a"]), rng.choice(["", "yes", "no", "häß"])) for _ in range(rng.randrange(7))] for c in range(-3, 120)}
    convs |= {1000 + c: [("user", "same")] * 5 for c in range(40)}  # copies
    convs |= {2000 + c: [("user", "long")] * 90 + [("a", str(c))] for c in range(9)}  # a deep shared beginning
    rows = [(c, t, role or None, text or None) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation"))
    df, ids = with_clashes(spark, rows), spark.createDataFrame([(c,) for c in convs], "conv_id long")
    want = nodes(convs)
    for shard_turns in (1, 50, 1 << 19):
        got = [tuple(r) for r in conversation_trie(df, ids, shard_turns).collect()]
        assert len(got) == len(want) and set(got) == want


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie(none).count() == 0
    root = conversation_trie(none, spark.createDataFrame([(5,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(4, 0, None, 2, 0, 1, 0)]


def cheapest(initials, faults):
    """The repair by going through the pattern's states turn by turn instead of aligning whole targets."""
    step = {"": "su", "s": "u", "u": "a", "a": "u"}

    def better(found, state, new):
        found[state] = min(found.get(state, new), new)

    def inserts(found):
        for _ in range(3):
            for state, (cost, audit) in list(found.items()):
                for r in step[state].replace("s", ""):
                    better(found, r, (cost + 3, audit + "I"))
        return found

    best = {"": (0, "")}
    for initial, fault in zip(initials, faults):
        found, extra = {}, 3 * (fault == "t")
        for state, (cost, audit) in inserts(best).items():
            better(found, state, (cost + 4, audit + "D"))
            for r in step[state] if fault in "-t" else "":
                if initial == r:
                    better(found, r, (cost + extra, audit + "K"))
                elif r != "s":
                    better(found, r, (cost + extra + 3, audit + "R"))
        best = found
    best = inserts(best)
    return min(best[s] for s in ("", "a") if s in best)


def test_least_audit_is_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(1500):
        n = rng.randrange(9)
        initials, faults = "".join(rng.choices("suat", k=n)), "".join(rng.choices("bdt-", [1, 1, 2, 5], k=n))
        assert least_audit(initials, faults) == cheapest(initials, faults), (initials, faults)
    for n in (63, 64, 65, 200, 700):  # several blocks
        initials = "".join(rng.choice("ua" if rng.random() < 0.1 else "ua"[i % 2]) for i in range(n))
        faults = "".join(rng.choices("bdt-", [1, 1, 2, 20], k=n))
        assert least_audit(initials, faults) == cheapest(initials, faults), n


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n"),  # sound
        (2, None, "user", "First?"), (2, 3, "user", "First?"), (2, 5, "assistant", None),  # repeated, blank, gap
        (3, 0, "assistant", "cut off"), (3, 0, None, "Who?"),
        (None, 0, "user", "belongs to no conversation"),
    ]
    repairs, turns = repair_conversations(with_clashes(spark, rows))
    got = {r.conv_id: r for r in repairs.collect()}
    text = defaultdict(list)
    for r in turns.orderBy("conv_id", "turn").collect():
        text[r.conv_id].append((r.turn, r.role, r.text))
    assert set(got) == {1, 2, 3}
    assert (got[1].cost, got[1].audit, got[1].gaps, got[1].illegal) == (0, "KKK", 0, 0)
    assert text[1] == [(0, "system", "Rules."), (1, "user", "Hi!"), (2, "assistant", "Hello.\n")]
    assert (got[2].gaps, got[2].blank, got[2].duplicate, got[2].truncated, got[2].illegal) == (1, 1, 1, 0, 1)
    assert got[2].cost == 11 and sorted(got[2].audit) == list("DDIK") and text[2] == [(0, "user", "First?"), (1, "assistant", "")]
    assert got[3].truncated == 1 and {t for *_, t in text[3]} <= {"", "cut off", "Who?"}
    empty, none = repair_conversations(spark.createDataFrame([], TURNS))
    assert empty.count() == none.count() == 0


def test_fingerprints(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(3000)]
    text = " ".join(words)
    changed = " ".join(w if i % 100 else "changed" for i, w in enumerate(words))
    moved = " ".join(words[i] for a in range(2900, -1, -100) for i in range(a, a + 100))
    other = " ".join(reversed(words[:50])).upper()
    rows = [(text, text), (text, changed), (text, moved), (text, other), (None, ""), ("ab", "ab"), ("ab", "ac"), ("x" * 200_000, "x" * 200_001)]
    df = spark.createDataFrame(rows, "text string, fingerprint string")
    near = [r[0] for r in df.select(likeness(order_minhash(df.text), order_minhash(df.fingerprint))).collect()]
    assert near[0] == near[4] == near[5] == 1 and near[3] < 0.05 and near[6] < 0.05 and near[7] > 0.95
    assert 0.6 < near[1] < 1 and near[2] < near[1]  # another order counts, although nearly all runs are the same
    assert len(fingerprint("")) == len(fingerprint(text)) == 4 * PARTS


def test_ordered_digests(spark):
    rows = [("a", 2, "y"), ("a", 1, "x"), ("b", 1, None), (None, 1, "z"), ("c", 1, ""), ("c", 2, "")]
    got = {r.k: r.sha256 for r in ordered_sha256(spark.createDataFrame(rows, "k string, o int, p string"), "k", "o", "p", ",").collect()}
    assert got == {k: hashlib.sha256(t).hexdigest() for k, t in (("a", b"x,y"), ("b", b""), (None, b"z"), ("c", b","))}
