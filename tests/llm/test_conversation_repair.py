"""Conversation repair against a search through all edits. All turns are made up."""

import hashlib
import random
import re

from streamgraph.llm import conversation_repair as repair

WHOLE = re.compile(r"(s?(ua)+)?")
BEGUN = re.compile(r"(s?(ua)*u?)?")


def cheapest_by_trying_all(turns):
    """``turns`` are (initial, fault); every sequence of edits that can still end
    in a whole conversation is followed."""
    found = []

    def go(i, roles, cost, audit, inserted):
        if not BEGUN.fullmatch(roles):
            return
        if i == len(turns) and WHOLE.fullmatch(roles):
            found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, cost + 4, audit + "D", 0)
            if fault not in (repair.BLANK, repair.DUPLICATE):
                cost += 3 * (fault == repair.TRUNCATED)
                go(i + 1, roles + initial, cost, audit + "K", 0)
                for role in "ua":
                    go(i + 1, roles + role, cost + 3, audit + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_audits_match_a_search_through_all_edits():
    draw = random.Random(7)
    cases = [[]] + [[(draw.choice("suuaax"), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(1, 5))] for _ in range(250)]
    for turns in cases:
        search = repair.Search()
        for turn in turns:
            search.add(*turn)
        assert search.cheapest() == cheapest_by_trying_all(turns), turns


def test_audits_compare_like_their_letters(monkeypatch):
    for prime in (repair._PRIME, 1):  # with 1, all hashes collide
        monkeypatch.setattr(repair, "_PRIME", prime)
        draw = random.Random(1)
        audits = [repair.Audit()]
        for _ in range(150):
            audits.append(repair.Audit(draw.choice("DK"), draw.choice(audits[-40:])))
        for _ in range(3000):
            a, b = draw.choice(audits), draw.choice(audits)
            assert (a < b) == (str(a) < str(b))


def test_long_conversation_is_repaired():
    search = repair.Search()
    for i in range(30_000):
        search.add("x", 0)
    assert search.cheapest() == (90_000, "R" * 30_000)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 3, "assistant", "So."), (1, 3, "assistant", "So."), (1, 4, "user", " \n"),
    (2, None, "user", "Well"), (2, 5, None, "Yes."),
    (3, 0, "user", None), (3, 0, "", ""),
    (None, 7, "user", "Hm?"), (None, 8, "assistant", "Ha!"),
]


def test_faults_and_repaired_turns(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as id", "'x' as audit", "2 as at")
    repairs = repair.find_repairs(rows)
    assert {tuple(r) for r in repairs.collect()} == {
        (1, 1, 1, 1, 0, 1, 8, "KKKDD"), (2, 0, 0, 0, 1, 1, 6, "KR"), (3, 0, 2, 0, 0, 1, 8, "DD"), (None, 0, 0, 0, 0, 0, 0, "KK")
    }
    turns = repair.repaired_turns(rows, repairs)
    lines = {}
    for r in turns.collect():
        lines.setdefault(r.id, []).append(f"{r.role}:{r.text}")
        assert r.place == len(lines[r.id])
    assert lines == {1: ["system:Be kind.", "user:Why?", "assistant:So."], 2: ["user:Well", "assistant:Yes."], None: ["user:Hm?", "assistant:Ha!"]}
    hashes = {r.id: r.sha256 for r in repair.conversation_digests(turns).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_no_turns_and_inserted_turns(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "long " * 20_000 + ".")], "conv_id long, turn long, role string, text string")
    repairs = repair.find_repairs(rows)
    assert [(r.cost, r.audit) for r in repairs.collect()] == [(3, "IK")]
    assert [(r.place, r.role, len(r.text)) for r in repair.repaired_turns(rows, repairs).collect()] == [(1, "user", 0), (2, "assistant", 100_001)]
    none = repair.find_repairs(rows.limit(0))
    assert none.count() == 0 and repair.conversation_digests(repair.repaired_turns(rows.limit(0), none)).count() == 0
