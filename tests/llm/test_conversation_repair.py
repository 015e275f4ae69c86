"""Conversation repair against a search over all edits.

All turns are made up for these tests.
"""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import sha256

from tessera.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _searched(symbols: str) -> tuple[int, str]:
    """Least cost and letters by trying edits in order of cost and letters."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(waiting)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(symbols) and last in ("", "a"):
            return cost, letters
        steps = [(3, "I", i, NEXT[last])]
        if i < len(symbols):
            role, extra = symbols[i].lower(), 3 * symbols[i].isupper()
            steps.append((4, "D", i + 1, last))
            if role != "x":
                steps.append((3 + extra, "R", i + 1, NEXT[last]))
                if role == NEXT[last] or (role == "s" and not last):
                    steps.append((extra, "K", i + 1, role))
        for price, letter, place, role in steps:
            heapq.heappush(waiting, (cost + price, letters + letter, place, role))


def test_cheapest_edits_match_search():
    rng = random.Random(4)
    for _ in range(400):
        symbols = "".join(rng.choice("suaoSUAOx") * rng.choice([1, 1, 1, 2, 5]) for _ in range(rng.randrange(7)))
        cut = rng.randrange(len(symbols) + 1)
        expected = _searched(symbols)
        assert repair.cheapest([repair.transition(symbols)]) == expected
        assert repair.cheapest([repair.transition(symbols[:cut]), repair.transition(symbols[cut:])]) == expected


def _plain(rows: list[tuple]) -> tuple:
    """Report of one conversation's turns in order, without its text."""
    seen, symbols, faults = set(), "", []
    for _, role, text in rows:
        solid = text.strip(repair.SPACE)
        fault = 0 if not solid else 1 if (role, text) in seen else 2 if solid[-1] not in ".!?" else 3
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "x" if fault < 2 else initial.upper() if fault == 2 else initial
        faults.append(fault)
    turns = [turn for turn, *_ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(i) for i in range(3)), illegal, *_searched(symbols))


def test_report_matches_search(spark):
    rng = random.Random(6)
    rows, order = [], defaultdict(list)
    for conv in range(120):
        for turn in [None, *range(rng.randrange(9))]:
            if rng.random() < 0.8 and (turn is not None or conv % 9 == 0):
                role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
                text = rng.choice([f"Turn {turn}.", f"Turn {turn}", "Yes!", " \n", None, "", "Why? \t"])
                for _ in range(rng.choice([1, 1, 1, 3])):
                    rows.append((conv, turn, role, text, "x"))
                    order[conv].append((turn, " " if role is None else role, " " if text is None else text))
    shuffled = rng.sample(rows, len(rows))
    found = repair.repair_report(spark.createDataFrame(shuffled, SCHEMA),
                                 spark.createDataFrame([(0,), (777,), (777,)], "conv_id long")).collect()
    got = {r.conv_id: tuple(r)[1:-1] for r in found}
    assert got == {conv: _plain(turns) for conv, turns in order.items()} | {777: (0, 0, 0, 0, 0, 0, "")}
    assert len(found) == len(got)


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello there."), (1, 1, "user", "How are you?"), (1, 2, "user", "How are you?"),
            (1, 4, "assistant", "Fine."), (2, 0, "assistant", " ")]
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = repair.diagnose(docs)
    turns = repair.repaired_turns(docs, found).orderBy("conv_id", "place").collect()
    assert {r.conv_id: r.audit for r in found.collect()} == {1: "KIKDK", 2: "D"}
    assert [(r.place, r.edit, r.role, r.text) for r in turns] == [
        (0, "K", "user", "Hello there."), (1, "I", "assistant", ""), (2, "K", "user", "How are you?"),
        (3, "K", "assistant", "Fine.")]
    hashes = {r.conv_id: r.repaired_sha256 for r in repair.repair_report(docs).collect()}
    text = "user:Hello there.\nassistant:\nuser:How are you?\nassistant:Fine."
    assert hashes == {1: sha256(text.encode()).hexdigest(), 2: sha256(b"").hexdigest()}


def test_long_conversations_in_pieces(spark):
    # Far more turns than one piece holds, most of them one repeated line.
    docs = spark.range(0, 20_000).selectExpr(
        "7 AS conv_id", "id DIV 2 AS turn", "if(id < 6, 'user', 'assistant') AS role", "if(id = 9000, 'End', 'Yes.') AS text")
    row = repair.repair_report(docs).first()
    assert (row.gaps, row.duplicate, row.truncated, row.illegal) == (0, 19_997, 1, 19_998)
    assert (row.cost, len(row.audit)) == (4 * 19_998, 20_000) and row.audit.count("K") == 2


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
