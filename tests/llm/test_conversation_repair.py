"""Conversation repair against trying every list of edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from seriesrank.llm.conversation_repair import Repair, Turn, repair_conversations, report_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string, position int, n_edits int"
LONG = "é " * 200_000 + "!"
ENDED = re.compile(r"(s?(ua)+)?")


def faults_of(turns):
    found, seen = [], set()
    for _, role, text in turns:
        said = (text or "").rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        found.append(fault)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost and edits by trying all edits of all turns, with up to two inserted turns before each and at the end."""
    best = None
    faults = faults_of(turns)

    def extend(at, roles, cost, edits, lines):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(turns):
            for inserted in itertools.chain([()], [("u",), ("a",)], [("u", "a"), ("a", "u")]):
                ended = roles + "".join(inserted)
                total = (cost + 2 * len(inserted), edits + "I" * len(inserted))
                if ENDED.fullmatch(ended) and (best is None or total < best[:2]):
                    best = (*total, lines + [name_of(x) + ":" for x in inserted])
            return
        _, role, text = turns[at]
        for inserted in itertools.chain([()], [("u",), ("a",)]):
            put = roles + "".join(inserted)
            made = lines + [name_of(x) + ":" for x in inserted]
            paid, told = cost + 2 * len(inserted), edits + "I" * len(inserted)
            extend(at + 1, put, paid + 3, told + "D", made)
            if faults[at] in ("blank", "duplicate"):
                continue
            kept = faults[at] == "truncated"
            extend(at + 1, put + (role or "")[:1], paid + kept, told + "K", [*made, f"{role}:{text}"])
            for other in "ua":
                extend(at + 1, put + other, paid + 2 + kept, told + "R", [*made, f"{name_of(other)}:{text}"])

    extend(0, "", 0, "", [])
    return best


def name_of(initial):
    return {"u": "user", "a": "assistant"}[initial]


def made_up_turns(rng, length):
    texts = ["Hello there.", "Yes!", "What now?", "cut off", " ", "Fine."]
    roles = ["user", "assistant", "system", "tool"]
    return sorted((rng.choice([0, 1, 2, 3, 5]), rng.choices(roles, [5, 5, 2, 1])[0], rng.choice(texts)) for _ in range(length))


def test_reports_match_trying_every_edit(spark):
    rng = random.Random(3)
    talks = {i: made_up_turns(rng, i % 6) for i in range(150)}
    rows = [(i, *turn, "x", 7, 9) for i, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in report_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {i for i, turns in talks.items() if turns}
    for i, report in got.items():
        turns = talks[i]
        cost, audit, lines = cheapest(turns)
        assert (report.cost, report.audit) == (cost, audit), turns
        assert report.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        faults = faults_of(turns)
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for t, _, _ in turns}
        assert report.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        pairs = [a[1][0] + b[1][0] for a, b in zip(turns, turns[1:])]
        assert report.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_edits_rebuild_the_conversation(spark):
    rows = [
        (1, 0, "user", "Hi.", None, 0, 0),
        (1, 1, "user", "Anyone?", None, 0, 0),
        (1, 1, "user", "Anyone?", None, 0, 0),
        (1, None, "system", "Be kind.", None, 0, 0),
        (None, 4, None, None, None, 0, 0),
        (2, 0, "assistant", LONG, None, 0, 0),
    ]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect()
    told = {c: [(e.edit, e.turn, e.role) for e in edits if e.conv_id == c] for c in (None, 1, 2)}
    assert told[None] == [("D", 4, None)]
    assert told[1] == [("K", None, "system"), ("K", 0, "user"), ("R", 1, "assistant"), ("D", 1, None)]
    assert told[2] == [("I", None, "user"), ("K", 0, "assistant")]
    assert edits[-1].text == LONG


def test_an_empty_table_gives_no_edits(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).collect() == report_repairs(none).collect() == []


def test_edits_are_told_early_and_few_turns_are_held():
    repair, told, most = Repair(), 0, 0
    for i in range(20_000):
        told += len(list(repair.add(Turn(i, ("user", "assistant")[i % 2], f"Turn {i}.", None))))
        most = max(most, i + 1 - told)
    assert most <= 3
    assert told + len(list(repair.finish())) == 20_000
