"""Conversation repair against a search through all edits."""

import hashlib
import heapq
import random
import re

from quarry.llm import repair
from quarry.llm.repair import cheapest_paths, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def all_edits(kinds):
    """Cheapest (cost, audit) over every sequence of edits, longest first by
    cost; made without states or bounds."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, row, roles = heapq.heappop(heap)
        if row == len(kinds) and SOUND.fullmatch(roles):
            return cost, audit
        if (row, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((row, roles))
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", row, roles + role))
        if row < len(kinds):
            kind = kinds[row]
            heapq.heappush(heap, (cost + 4, audit + "D", row + 1, roles))
            if kind != "x":
                extra = 3 if kind.isupper() else 0
                heapq.heappush(heap, (cost + extra, audit + "K", row + 1, roles + kind.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", row + 1, roles + role))


def test_cheapest_edits_match_a_full_search():
    draw = random.Random(4)
    for _ in range(1500):
        kinds = "".join(draw.choices("suaoSUAOx", k=draw.randint(0, 7)))
        (_, *found), = cheapest_paths(kinds)
        assert tuple(found) == all_edits(kinds), kinds


def test_segments_give_the_same_repair():
    draw = random.Random(5)
    for _ in range(300):
        kinds = "".join(draw.choices(draw.choice(["suaoSUAOx", "uaUA", "o", "sx"]), k=draw.randint(10, 40)))
        paths = cheapest_paths(kinds[:9], last=False)
        for a in range(9, len(kinds), 9):
            paths = cheapest_paths(kinds[a:a + 9], paths, False)
        assert cheapest_paths("", paths) == cheapest_paths(kinds), kinds


def test_turns_and_summary(spark, monkeypatch):
    monkeypatch.setattr(repair, "SEGMENT_ROWS", 2)
    # Made-up chat turns with faults of every kind.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
            (1, 4, "user", " \t"), (1, 5, "user", "And"), (2, None, None, None), (3, 7, "user", "Why."), (3, 7, "user", "Ah."),
            (None, 1, "assistant", "Yes!")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn int, role string, text string, summary string")
    found = repair_conversations(table).collect()
    text = {}
    for r in sorted((r for r in found if r.summary is None), key=lambda r: r.place):
        text.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    summary = {r.conv_id: r.summary for r in found if r.summary}
    assert {k: tuple(v)[:7] for k, v in summary.items()} == {
        1: (1, 1, 1, 1, 2, 12, "KKKDDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 1, 3, "KR"), None: (0, 0, 0, 0, 0, 3, "IK")}
    assert text == {1: ["system:Be kind.", "user:Hi?", "assistant:Hello."], 3: ["user:Ah.", "assistant:Why."],
                    None: ["user:", "assistant:Yes!"]}
    for key, row in summary.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(text.get(key, [])).encode()).hexdigest()
    assert repair_conversations(table.limit(0)).count() == 0
