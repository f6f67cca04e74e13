"""Repairs against a search through all short edit scripts."""

import hashlib
import itertools
import re
from array import array

from quarry.llm import conversations as c

MESSAGES = "conv_id long, turn long, role string, text string, audit int"


def scripts(rows, roles="", edits="", cost=0):
    """Every repair that adds no two messages in a row: its cost, edits and roles. Rows are (initial, fault)."""
    for added in ("", "u", "a"):
        if added and edits.endswith("I"):
            continue
        now, done, paid = roles + added, edits + "I" * len(added), cost + 2 * len(added)
        if not rows:
            yield paid, done, now
            continue
        (initial, fault), rest = rows[0], rows[1:]
        yield from scripts(rest, now, done + "D", paid + 3)
        if fault != c.UNUSABLE:
            extra = fault == c.TRUNCATED
            yield from scripts(rest, now + initial, done + "K", paid + extra)
            for new in "ua":
                yield from scripts(rest, now + new, done + "R", paid + 2 + extra)


def test_edits_match_a_search_through_all_scripts():
    kinds = [(r, f) for r in "?sua" for f in range(3)]
    for rows in itertools.chain(*(itertools.product(kinds, repeat=n) for n in range(3)),
                                itertools.product([("s", 0), ("u", 0), ("a", 0), ("u", 1), ("a", 2)], repeat=3)):
        best = min((s for s in scripts(rows) if re.fullmatch("(s?(ua)+)?", s[2])), key=lambda s: s[:2])
        codes = array("b", ["?sua".index(r) * 3 + f for r, f in rows])
        assert c.cheapest_edits(codes) == best[:2], rows


def test_long_conversations_take_time_in_proportion():
    codes = array("b", [c.USER * 3, c.ASSISTANT * 3] * 20_000 + [c.USER * 3])
    assert c.cheapest_edits(codes) == (2, "K" * 40_001 + "I")


def test_faults_and_repaired_texts(spark):
    # Made-up chat turns.
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Hello!"), (1, 3, "assistant", "Hello!"),
            (1, 6, "user", "Why so"), (2, None, None, None), (2, 5, "user", " \n"), (3, 1, "assistant", "Yes. "),
            (None, 1, "user", "One."), (None, 2, "assistant", "Two."), (4, 1, "tool", "Data."), (4, 2, "assistant", "It is 4.")]
    messages = spark.createDataFrame([(*r, 0) for r in rows], MESSAGES)
    texts = {1: "system:Be kind.\nuser:Hi?\nassistant:Hello!", 2: "", 3: "user:\nassistant:Yes. ",
             None: "user:One.\nassistant:Two.", 4: "user:Data.\nassistant:It is 4."}
    plans = {1: (2, 0, 1, 1, 1, 6, "KKKDD"), 2: (0, 2, 0, 0, 1, 6, "DD"), 3: (0, 0, 0, 0, 0, 2, "IK"), None: (0, 0, 0, 0, 0, 0, "KK"),
             4: (0, 0, 0, 0, 1, 2, "RK")}
    got = {r[0]: tuple(r)[1:] for r in c.repair_report(messages).collect()}
    assert got == {k: (*plans[k], hashlib.sha256(texts[k].encode()).hexdigest()) for k in plans}
    assert c.repair_report(messages.limit(0)).count() == 0
