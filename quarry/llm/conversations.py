"""Repair of conversations whose messages were lost, emptied, cut, repeated or given the wrong role.

A sound conversation is an optional system message and then turns of user and assistant, in
pairs. Each message is kept, given another role or deleted, and empty messages may be inserted, at
a cost for each edit. The cheapest edits are a shortest path through a lattice: a node is a number
of messages already handled and the role that came last.

The path is found by an auction. A path grows from its origin to the neighbour with the least arc
cost plus price. Where the last node's own price is below that least sum, the price rises to it
and the path shrinks by one node. The path is shortest once it reaches a node that is known to lie on
one. Every node is an origin in turn, those of the last messages first, so all prices end as exact
costs of what is still to come. Arcs whose cost equals the difference of their prices are tight, and
every path of tight arcs is a cheapest repair; of these, the one whose edits come first in ASCII order is taken.

Spark sorts messages within conversations, and tasks read them as a stream. The search keeps some
bytes for each message of one conversation at a time, never its texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)  # the role that came last
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)}
SOUND, TRUNCATED, UNUSABLE = range(3)
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

Arc = tuple[str, int, int, int]  # edit, cost, messages handled, role that comes last
_SPACE = r"\x20\x09-\x0D"


def _arcs(last: int, role: int | None, fault: int) -> list[Arc]:
    """The edits possible at a message, in ASCII order; without a role, only those behind the last message."""
    inserts = [(INSERT, COSTS[INSERT], 0, new) for new in (USER, ASSISTANT) if (last, new) in FOLLOWS]
    if role is None:
        return inserts
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    usable = [] if fault == UNUSABLE else [(KEEP, COSTS[KEEP] + extra, 1, role)] * ((last, role) in FOLLOWS) + [
        (REROLE, COSTS[REROLE] + extra, 1, new) for new in (USER, ASSISTANT) if (last, new) in FOLLOWS]
    return sorted([(DELETE, COSTS[DELETE], 1, last), *inserts, *usable])


# All edits by last role and message code (role and fault); -1 stands for the end. START as a role is one unknown.
ARCS = {(last, role * 3 + fault): _arcs(last, role, fault) for last in range(4) for role in range(4) for fault in range(3)}
ARCS |= {(last, -1): _arcs(last, None, SOUND) for last in range(4)}


def _prices(codes: array) -> array:
    """For each node, in steps of four by messages handled, the least cost of what is still to come."""
    end = 4 * len(codes)
    prices, known = array("q", bytes(8 * (end + 4))), bytearray(end + 4)
    known[end + START] = known[end + ASSISTANT] = 1  # a repair may end here
    for origin in range(end + 3, -1, -1):
        path = [origin]
        while not known[path[-1]]:
            node = path[-1]
            at, last = divmod(node, 4)
            least, target = min((cost + prices[4 * (at + step) + new], 4 * (at + step) + new)
                                for _, cost, step, new in ARCS[last, codes[at] if at < len(codes) else -1])
            if prices[node] < least:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(target)
        for node in path:
            known[node] = 1
    return prices


def cheapest_edits(codes: array) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of messages given by role * 3 + fault."""
    prices, at, last, edits = _prices(codes), 0, START, []
    while at < len(codes) or prices[4 * at + last]:
        here = prices[4 * at + last]
        edit, _, step, last = next(arc for arc in ARCS[last, codes[at] if at < len(codes) else -1]
                                   if here == arc[1] + prices[4 * (at + arc[2]) + arc[3]])
        at += step
        edits.append(edit)
    return prices[START], "".join(edits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def _in_order(messages: DataFrame, *before: str) -> DataFrame:
    """All messages of a conversation in one partition, by turn; ties by role, then text. NULLs come first."""
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", *before, "turn", "role", "text")


def repair_plans(messages: DataFrame) -> DataFrame:
    """Per conversation: its faults, and cost and edits of the cheapest repair.

    gaps counts missing turns between the first and the last one. A message is blank (NULL or only white space), or
    else a duplicate of an earlier one with the same role and text, or else truncated (its last visible character is
    none of . ! ?). illegal counts neighbours whose roles can't follow each other. audit holds K for each message kept,
    R for another role, D for deleted and I for an inserted one. Roles are told by their first letter; others,
    NULL too, can't be kept. A conv_id of NULL is one conversation. Further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    flags: list[Column] = [
        "conv_id", "turn", F.substring(F.coalesce("role", F.lit("")), 1, 1).alias("initial"),
        F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias("content"),
        (~text.rlike(f"[^{_SPACE}]")).alias("blank"), (~text.rlike(rf"[.!?][{_SPACE}]*\z")).alias("open")]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roles = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

        def conversation(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
            codes, contents = array("b"), array("q")
            faults, blanks = bytearray(), bytearray()
            low = high = before = None
            turns = illegal = 0
            for _, turn, initial, content, blank, open_ in rows:
                if turn is not None and turn != high:
                    low, high, turns = turn if low is None else low, turn, turns + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                codes.append(roles.get(initial, START))
                contents.append(content)
                blanks.append(blank)
                faults.append(open_)
            first = np.zeros(len(codes), bool)
            first[np.unique(np.frombuffer(contents, np.int64), return_index=True)[1]] = True
            blank, open_ = np.frombuffer(blanks, bool), np.frombuffer(faults, bool)
            duplicate = ~first & ~blank
            truncated = open_ & ~blank & ~duplicate
            fault = np.where(blank | duplicate, UNUSABLE, np.where(truncated, TRUNCATED, SOUND))
            codes = array("b", (np.frombuffer(codes, np.int8) * 3 + fault).astype(np.int8).tobytes())
            gaps = 0 if low is None else high - low + 1 - turns
            return (conv_id, gaps, int(blank.sum()), int(duplicate.sum()), int(truncated.sum()), illegal, *cheapest_edits(codes))

        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield from _batches((conversation(*x) for x in groupby(_rows(batches), itemgetter(0))), names, [pa.int64()] * 7 + [pa.string()])

    return _in_order(messages.select("conv_id", "turn", "role", "text")).select(*flags).mapInArrow(
        plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages (conv_id, position, role, text) after the edits of ``repair_plans``, each conversation in order."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                audit, last, position = next(rows)[4], START, 0  # the plan comes before the messages
                for edit in audit:
                    _, _, _, role, text = (None,) * 5 if edit == INSERT else next(rows)
                    if edit == DELETE:
                        continue
                    if edit == KEEP:
                        last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    else:
                        last = ASSISTANT if last == USER else USER
                        role, text = ROLES[last], "" if edit == INSERT else text
                    yield conv_id, position, role, text
                    position += 1

        yield from _batches(repaired(), ["conv_id", "position", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()])

    both = messages.select("conv_id", F.lit(1).alias("is_message"), "turn", "role", "text").unionByName(
        plans.select("conv_id", F.lit(0).alias("is_message"), F.lit(None).cast("long").alias("turn"),
                     F.lit(None).cast("string").alias("role"), F.col("audit").alias("text")))
    return _in_order(both, "is_message").mapInArrow(apply, "conv_id long, position long, role string, text string")


def repair_report(messages: DataFrame) -> DataFrame:
    """``repair_plans`` with a digest of each repaired conversation, its messages as lines of role:text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                found = sha256()
                for _, position, role, text in rows:
                    found.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conv_id, found.hexdigest()

        yield from _batches(digests(), ["repaired", "repaired_sha256"], [pa.int64(), pa.string()])

    plans = repair_plans(messages).checkpoint()
    found = repaired_messages(messages, plans).mapInArrow(digest, "repaired long, repaired_sha256 string")
    return (plans.join(found, F.col("conv_id").eqNullSafe(F.col("repaired")), "left").drop("repaired")
            .fillna(sha256().hexdigest(), "repaired_sha256"))
