"""Repair conversations whose turns were lost, emptied, cut off, repeated or given the wrong role.

A sound conversation is empty, or has pairs of a user's and an assistant's turn, after a system turn or not. The cheapest
edits that make one are found by a Viterbi search over the turns in order. What a conversation may go on with depends
only on the role it has come to, so for each such state one *survivor* is kept: the cheapest edits that lead there, the
ASCII-least of equally cheap ones.

Survivors are leaves of a tree of edits that know only the edit before them. References are counted: edits that no
survivor leads back to disappear, and as soon as all survivors share their first edits, these are final and are given
out. Edits that nothing parts are one node, and survivors that cannot win any more are dropped. So memory holds one byte
for each undecided edit, not the conversation, while equally cheap survivors are compared over everything undecided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.storage import stored

SEEN = r"[^\x20\x09-\x0D]"
CUT_OFF = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_KEEP_SYSTEM = "L"  # a kept first system turn, in the tree only; the letter sorts like a K
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for a truncated turn that stays

# States: nothing yet, or the role of the last turn. A conversation may end where it is empty or answered.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# How much more it can cost at most to go on from one state than from another.
_EXCESS = {
    (START, SYSTEM): 0, (START, USER): 5, (START, ASSISTANT): 0,
    (SYSTEM, START): 10, (SYSTEM, USER): 5, (SYSTEM, ASSISTANT): 10,
    (USER, START): 7, (USER, SYSTEM): 5, (USER, ASSISTANT): 5,
    (ASSISTANT, START): 2, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 5,
}


class _Edits:
    """Edits in a row, as letters, and what came before them. Where ways part, their next letters differ."""

    __slots__ = ("before", "letters", "uses")

    def __init__(self, before: _Edits | None, letters: bytes) -> None:
        self.before, self.letters, self.uses = before, bytearray(letters), 0
        if before is not None:
            before.uses += 1

    def way(self, root: _Edits) -> list[_Edits]:
        out, edits = [], self
        while edits is not root:
            out.append(edits)
            edits = edits.before
        return out[::-1]


class Repair:
    """The search over one conversation. Feed it turns; it returns edits, as (letter, state), once they are final."""

    def __init__(self) -> None:
        self._root, self._state = _Edits(None, b""), START
        self._survivors: dict[int, tuple[int, _Edits]] = {}
        self._adopt({START: (0, self._root, b"")})

    @property
    def nodes(self) -> int:
        """How many nodes the tree has."""
        return len({id(edits) for _, last in self._survivors.values() for edits in last.way(self._root)})

    def _better(self, new: tuple[int, _Edits, bytes], old: tuple[int, _Edits, bytes] | None) -> bool:
        """Whether a way (cost, edits, next letter) is cheaper, or as cheap and first in the order of its letters."""
        if old is None or new[0] != old[0]:
            return old is None or new[0] < old[0]
        ways = [[*edits.way(self._root), letter] for _, edits, letter in (new, old)]
        for a, b in zip(*ways, strict=False):
            if a is not b:
                a, b = (bytes(x.letters[:1]) if isinstance(x, _Edits) else x for x in (a, b))
                return a < b
        return False

    def _adopt(self, chosen: dict[int, tuple[int, _Edits, bytes]]) -> None:
        """Make the chosen ways the survivors, then try an inserted turn after each."""
        survivors = {}
        for state, (cost, edits, letter) in chosen.items():
            survivors[state] = cost, _Edits(edits, letter) if letter else edits
            survivors[state][1].uses += 1
        for before, state in ((START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)):
            if before in survivors:
                cost, edits = survivors[before]
                old = survivors.get(state)
                if self._better((cost + COSTS[INSERT], edits, b"I"), old and (*old, b"")):
                    survivors[state] = cost + COSTS[INSERT], _Edits(edits, b"I")
                    survivors[state][1].uses += 1
                    if old:
                        self._release(old[1])
        for _, edits in self._survivors.values():
            self._release(edits)
        for state, (cost, edits) in list(survivors.items()):
            if any(c + _EXCESS[other, state] < cost for other, (c, _) in survivors.items() if other != state):
                self._release(edits)
                del survivors[state]
        for _, edits in survivors.values():
            self._join(edits)
        self._survivors = survivors

    def _release(self, edits: _Edits | None) -> None:
        while edits is not None:
            edits.uses -= 1
            if edits.uses:
                return
            edits = edits.before

    def _join(self, edits: _Edits) -> None:
        """Make one node of edits that nothing parts."""
        while edits is not self._root:
            before = edits.before
            if before is not self._root and before.uses == 1:
                before.letters += edits.letters
                edits.letters, edits.before = before.letters, before.before
            else:
                edits = before

    def _final(self, last: _Edits | None = None) -> Iterator[tuple[str, int]]:
        """Give out the edits that all survivors share, or all up to `last`."""
        for edits in (last or next(iter(self._survivors.values()))[1]).way(self._root) if last or self._root.uses == 1 else ():
            if last is None and self._root.uses > 1:
                return
            for letter in edits.letters.decode():
                if letter != DELETE:
                    self._state = SYSTEM if letter == _KEEP_SYSTEM else _NEXT[self._state]
                yield KEEP if letter == _KEEP_SYSTEM else letter, self._state
            self._root, edits.before = edits, None

    def turn(self, initial: str, must_go: bool, truncated: bool) -> list[tuple[str, int]]:
        """Go on by a turn, given its role's initial."""
        own, chosen = _INITIALS.get(initial), {}
        extra = TRUNCATED_COST if truncated else 0

        def offer(state: int, way: tuple[int, _Edits, bytes]) -> None:
            if self._better(way, chosen.get(state)):
                chosen[state] = way

        for state, (cost, edits) in self._survivors.items():
            offer(state, (cost + COSTS[DELETE], edits, b"D"))
            if not must_go:
                needed = _NEXT[state]
                if own == needed:
                    offer(own, (cost + extra, edits, b"K"))
                else:
                    offer(needed, (cost + COSTS[REROLE] + extra, edits, b"R"))
                if own == SYSTEM and state == START:
                    offer(own, (cost + extra, edits, _KEEP_SYSTEM.encode()))
        self._adopt(chosen)
        return list(self._final())

    def end(self) -> Iterator[tuple[str, int]]:
        """The edits that were still undecided, now that the conversation is over."""
        best = None
        for state in (START, ASSISTANT):
            if state in self._survivors and self._better(way := (*self._survivors[state], b""), best):
                best = way
        return self._final(best[1])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "place", "nth", "edit", "new_role"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    conversation, repair = None, None
    place = nth = 0
    out: list[tuple] = []

    def note(edits: Iterator[tuple[str, int]] | list[tuple[str, int]]) -> None:
        nonlocal place, nth
        for letter, role in edits:
            place, nth = (place, nth + 1) if letter == INSERT else (place + 1, 0)
            out.append((conversation, place, nth, letter, _ROLES[role] if letter in (REROLE, INSERT) else None))

    def flush() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        out.clear()
        return batch

    for batch in batches:
        for conv_id, initial, must_go, truncated in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if repair is None or conv_id != conversation:
                if repair is not None:
                    note(repair.end())
                conversation, repair, place, nth = conv_id, Repair(), 0, 0
            note(repair.turn(initial, must_go, truncated))
            if len(out) > 50_000:
                yield flush()
    if repair is not None:
        note(repair.end())
        yield flush()


def find_faults(turns: DataFrame) -> DataFrame:
    """Adds each turn's `place` in its conversation (from 1) and its first `fault`: blank, duplicate, truncated or null.

    Turns are ordered by number, nulls first, then by role and text. A duplicate has the role and text of an earlier turn.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(in_order).cast("long"))
    nth_equal = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    fault = (
        F.when(~F.col("text").rlike(SEEN), "blank")
        .when(F.col("nth_equal") > 1, "duplicate")
        .when(F.col("text").rlike(CUT_OFF), "truncated")
    )
    return placed.withColumn("nth_equal", nth_equal).withColumn("fault", fault).drop("nth_equal")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row for each edit.

    `turns` has `conv_id`, `turn`, `role`, `text`. Each turn comes back with its `place`, its first `fault`, the `edit` (`K`
    keep, `R` give another role, `D` delete) and its `new_role`, which is null if deleted. Inserted turns (`I`) have no
    `turn` and no text; they follow the turn at their `place`, ordered by `nth`. Blank and repeated turns are always deleted.

    Null roles and texts count as empty; a role that is none of the three fits nowhere. Turns without a number come first.
    Null `conv_id` is a conversation of its own. Texts are not searched, so their length does not matter. Other columns
    are ignored; an empty table gives no row.
    """
    placed = stored(find_faults(turns), "conversation-turns")
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    truncated = F.coalesce(F.col("fault") == "truncated", F.lit(False))
    brief = placed.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), must_go.alias("must_go"), truncated.alias("truncated"))
    ordered = brief.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    edits = ordered.mapInArrow(_search, "conv_id long, place long, nth long, edit string, new_role string")

    a, b = edits.alias("a"), placed.alias("b")
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.place") == F.col("b.place")) & (F.col("a.nth") == 0)
    new_role = F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("new_role"))
    return a.join(b, same, "left").select(
        "a.conv_id", "a.place", "nth", "turn", "role", "text", "fault", "edit", new_role.alias("new_role")
    )


def repair_cost(edit: Column, fault: Column) -> Column:
    """What an edit costs, with the extra cost of a truncated turn that stays."""
    costs = F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair])
    stays = edit.isin(KEEP, REROLE) & F.coalesce(fault == "truncated", F.lit(False))
    return costs[edit] + F.when(stays, TRUNCATED_COST).otherwise(0)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, first, conversation = False, True, None
    letters: list[str] = []
    digest = hashlib.sha256()
    done: list[tuple] = []

    def finish() -> None:
        done.append((conversation, "".join(letters), digest.hexdigest()))

    for batch in batches:
        for conv_id, edit, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if not known or conv_id != conversation:
                if known:
                    finish()
                known, conversation, letters, digest, first = True, conv_id, [], hashlib.sha256(), True
            letters.append(edit)
            if edit != DELETE:
                digest.update(f"{'' if first else chr(10)}{role}:{text or ''}".encode("utf-8", "surrogatepass"))
                first = False
        yield _digests(done)
        done.clear()
    if known:
        finish()
        yield _digests(done)


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    types = [pa.int64(), pa.string(), pa.string()]
    arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, ["conv_id", "audit", "repaired_sha256"])


def repair_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation: its edits' letters in order, and a checksum of its repaired turns (`role:text`, one for each line)."""
    slim = repaired.select("conv_id", "place", "nth", "edit", "new_role", "text")
    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", "place", "nth").drop("place", "nth")
    return ordered.mapInArrow(_digest, "conv_id long, audit string, repaired_sha256 string")
