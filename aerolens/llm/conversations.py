"""Repairing conversations so that user and assistant take turns.

A good conversation has no turns at all, or an optional system turn and then one or
more pairs of a user's and an assistant's turn.  Each turn is kept, given another role or
deleted, and empty turns are inserted, at the least total cost.

A turn matters only by its role's first letter and its fault, and a conversation only by its
runs of equal such symbols.  What one turn can do is a small matrix: the least cost from each
state of the pattern to each other.  Matrices combine by adding and taking minima, so a run of
any length is crossed with the cached powers 1, 2, 4, ... of its turn's matrix.  The costs behind
each run then settle the choices from the start on.

Conversations are cut into segments of bounded size.  Of a conversation with several
segments, only their matrices and the states between them are brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import in_arrow, stored

SEGMENT = 2**16              # different turns that one row of an intermediate table holds at most
SPACE = " \t\n\v\f\r"
RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5     # costs; keeping is free

#: The pattern's states by what was read: nothing, a system turn, a user's turn, a pair.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
WANTED = "uuau"              # the role that an inserted or relabelled turn gets in each state
END = (0, 2 * INSERT, INSERT, 0)
ROLES = {"u": "user", "a": "assistant"}
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}

Costs = tuple[int, ...]


def _new(state: int) -> int:
    return NEXT[state, WANTED[state]]


def _options(symbol: str, state: int) -> list[tuple[str, int, int, str]]:
    """What can be done with one turn: letter, cost, next state, role in capitals."""
    role, fault = symbol
    found = [("D", DELETE, state, "")]
    if fault not in "bd":
        more = UNFINISHED if fault == "t" else 0
        if (state, role) in NEXT:
            found.append(("K", more, NEXT[state, role], role.upper()))
        found.append(("R", RELABEL + more, _new(state), WANTED[state].upper()))
    return found


@lru_cache(None)
def crossing(symbol: str, power: int = 0) -> tuple[Costs, ...]:
    """Least costs from state to state over ``2**power`` equal turns."""
    if power:
        return combined(crossing(symbol, power - 1), crossing(symbol, power - 1))
    rows = []
    for state in range(4):
        row, paid = [float("inf")] * 4, 0
        for _ in range(3):       # up to two insertions first; more lead to the same states again
            for _, cost, to, _ in _options(symbol, state):
                row[to] = min(row[to], paid + cost)
            state, paid = _new(state), paid + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def combined(one: tuple[Costs, ...], two: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*two)) for row in one)


@lru_cache(2**16)
def before(symbol: str, length: int, after: Costs) -> Costs:
    """Costs to finish from each state before a run, given those after it; the least is 0."""
    for power in range(length.bit_length()):
        if length >> power & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in crossing(symbol, power))
    return tuple(cost - min(after) for cost in after)


@lru_cache(2**16)
def choices(symbol: str, length: int, after: Costs, state: int) -> tuple[tuple[tuple[str, str], ...], int]:
    """The edits of each turn of a run, the least in ASCII of equally cheap ones, and the last state.

    An edit has its letters and the roles that it leaves, that of the turn itself in capitals.
    """
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        one, state = choices(symbol, half, before(symbol, length - half, after), state)
        two, state = choices(symbol, length - half, after, state)
        return one + two, state
    letters = roles = ""
    # Costs to finish from each state with this turn still to come, as ``after`` counts them.
    costs = [min(a + b for a, b in zip(row, after)) for row in crossing(symbol)]
    while True:
        done = {letter: (to, role) for letter, cost, to, role in _options(symbol, state)
                if cost + after[to] == costs[state]}
        if "D" not in done and INSERT + costs[_new(state)] == costs[state]:
            letters, roles, state = letters + "I", roles + WANTED[state], _new(state)
            continue
        letter = min(done)
        return ((letters + letter, roles + done[letter][1]),), done[letter][0]


def runs_of(turns: list[dict]) -> list[tuple[str, int]]:
    """Runs of equal symbols; of equal turns, all but the first are at fault."""
    symbols = []
    for turn in turns:
        symbols.append((turn["symbol"], 1))
        if turn["n"] > 1:
            symbols.append((turn["symbol"][0] + ("b" if turn["symbol"][1] == "b" else "d"), turn["n"] - 1))
    return [(symbol, sum(n for _, n in run)) for symbol, run in groupby(symbols, key=lambda s: s[0])]


def edits(runs: list[tuple[str, int]], after: Costs, state: int) -> tuple[list[tuple[str, str]], int]:
    """The edits of all turns of some runs, and the last state."""
    behind = []
    for symbol, length in reversed(runs):
        behind.append(after)
        after = before(symbol, length, after)
    found = []
    for symbol, length in runs:
        some, state = choices(symbol, length, behind.pop(), state)
        found.extend(some)
    return found, state


def _illegal(runs: list[tuple[str, int]]) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    pairs = sum(one[0][0] + two[0][0] not in ("su", "ua", "au") for one, two in zip(runs, runs[1:]))
    return pairs + sum(length - 1 for _, length in runs)


def _crossings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A segment's matrix, and the roles at its ends."""
    rows = []
    for key, segment, turns in zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "turns"))):
        runs = runs_of(turns)
        parts = [crossing(s, p) for s, n in runs for p in range(n.bit_length()) if n >> p & 1]
        matrix = [-1 if c == float("inf") else c for row in reduce(combined, parts) for c in row]
        rows.append((key, segment, matrix, runs[0][0][0] + runs[-1][0][0]))
    yield _batch(rows, "conv_id", "segment", "matrix", "ends")


def _behind(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The costs behind each segment of a conversation, and the role before it."""
    rows = []
    for key, segments in zip(batch["conv_id"].to_pylist(), batch["segments"].to_pylist()):
        after = END
        for at in reversed(range(len(segments))):
            s = segments[at]
            rows.append((key, s["segment"], list(after), segments[at - 1]["ends"][1] if at else "", at == len(segments) - 1))
            matrix = [float("inf") if c < 0 else c for c in s["matrix"]]
            after = tuple(min(a + b for a, b in zip(matrix[i:i + 4], after)) for i in (0, 4, 8, 12))
            after = tuple(cost - min(after) for cost in after)
    yield _batch(rows, "conv_id", "segment", "after", "previous", "last")


def _exits(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The state in which each segment ends, for every state in which it may begin."""
    rows = [(key, segment, [edits(runs_of(turns), tuple(after), state)[1] for state in range(4)])
            for key, segment, turns, after in zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "turns", "after")))]
    yield _batch(rows, "conv_id", "segment", "exits")


def _starts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The state in which each segment of a conversation begins."""
    rows = []
    for key, segments in zip(batch["conv_id"].to_pylist(), batch["segments"].to_pylist()):
        state = 0
        for s in segments:
            rows.append((key, s["segment"], state))
            state = s["exits"][state]
    yield _batch(rows, "conv_id", "segment", "start")


TYPES = {"conv_id": pa.int64(), "segment": pa.int64(), "matrix": pa.list_(pa.int64()), "ends": pa.string(),
         "after": pa.list_(pa.int64()), "previous": pa.string(), "last": pa.bool_(),
         "exits": pa.list_(pa.int32()), "start": pa.int32(), "roles": pa.list_(pa.string()),
         "audit": pa.string(), **{c: pa.int64() for c in ("blank", "duplicate", "truncated", "illegal", "cost")}}


def _batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, TYPES[n]) for c, n in zip(columns, names)], list(names))


def _edited(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Each segment's audit, counts and cost, and the roles that every turn leaves."""
    rows = []
    for key, segment, turns, after, start, previous, last in zip(*(batch[c].to_pylist() for c in (
            "conv_id", "segment", "turns", "after", "start", "previous", "last"))):
        runs = runs_of(turns)
        found, state = edits(runs, tuple(after), start)
        audit, left, at = "".join(letters for letters, _ in found), [], 0
        for turn in turns:
            left.append("".join(roles for _, roles in found[at:at + turn["n"]]))
            at += turn["n"]
        while last and END[state]:
            audit, left[-1], state = audit + "I", left[-1] + WANTED[state], _new(state)
        faults = {f: sum(n for symbol, n in runs if symbol[1] == f) for f in FAULTS}
        at, unfinished = 0, 0
        for symbol, n in runs:
            if symbol[1] == "t":
                unfinished += sum(not letters.endswith("D") for letters, _ in found[at:at + n])
            at += n
        cost = (RELABEL * audit.count("R") + DELETE * audit.count("D") + INSERT * audit.count("I")
                + UNFINISHED * unfinished)
        illegal = _illegal(([(previous + " ", 1)] if previous else []) + runs)
        rows.append((key, segment, audit, *faults.values(), illegal, cost, left))
    yield _batch(rows, "conv_id", "segment", "audit", *FAULTS.values(), "illegal", "cost", "roles")


def _in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """The segments of each conversation in one row."""
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", *columns))).alias("segments"))


def _context(segments: DataFrame) -> DataFrame:
    """What a segment must know of the others of its conversation, where there are others."""
    spread = (segments.groupBy("conv_id").agg(F.min("segment").alias("one"), F.max("segment").alias("two"))
              .where("one < two").select("conv_id"))
    parts = segments.join(spread, "conv_id")
    matrices = in_arrow(parts, _crossings, "conv_id long, segment long, matrix array<long>, ends string")
    behind = stored(in_arrow(_in_order(matrices, "matrix", "ends"), _behind,
                             "conv_id long, segment long, after array<long>, previous string, last boolean"), "behind")
    exits = in_arrow(parts.join(behind, ["conv_id", "segment"]), _exits, "conv_id long, segment long, exits array<int>")
    starts = in_arrow(_in_order(exits, "exits"), _starts, "conv_id long, segment long, start int")
    return behind.join(starts, ["conv_id", "segment"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation at the least cost.

    ``turns`` has ``conv_id``, ``turn`` (its number), ``role`` and ``text``; other columns
    are ignored.  A turn's first fault counts: ``blank`` (nothing but white space),
    ``duplicate`` (role and text came earlier in the conversation) or ``truncated`` (no
    final ``.``, ``!`` or ``?``).  Blank and duplicate turns must go.  Keeping a turn
    is free, another role costs 1, deleting 2, inserting an empty turn 5, and a
    truncated turn that stays 5 more.

    The first table has one row per conversation: ``conv_id``, ``gaps`` (missing numbers
    between the first and last turn), the number of turns with each fault, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit`` (the edits in order:
    Keep, Rerole, Delete, Insert; the least in ASCII of equally cheap ones).  The second has the repaired turns:
    ``conv_id``, ``place`` and ``nth`` (their order), ``role`` and ``text``.

    Turns are taken by number, those without one first; of one number, by role,
    length of the text and a hash of it.  A null role or text counts as empty.  Rows without a
    ``conv_id`` are left out.  An empty table gives empty results.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
            .withColumn("said", F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text").cast("binary"))))
    initial, last = F.substring("role", 1, 1), F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    symbol = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"),
                      F.when(last == "", "b").when(last.isin(".", "!", "?"), "k").otherwise("t"))
    # Equal turns are counted, so that no task meets each of many copies.
    distinct = stored(said.select("conv_id", "turn", "role", F.octet_length("text").alias("size"), "said", symbol.alias("symbol"))
                      .groupBy("conv_id", "turn", "role", "size", "said", "symbol").agg(F.count(F.lit(1)).alias("n")), "turns")
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"))
    repeated = (distinct.groupBy("conv_id", "said").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
                .where("times > 1").drop("times"))
    again = F.coalesce(place > F.col("first"), F.lit(False)) & ~F.col("symbol").endswith("b")
    order = ["conv_id", "turn", "role", "size", "said"]
    placed = (distinct.join(repeated, ["conv_id", "said"], "left")
              .withColumn("symbol", F.when(again, F.concat(F.substring("symbol", 1, 1), F.lit("d"))).otherwise(F.col("symbol")))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv_id", "role", "said", "symbol", "n", F.monotonically_increasing_id().alias("place")))
    placed = stored(placed, "places")
    segments = stored(placed.groupBy("conv_id", F.expr(f"place div {SEGMENT}").alias("segment"))
                      .agg(F.sort_array(F.collect_list(F.struct("place", "role", "said", "symbol", "n"))).alias("turns")), "segments")

    known = segments.join(_context(segments), ["conv_id", "segment"], "left")
    ready = known.select("conv_id", "segment", "turns",
                         F.coalesce("after", F.array(*[F.lit(c).cast("long") for c in END])).alias("after"),
                         F.coalesce("start", F.lit(0)).alias("start"), F.coalesce("previous", F.lit("")).alias("previous"),
                         F.coalesce("last", F.lit(True)).alias("last"))
    counts = [*FAULTS.values(), "illegal", "cost"]
    edited = stored(in_arrow(ready, _edited, "conv_id long, segment long, audit string, "
                             + "".join(f"{c} long, " for c in counts) + "roles array<string>"), "edits")

    numbers = distinct.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    audits = F.transform(F.sort_array(F.collect_list(F.struct("segment", "audit"))), lambda s: s["audit"])
    report = (edited.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts], F.array_join(audits, "").alias("audit"))
              .join(numbers, "conv_id").select("conv_id", "gaps", *counts, "audit"))

    left = (segments.join(edited.select("conv_id", "segment", "roles"), ["conv_id", "segment"])
            .select("conv_id", F.explode(F.arrays_zip("turns", "roles")).alias("t")).where("t.roles != ''")
            .select("conv_id", "t.turns.place", "t.turns.said", "t.turns.role", "t.roles"))
    texts = said.select("conv_id", "said", "text").dropDuplicates(["conv_id", "said"])
    own = F.col("letter").isin("S", "U", "A")
    same = own & (F.lower("letter") == F.substring("role", 1, 1))
    rows = (left.join(texts, ["conv_id", "said"])
            .select("*", F.posexplode(F.split("roles", "")).alias("nth", "letter")).where("letter != ''"))
    repaired = rows.select("conv_id", "place", "nth",
                           F.when(same, F.col("role")).when(F.lower("letter") == "u", ROLES["u"]).otherwise(ROLES["a"]).alias("role"),
                           F.when(own, F.col("text")).otherwise("").alias("text"))
    return report, repaired


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        found = []
        for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if conversation != key:
                if digest:
                    found.append((key, digest.hexdigest()))
                key, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()),
                                          pa.array([d for _, d in found], pa.string())], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation written as lines of ``role:text``.

    A conversation streams through one task, row by row, since the digest of a text needs it in order.
    """
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "nth")
            .select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, sha256 string"))
