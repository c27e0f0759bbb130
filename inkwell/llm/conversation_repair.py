"""Repair the order of speakers in conversations with the fewest edits.

A good conversation is empty, or turns go user, assistant, user, assistant, with one system turn first at most.
Rows that are blank or repeat an earlier row of the conversation must go; a last sentence without its end mark
is a flaw that may stay at a price.  Each row is kept, given another role or deleted, and empty turns may be
inserted (prices below).  Of the cheapest repairs the one whose letters (D, I, K, R) come first is taken.

Method: the cheapest way to go on from each row is a vector of four costs, one for each state of the pattern,
computed from the last row back.  Rows are cut into chunks that are all worked on at once, each from a guessed
vector.  Vectors soon differ from the true ones only by a constant, which changes no decision; chunks where
they don't are run again from their neighbour's vector until all agree.  That holds within a task, where whole
conversations lie end to end, and across tasks for a conversation too long for one.  Then the edits are read off
from the front.

Rows are sorted by conversation and turn over the cluster, so a conversation with a third of all rows is spread
over many tasks.  Edge cases: null turns come first and take no part in gaps; rows with equal turns are ordered
by role and text; null roles are no role, null texts are blank; rows without ``conv_id`` are one conversation;
an empty table gives an empty result; other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from inkwell.session import materialize

INSERT, RELABEL, DELETE, TRUNCATED = 3, 3, 4, 3
#: Rows and characters after which a conversation is cut, and rows that a task repairs at once.
PIECE_ROWS, PIECE_CHARS, SLAB_ROWS = 4096, 1 << 22, 1 << 14
#: Chunks that are worked on side by side.
CHUNKS = 128

_SPACE = " \t\n\x0b\x0c\r"
#: Low two bits of a row's code: no known role, system, user, assistant.  The rest: its first fault.
SYSTEM, USER, ASSISTANT = 1, 2, 3
BLANK, REPEATED, CUT_OFF = 4, 8, 12
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = {(0, SYSTEM): 1, (0, USER): 2, (1, USER): 2, (2, ASSISTANT): 3, (3, USER): 2}
#: Where an inserted or relabelled turn leads from each state: to an assistant turn after a user turn, else to a user turn.
_GIVEN = np.array([2, 2, 3, 2])
_FAR = 1 << 20
_SKIP = 16  # code of the rows that fill up the last chunk


def _closed(costs: np.ndarray) -> np.ndarray:
    """``costs`` by state, if turns may be inserted first."""
    for _ in range(3):
        costs = np.minimum(costs, INSERT + costs[_GIVEN])
    return costs


def _row_costs() -> np.ndarray:
    """For each code, the cost of getting from each state before a row to each state after it."""
    costs = np.full((_SKIP + 1, 4, 4), _FAR)
    for code in range(_SKIP):
        fault, flaw = code & 12, TRUNCATED * (code & 12 == CUT_OFF)
        for state in range(4):
            costs[code, state, state] = DELETE
            if fault not in (BLANK, REPEATED):
                costs[code, state, _GIVEN[state]] = RELABEL + flaw
                if (state, code & 3) in _NEXT:
                    costs[code, state, _NEXT[state, code & 3]] = flaw
        costs[code] = _closed(costs[code])
    costs[_SKIP][np.diag_indices(4)] = 0
    return costs


ROW_COSTS = _row_costs()
#: From each state after the last row: a conversation may end before its first turn or after an assistant turn.
END = _closed(np.array([0, _FAR, _FAR, 0]))


def costs_after(codes: np.ndarray, last: np.ndarray, tail: np.ndarray = END) -> tuple[np.ndarray, np.ndarray]:
    """For each row the costs of going on after it, and those before the first row; each up to a constant.

    ``last`` marks the last row of each conversation; ``tail`` holds the costs after all rows if the last
    conversation goes on elsewhere.
    """
    width = max(1, -(-len(codes) // CHUNKS))
    chunks = max(1, -(-len(codes) // width))
    fill = chunks * width - len(codes)
    codes = np.append(codes, np.full(fill, _SKIP)).reshape(chunks, width)
    last = np.append(last, np.zeros(fill, bool)).reshape(chunks, width)
    after = np.full((chunks, width, 4), -1)
    starts = np.tile(END, (chunks, 1))  # a guess for all but the last chunk
    starts[-1] = tail
    heads = np.zeros((chunks, 4), np.int64)
    again = np.arange(chunks)
    while len(again):
        at, costs = again, starts[again]
        for i in range(width - 1, -1, -1):
            costs = np.where(last[at, i, None], END, costs)
            costs = costs - costs.min(1, keepdims=True)
            changed = (costs != after[at, i]).any(1)  # the others only repeat what the chunk has already
            at, costs = at[changed], costs[changed]
            if not len(at):
                break
            after[at, i] = costs
            costs = (ROW_COSTS[codes[at, i]] + costs[:, None, :]).min(2)
        heads[at] = costs - costs.min(1, keepdims=True)
        wrong = np.flatnonzero((starts[:-1] - starts[:-1].min(1, keepdims=True) != heads[1:]).any(1))
        starts[wrong] = heads[wrong + 1]
        again = wrong
    return after.reshape(-1, 4)[: chunks * width - fill], heads[0]


def decisions(codes: np.ndarray, after: np.ndarray) -> tuple[list[list[str]], list[list[int]]]:
    """For each row and state the first letter of the cheapest repairs, and the state it leads to."""
    best = (ROW_COSTS[codes] + after[:, None, :]).min(2)
    usable = ~np.isin(codes & 12, (BLANK, REPEATED))[:, None]
    flaw = np.where(codes & 12 == CUT_OFF, TRUNCATED, 0)[:, None]
    kept = np.array([[_NEXT.get((state, role), -1) for state in range(4)] for role in range(4)])[codes & 3]
    letters = np.full(best.shape, "R")
    states = np.broadcast_to(_GIVEN, best.shape).copy()
    keep = usable & (kept >= 0) & (flaw + np.take_along_axis(after, np.maximum(kept, 0), 1) == best)
    letters[keep], states[keep] = "K", kept[keep]
    insert = INSERT + best[:, _GIVEN] == best
    letters[insert], states[insert] = "I", np.broadcast_to(_GIVEN, best.shape)[insert]
    delete = DELETE + after == best
    letters[delete], states[delete] = "D", np.broadcast_to(np.arange(4), best.shape)[delete]
    return letters.tolist(), states.tolist()


def trace(letters: list[list[str]], states: list[list[int]], state: int, ends: bool) -> tuple[str, int]:
    """The edits of these rows from ``state`` on, and the state they lead to; ``ends`` if no rows follow."""
    edits = []
    for letter, to in zip(letters, states):
        while letter[state] == "I":
            edits.append("I")
            state = to[state]
        edits.append(letter[state])
        state = to[state]
    while ends and state in (1, 2):
        edits.append("I")
        state = int(_GIVEN[state])
    return "".join(edits), state


def repaired(roles: list, texts: list, codes: list[int], edits: str, state: int) -> tuple[list[dict], int]:
    """The turns that ``edits`` leave, and their cost."""
    turns, cost, row = [], 0, 0
    for edit in edits:
        given = "assistant" if state == 2 else "user"
        if edit == "I":
            turns.append({"role": given, "text": ""})
            cost, state = cost + INSERT, int(_GIVEN[state])
            continue
        if edit == "D":
            cost += DELETE
        else:
            cost += TRUNCATED * (codes[row] & 12 == CUT_OFF) + RELABEL * (edit == "R")
            turns.append({"role": given if edit == "R" else roles[row], "text": texts[row]})
            state = int(_GIVEN[state]) if edit == "R" else _NEXT[state, codes[row] & 3]
        row += 1
    return turns, cost


TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
#: A piece of a conversation: its rows as they came, and for whole conversations what became of them.
PIECE = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int64()), ("whole", pa.bool_()), ("turns", pa.list_(pa.int64())),
    ("codes", pa.binary()), ("rows", TURNS), ("edits", pa.string()), ("repaired", TURNS), ("cost", pa.int64()),
])
PIECE_TYPE = ("conv_id long, piece long, whole boolean, turns array<long>, codes binary, rows array<struct<role:string,text:string>>, "
              "edits string, repaired array<struct<role:string,text:string>>, cost long")


def _repair(piece: dict, edits: str, state: int) -> None:
    roles, texts = zip(*((r["role"], r["text"]) for r in piece["rows"]))
    piece["edits"], piece["rows"] = edits, None
    piece["repaired"], piece["cost"] = repaired(roles, texts, piece["codes"], edits, state)


def _repair_whole(slab: list[dict]) -> None:
    """Repair conversations that lie in one task, all at once."""
    codes = np.frombuffer(b"".join(p["codes"] for p in slab), np.uint8).astype(np.int64)
    ends = np.cumsum([len(p["codes"]) for p in slab])
    last = np.zeros(len(codes), bool)
    last[ends - 1] = True
    letters, states = decisions(codes, costs_after(codes, last)[0])
    for piece, end in zip(slab, ends.tolist()):
        start = end - len(piece["codes"])
        _repair(piece, trace(letters[start:end], states[start:end], 0, True)[0], 0)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows to conversations, repaired if they are whole, and to pieces of those that may go on elsewhere."""
    number = TaskContext.get().partitionId() << 32
    slab, held, weight = [], 0, 0
    current, rows, chars, seen, opened = None, [], 0, set(), True  # the first conversation may have begun elsewhere

    def piece(whole: bool) -> dict:
        turns, codes, roles, texts = zip(*rows)
        return {"conv_id": current, "piece": number, "whole": whole, "turns": list(turns), "codes": bytes(codes),
                "rows": [{"role": r, "text": t} for r, t in zip(roles, texts)]}

    def done() -> pa.RecordBatch:
        whole = [p for p in slab if p["whole"]]
        if whole:
            _repair_whole(whole)
        return pa.RecordBatch.from_pylist(slab, PIECE)

    for batch in batches:
        for conv, turn, code, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            ended = conv != current
            if rows and (ended or len(rows) >= PIECE_ROWS or chars >= PIECE_CHARS):
                slab.append(piece(ended and not opened))
                number, held, weight = number + 1, held + len(rows), weight + chars
                opened = not ended
                rows, chars, seen = [], 0, set()
                if held >= SLAB_ROWS or weight >= PIECE_CHARS:
                    yield done()
                    slab, held, weight = [], 0, 0
            if ended:
                current, seen = conv, set()
            if not code & 12 == BLANK:
                if (role, text) in seen:
                    code = code & 3 | REPEATED
                seen.add((role, text))
            rows.append((turn, code, role, text))
            chars += len(text or "")
    if rows:
        slab.append(piece(False))
    if slab:
        yield done()


def _codes(codes: bytes) -> np.ndarray:
    return np.frombuffer(codes, np.uint8).astype(np.int64)


@F.pandas_udf(T.BinaryType())
def _mark_repeats(codes: pd.Series, firsts: pd.Series) -> pd.Series:
    """Codes in which all rows but those at ``firsts`` repeat an earlier one."""
    out = []
    for row, places in zip(codes, firsts):
        code = _codes(row)
        again = np.ones(len(code), bool)
        again[places] = False
        again &= code & 12 != BLANK
        out.append(np.where(again, code & 3 | REPEATED, code).astype(np.uint8).tobytes())
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _heads(codes: pd.Series, tail: pd.Series) -> pd.Series:
    """Costs before the first row of each piece, up to a constant, from those after its last row."""
    return pd.Series([costs_after(c, np.zeros(len(c), bool), t)[1] for c, t in zip(map(_codes, codes), tail)], dtype=object)


def _converged(pieces: DataFrame) -> DataFrame:
    """Add ``tail``, the costs after each piece of ``(conv_id, piece, codes)``, and ``ends`` for the last pieces.

    All pieces start from a guess.  Each round hands every piece its successor's costs and runs only those
    again whose costs changed by more than a constant.
    """
    guess = F.array(*[F.lit(int(x)).cast("long") for x in END])
    order = Window.partitionBy("conv_id").orderBy("piece")
    now = pieces.withColumns({"tail": guess, "ends": F.lead("piece").over(order).isNull()})
    now = materialize(now.withColumn("head", _heads("codes", "tail")), "conversation_costs")
    while True:
        # Only costs go through the window, not the rows: a few numbers for each piece.
        fixes = now.select("conv_id", "piece", "tail", F.lead("head").over(order).alias("next")).filter("next != tail").select("piece", "next")
        fixes = materialize(fixes, "conversation_fixes")
        if fixes.isEmpty():
            return now.drop("head")
        joined = now.join(fixes, "piece", "left")
        same = joined.filter("next IS NULL").drop("next")
        fixed = joined.filter("next IS NOT NULL").withColumn("tail", F.col("next")).drop("next").withColumn("head", _heads("codes", "tail"))
        now = materialize(same.unionByName(fixed), "conversation_costs")


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each piece, and the state they end in, for each state that it may be entered in."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            codes = _codes(row["codes"])
            after, _ = costs_after(codes, np.zeros(len(codes), bool), np.array(row["tail"]))
            chosen = decisions(codes, after)
            edits, exits = zip(*(trace(*chosen, state, row["ends"]) for state in range(4)))
            out.append({"conv_id": row["conv_id"], "piece": row["piece"], "codes": row["codes"], "routes": list(edits), "exits": list(exits)})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("conv_id", pa.int64()), ("piece", pa.int64()), ("codes", pa.binary()), ("routes", pa.list_(pa.string())), ("exits", pa.list_(pa.int64())),
        ]))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each piece is entered: four numbers for each piece pass by in order."""
    current, state, begun = None, 0, False
    for batch in batches:
        found = []
        for conv, exits in zip(batch["conv_id"].to_pylist(), batch["exits"].to_pylist()):
            if conv != current or not begun:
                current, state, begun = conv, 0, True
            found.append(state)
            state = exits[state]
        yield pa.RecordBatch.from_arrays([batch["piece"], pa.array(found, pa.int64())], ["piece", "entry"])


def _repair_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            _repair(row, row["edits"], row.pop("entry"))
        yield pa.RecordBatch.from_pylist(rows, PIECE)


def _repair_spread(pieces: DataFrame) -> DataFrame:
    """Repair conversations that lie in several tasks, piece by piece."""
    row = pieces.select("conv_id", "piece", F.posexplode("rows").alias("place", "row"))
    firsts = row.groupBy("conv_id", "row").agg(F.min(F.struct("piece", "place")).alias("first")).groupBy("first.piece").agg(
        F.collect_list("first.place").alias("firsts")  # at most the rows of one piece
    )
    marked = pieces.join(firsts, "piece", "left").select(
        "conv_id", "piece", _mark_repeats("codes", F.coalesce("firsts", F.array().cast("array<int>"))).alias("codes")
    )
    routes = materialize(_converged(marked).mapInArrow(
        _routes, "conv_id long, piece long, codes binary, routes array<string>, exits array<long>"), "conversation_routes")
    entries = routes.select("conv_id", "piece", "exits").repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        _entries, "piece long, entry long")
    chosen = routes.join(entries, "piece").select("piece", "codes", "entry", F.get("routes", F.col("entry").cast("int")).alias("edits"))
    ready = pieces.drop("codes", "edits").join(chosen, "piece")
    return ready.select(*[n for n in PIECE.names], "entry").mapInArrow(_repair_pieces, PIECE_TYPE)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repaired conversations from rows of ``(conv_id, turn, role, text)``.

    A row of the result is a conversation, or a piece of a long one, in order of ``piece``: ``edits`` (one
    letter for each), ``repaired`` turns and their ``cost``.  ``turns`` and ``codes`` tell what came in.
    """
    stripped = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    fault = F.when(stripped == "", BLANK).when(F.right(stripped, F.lit(1)).isin(*".!?"), 0).otherwise(CUT_OFF)
    rows = conversations.select("conv_id", "turn", (role + fault).cast("int").alias("code"), "role", "text")
    # Equal rows can change places, so a running number may part them: no key is too large for a task.
    placed = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(
        "conv_id", "turn", "role", F.left("text", F.lit(64)), F.when(F.length("text") <= 64, F.col("copy"))
    )
    pieces = materialize(placed.sortWithinPartitions("conv_id", "turn", "role", "text").drop("copy").mapInArrow(_pieces, PIECE_TYPE), "conversations")
    return pieces.filter("whole").unionByName(_repair_spread(pieces.filter("NOT whole")))


REPORT = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])
REPORT_TYPE = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "repaired_sha256 string")
_LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; its pieces pass by in order, and only running values are kept."""
    current = digest = None
    for batch in batches:
        out = []
        for piece in batch.to_pylist():
            if current is None or piece["conv_id"] != current["conv_id"]:
                if current:
                    out.append(_closing(current, digest))
                current = {"conv_id": piece["conv_id"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "edits": [],
                           "first": None, "last": None, "turns": 0, "role": None, "lines": 0}
                digest = hashlib.sha256()
            for name, fault in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", CUT_OFF)):
                current[name] += sum(c & 12 == fault for c in piece["codes"])
            for code in piece["codes"]:
                if current["role"] is not None and (current["role"], code & 3) not in _LEGAL:
                    current["illegal"] += 1
                current["role"] = code & 3
            for turn in piece["turns"]:
                if turn is not None and turn != current["last"]:
                    current["first"] = turn if current["first"] is None else current["first"]
                    current["last"], current["turns"] = turn, current["turns"] + 1
            for turn in piece["repaired"]:
                digest.update(f"{chr(10) if current['lines'] else ''}{turn['role']}:{turn['text']}".encode())
                current["lines"] += 1
            current["cost"] += piece["cost"]
            current["edits"].append(piece["edits"])
        yield pa.RecordBatch.from_pylist(out, REPORT)
    if current:
        yield pa.RecordBatch.from_pylist([_closing(current, digest)], REPORT)


def _closing(found: dict, digest) -> dict:
    gaps = found["last"] - found["first"] + 1 - found["turns"] if found["turns"] else 0
    return found | {"gaps": gaps, "audit": "".join(found["edits"]), "repaired_sha256": digest.hexdigest()}


def repair_report(pieces: DataFrame) -> DataFrame:
    """Faults, cost, edits and a hash of the repaired turns of each conversation that :func:`repair_conversations` gave.

    Only conversations in several pieces move; their turns are hashed as they pass by.
    """
    columns = pieces.select("conv_id", "piece", "whole", "turns", "codes", "edits", "repaired", "cost")
    spread = columns.filter("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return columns.filter("whole").mapInArrow(_report, REPORT_TYPE).unionByName(spread.mapInArrow(_report, REPORT_TYPE))
