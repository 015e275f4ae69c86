"""Repairs the order of turns in conversations at the least cost.

A good conversation is empty or reads ``(system)? (user assistant)+``.  Each
turn becomes a symbol of its role and fault.  Equal symbols in a row form a
run, and a run advances the states of that grammar through powers of its
min-plus transition, which are kept by symbol and power of two.  An entry of
a transition holds the least cost together with the letters of its edits,
so the audit unrolls with it.

Conversations are cut into pieces of limited length whose transitions are
computed apart and multiplied afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import materialise

KEEP, REROLE, DELETE, INSERT, CUT_TURN = 0, 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
LEGAL = ("su", "ua", "au")  # initials of roles that may follow one another

# States: nothing yet, after system, after user, after assistant.  A path is
# (cost, letters of its edits); a transition has a path per pair of states.
States = range(4)
FOLLOWING = (2, 2, 3, 2)  # the state after an added or renamed turn
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
Path = tuple[int, str]
Transition = tuple[tuple[Path | None, ...], ...]


def _least(paths) -> Path | None:
    """The cheapest path, of equal ones the one whose letters sort first.

    Paths of one cost that end in one state are never a beginning of one
    another, since every added turn costs; so this choice stays right
    whatever follows.
    """
    return min((p for p in paths if p is not None), default=None)


def _then(first: Transition, second: Transition) -> Transition:
    """The min-plus product of two transitions."""
    return tuple(tuple(_least((a[0] + b[k][0], a[1] + b[k][1]) for a, b in zip(row, second)
                              if a is not None and b[k] is not None) for k in States) for row in first)


def _transition(moves: dict[tuple[int, int], Path]) -> Transition:
    return tuple(tuple(moves.get((i, k)) for k in States) for i in States)


STAY = _transition({(i, i): (0, "") for i in States})
_ADD = _transition({(i, i): (0, "") for i in States} | {(i, FOLLOWING[i]): (INSERT, "I") for i in States})
ADDED = _then(_ADD, _ADD)  # more than two turns in a row never pay


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> Transition:
    """The transition of 2 ** exponent turns of one symbol.

    Symbols are the role's initial, in upper case if the text is cut off,
    or ``x`` for a turn that must go.
    """
    if exponent:
        half = power(symbol, exponent - 1)
        return _then(half, half)
    moves: dict[tuple[int, int], Path] = {(i, i): (DELETE, "D") for i in States}
    if symbol != "x":
        extra = CUT_TURN if symbol.isupper() else 0
        moves |= {(i, FOLLOWING[i]): (REROLE + extra, "R") for i in States}
        moves |= {(i, k): (KEEP + extra, "K") for (role, i), k in KEPT.items() if role == symbol.lower()}
    return _then(ADDED, _transition(moves))


@lru_cache(maxsize=1 << 14)
def transition(symbols: str) -> Transition:
    """The transition of a piece of a conversation, run by run."""
    total = STAY
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                total = _then(total, power(symbol, exponent))
    return total


def cheapest(pieces: list[Transition]) -> Path:
    """Cost and letters of the cheapest edits of a conversation given in pieces."""
    total = STAY[:1]
    for piece in [*pieces, ADDED]:
        total = _then(total, piece)
    return _least((total[0][0], total[0][3]))


def _turns(rows: DataFrame) -> DataFrame:
    """Turns with NULL role and text as one space, and a 128-bit key of both."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return (rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
            .withColumns({"k1": F.xxhash64("role", "text"), "k2": F.xxhash64(F.lit(1), "text", "role")}))


_ORDER = ["conv_id", "turn", "k1", "k2"]


def _symbol() -> Column:
    """Symbol of a turn by itself: its role's initial, ``o`` for unknown roles, or ``x`` if blank."""
    solid = F.rtrim(F.col("text"), F.lit(SPACE))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return (F.when(solid == "", "x").when(F.substring(solid, -1, 1).isin(".", "!", "?"), known)
            .otherwise(F.upper(known)))


def symbols(rows: DataFrame) -> DataFrame:
    """Distinct turns with their symbol, number of ``copies`` and whether any is ``new``.

    A turn whose role and text stand earlier in the conversation is not new.
    """
    marks = (_turns(rows).withColumn("initial", F.substring("role", 1, 1)).withColumn("symbol", _symbol())
             .groupBy(*_ORDER, "initial", "symbol").agg(F.count(F.lit(1)).alias("copies")))
    again = (marks.groupBy("conv_id", "k1", "k2").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select(F.col("conv_id").alias("c"), F.col("k1").alias("h1"), F.col("k2").alias("h2"), "first"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("k1") == F.col("h1")) & (F.col("k2") == F.col("h2"))
    new = F.col("first").isNull() | F.col("turn").eqNullSafe(F.col("first.turn"))
    return marks.join(again, same, "left").select(*_ORDER, "initial", "symbol", "copies", new.alias("new"))


_PIECE = pa.schema([("conv_id", pa.int64()), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
                    ("turns", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                    ("truncated", pa.int64()), ("illegal", pa.int64()), ("opening", pa.string()),
                    ("closing", pa.string()), ("costs", pa.list_(pa.int64())), ("letters", pa.list_(pa.string()))])
_SUMMARY = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated",
                                                      "illegal", "cost")] + [("audit", pa.string())])
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                       ("role", pa.string()), ("text", pa.string())])


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4096, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches of limited number and length of their last column."""
    held, total = [], 0
    for row in chain(rows, [None]):
        if row is not None:
            held.append(row)
            total += len(row[-1] or "")
        if held and (row is None or len(held) >= most or total > size):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, total = [], 0


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _pieces(batches: Iterator[pa.RecordBatch], longest: int = 4096) -> Iterator[pa.RecordBatch]:
    """Pieces of conversations from sorted turns: their counts and transition."""

    def turns() -> Iterator[tuple]:
        for conv, turn, _, _, initial, symbol, copies, new in _rows(batches):
            blank = symbol == "x"
            yield conv, turn, initial, symbol if new else "x", 0 if blank else 1 if not new else 2 if symbol.isupper() else 3
            for _ in range(copies - 1):
                yield conv, turn, initial, "x", 0 if blank else 1

    def pieces() -> Iterator[tuple]:
        for conv, rest in groupby(turns(), key=lambda row: row[0]):
            while part := [row for _, row in zip(range(longest), rest)]:
                _, places, roles, marks, faults = zip(*part)
                known = {place for place in places if place is not None}
                paths = list(chain.from_iterable(transition("".join(marks))))
                yield (conv, min(known, default=None), max(known, default=None), len(known),
                       *(faults.count(fault) for fault in range(3)),
                       sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])), roles[0], roles[-1],
                       [path and path[0] for path in paths], [path and path[1] for path in paths])

    return _batches(pieces(), _PIECE)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its pieces in order."""

    def summaries() -> Iterator[tuple]:
        for conv, parts in _rows(batches):
            dated = [part for part in parts if part["turns"]]
            shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
            gaps = (dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 + shared
                    - sum(part["turns"] for part in dated)) if dated else 0
            paths = [[None if cost is None else (cost, letters) for cost, letters in zip(part["costs"], part["letters"])]
                     for part in parts]
            cost, audit = cheapest([tuple(tuple(p[i:i + 4]) for i in range(0, 16, 4)) for p in paths])
            yield (conv, gaps, *(sum(part[name] for part in parts) for name in ("blank", "duplicate", "truncated")),
                   sum(part["illegal"] for part in parts)
                   + sum(a["closing"] + b["opening"] not in LEGAL for a, b in zip(parts, parts[1:])), cost, audit)

    return _batches(summaries(), _SUMMARY)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>",
             pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def diagnose(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``rows``.

    ``rows`` has conv_id, turn, role and text, NULL role or text being one
    space; other columns are ignored.  Turns stand in order of ``turn``,
    NULL first; ties stand in an order that depends on role and text only.
    A turn counts by its first fault: blank; duplicate of an earlier turn's
    role and text; truncated, which ends without ``.``, ``!`` or ``?``.
    ``gaps`` are missing turn numbers, ``illegal`` the neighbours whose
    roles may not follow one another (an unknown or empty role never may).

    ``audit`` has a letter for each edit: Keep, Rerole to user or assistant,
    Delete, Insert an empty turn.  Blank and duplicate turns must be
    deleted.  Rows without conv_id form one conversation.
    """
    ordered = symbols(rows).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    # Partitions and rows stand in order, and so do these ids.
    pieces = ordered.mapInArrow(_pieces, _ddl(_PIECE)).withColumn("piece", F.monotonically_increasing_id())
    inner = [field.name for field in _PIECE][1:]
    return (pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", *inner))).alias("parts"))
            .mapInArrow(_summaries, _ddl(_SUMMARY)))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes first, to its turns."""

    def repaired() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
            place = state = 0
            for edit in next(rows)[-1]:
                turn, role, text = (None, None, "") if edit == "I" else next(rows)[-3:]
                if edit == "D":
                    continue
                state = KEPT[role[0], state] if edit == "K" else FOLLOWING[state]
                yield conv, place, edit, turn, role if edit == "K" else ("user", "assistant")[state - 2], text
                place += 1

    return _batches(repaired(), _REPAIRED)


def repaired_turns(rows: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """The repaired conversations: their turns by ``place``, with the edit that led to each.

    ``diagnoses`` are those of the same rows.  A conversation's turns pass
    through one task in order, which holds no more than a batch of them.
    """
    none = F.lit(None)
    audits = diagnoses.select("conv_id", F.lit(0).alias("part"), none.cast("long").alias("k1"), none.cast("long").alias("k2"),
                              none.cast("long").alias("turn"), none.cast("string").alias("role"), F.col("audit").alias("text"))
    turns = _turns(rows).select("conv_id", F.lit(1).alias("part"), "k1", "k2", "turn", "role", "text")
    return (audits.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "k1", "k2")
            .mapInArrow(_repaired, _ddl(_REPAIRED)))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each conversation, whose turns follow one another."""

    def hashes() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
            digest = sha256()
            for _, place, _, _, role, text in rows:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv, digest.hexdigest()

    return _batches(hashes(), pa.schema([("repaired_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Diagnosis of every conversation and a hash of its repaired text.

    ``conversations`` (conv_id) may name ones that have lost all their rows:
    they have no faults and an empty repair.
    """
    found = materialise(diagnose(rows), "diagnoses")
    # Turns leave a task in order, so they are hashed there without a shuffle.
    hashed = repaired_turns(rows, found).mapInArrow(_hashes, "repaired_id long, repaired_sha256 string")
    if conversations is not None:
        named = (conversations.select(F.col("conv_id").cast("long")).distinct()
                 .join(found.select("conv_id"), "conv_id", "left_anti"))
        found = found.unionByName(named, allowMissingColumns=True)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in _SUMMARY.names[1:-1]]
    return (found.join(hashed, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(sha256(b"").hexdigest())).alias("repaired_sha256")))
