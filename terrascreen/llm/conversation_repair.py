"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation is empty or reads ``system? (user assistant)+``. Its turns are aligned to every length of that
pattern which can still be cheapest (Wagner and Fischer), within the band that the best cost so far allows (Ukkonen).
Of equally cheap repairs the one whose audit comes first in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrascreen.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a cut-off turn that stays costs besides.
CUT_OFF = 3
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\x0c\r"
#: Longer conversations are aligned in blocks of so many turns.
BLOCK = 64
_NEVER = 1 << 60

#: What has been read of the pattern: nothing, the system turn, up to a user turn, or up to an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)


def _target(before: int, after: int, length: int) -> str | None:
    """The stretch of the pattern of this length between two of its states, if there is one."""
    for opening in ("", "s") if before == START else ("",):
        rest = length - len(opening)
        if rest < 0:
            continue
        pair = "au" if before == USER else "ua"
        turns = (pair * (rest // 2 + 1))[:rest]
        end = {"u": USER, "a": ASSISTANT}[turns[-1]] if turns else SYSTEM if opening else before
        if end == after:
            return opening + turns
    return None


def _align(rows: list[tuple[str, str]], target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest way to make ``rows`` (initial and fault of each) read ``target``, if it costs at most ``limit``."""
    n, m = len(rows), len(target)
    staying = [0]
    for _, fault in rows:
        staying.append(staying[-1] + (fault not in "bd"))
    sure = sum(COST[DELETE] if fault in "bd" else CUT_OFF if fault == "t" else 0 for _, fault in rows)
    spare = limit - sure  # what is left for further edits: 3 for each inserted turn, at least 1 for each deleted one
    if spare < 0:
        return None
    most, shift = spare // COST[INSERT], m - staying[n]
    cost = [[_NEVER] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0

    def change(i: int, j: int) -> int:
        initial, fault = rows[i]
        if fault in "bd" or (target[j] == "s" and initial != "s"):
            return _NEVER
        return (CUT_OFF if fault == "t" else 0) + (COST[KEEP] if initial == target[j] else COST[REROLE])

    for i in range(n, -1, -1):
        k, here, below = staying[i], cost[i], cost[i + 1]
        for j in range(min(m, k + most, shift + k + spare), max(0, k - spare, shift + k - most) - 1, -1):
            best = here[j]
            if i < n:
                best = min(best, below[j] + COST[DELETE])
                if j < m:
                    best = min(best, below[j + 1] + change(i, j))
            if j < m and target[j] != "s":
                best = min(best, here[j + 1] + COST[INSERT])
            here[j] = best
    if cost[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        left = cost[i][j]
        if i < n and left == cost[i + 1][j] + COST[DELETE]:
            audit.append(DELETE)
            i += 1
        elif j < m and target[j] != "s" and left == cost[i][j + 1] + COST[INSERT]:
            audit.append(INSERT)
            j += 1
        else:
            audit.append(KEEP if rows[i][0] == target[j] else REROLE)
            i, j = i + 1, j + 1
    return cost[0][0], "".join(audit)


def _cheapest(rows: list[tuple[str, str]], before: int, after: int, limit: int) -> tuple[int, str] | None:
    """The cheapest repair over all lengths of the pattern between two states; lengths near the number of staying turns first."""
    staying = sum(fault not in "bd" for _, fault in rows)
    sure = sum(COST[DELETE] if fault in "bd" else CUT_OFF if fault == "t" else 0 for _, fault in rows)
    best, step = None, 0
    while sure + step <= limit:
        for length in {staying - step, staying + step}:
            target = _target(before, after, length) if length >= 0 else None
            found = _align(rows, target, limit) if target is not None else None
            if found and (best is None or found < best):
                best, limit = found, found[0]
        step += 1
    return best


@lru_cache(1 << 16)
def least_audit(initials: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns with these role initials and faults.

    A fault is ``b`` (blank) or ``d`` (repeated), which must go, ``t`` (cut off) or ``-``. The audit has one letter for
    each edit in order. Between blocks, the best repair up to each state of the pattern is carried on, so time and memory
    grow in proportion to a conversation's length.
    """
    best = {START: (0, "")}
    for at in range(0, max(1, len(initials)), BLOCK):
        rows = list(zip(initials[at : at + BLOCK], faults[at : at + BLOCK], strict=True))
        reached: dict[int, tuple[int, str]] = {}
        for after in (START, ASSISTANT) if at + BLOCK >= len(initials) else (START, SYSTEM, USER, ASSISTANT):
            for before, (cost, audit) in best.items():
                # All turns deleted and three inserted is dearest.
                limit = reached[after][0] - cost if after in reached else COST[DELETE] * len(rows) + 3 * COST[INSERT]
                found = _cheapest(rows, before, after, limit)
                if found:
                    new = (cost + found[0], audit + found[1])
                    reached[after] = min(reached.get(after, new), new)
        best = reached
    return min(best.values())


def _edits(audit: str, roles: list[str]) -> tuple[list[int | None], list[str]]:
    """For each turn of the repaired conversation, the row that it comes from (none: inserted) and its role."""
    length = sum(edit != DELETE for edit in audit)
    pattern = ("s" if length % 2 else "") + "ua" * (length // 2)
    source, new, i = [], [], 0
    for edit in audit:
        if edit != DELETE:
            source.append(None if edit == INSERT else i)
            new.append(roles[i] if edit == KEEP else ROLES[pattern[len(source) - 1]])
        i += edit != INSERT
    return source, new


def _key(role: Column, text: Column) -> Column:
    return F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32))


def _parts(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"), _key(role, text).alias("key"))


REPAIRS = pa.schema([
    ("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("turns", pa.list_(pa.struct([("key", pa.string()), ("role", pa.string())])))])
REPAIRS_SQL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "turns array<struct<key:string,role:string>>")


def _repair(conv: int, turns: list[int | None], roles: list[str], keys: list[str], ends: list[str]) -> tuple:
    seen: set[str] = set()
    faults = []
    for key, end in zip(keys, ends, strict=True):
        faults.append("b" if not end else "d" if key in seen else "-" if end in ".!?" else "t")
        seen.add(key)
    faults = "".join(faults)
    initials = "".join(role[:1] or " " for role in roles)
    cost, audit = least_audit(initials, faults)
    source, new = _edits(audit, roles)
    numbers = {t for t in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
    repaired = [{"key": None if i is None else keys[i], "role": role} for i, role in zip(source, new, strict=True)]
    return conv, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, repaired


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair; one row per ``conv_id`` of ``turns``.

    ``turns`` has ``conv_id, turn, role, text``. Turns go by ``turn``, nulls first; those with the same number go by their
    fingerprints. Null roles and texts are empty, rows without ``conv_id`` are left out, other columns are ignored, and an
    empty table gives an empty result. A turn's first fault counts: blank (white space only), duplicate (role and text
    came before in the conversation), truncated (its last character but white space is none of ``.!?``).

    - ``gaps``: numbers missing between the first and the last turn; ``illegal``: neighbours whose roles can't follow each other.
    - ``cost, audit``: of the cheapest edits. Keep (K) is free. A new role of user or assistant (R) and an inserted empty
      turn of theirs (I) cost 3, a deleted turn (D) 4, and a truncated turn that stays 3 more. Blank and duplicate turns must go.
    - ``turns``: the repaired turns' fingerprints (null where inserted) and roles, for ``repaired_turns``.

    Texts don't reach Python: a task holds the fingerprints of one conversation at a time.
    """
    ends = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    rows = _parts(turns).select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "key", ends.alias("end"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "key")

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, held = None, ([], [], [], [])
        for batch in batches:
            done = []
            for name, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if name != conv:
                    if conv is not None:
                        done.append(_repair(conv, *held))
                    conv, held = name, ([], [], [], [])
                for values, value in zip(held, row, strict=True):
                    values.append(value)
            if done:
                yield _batch(done)
        if conv is not None:
            yield _batch([_repair(conv, *held)])

    return rows.mapInArrow(repairs, REPAIRS_SQL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), REPAIRS, strict=True)], schema=REPAIRS)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations' turns: ``conv_id, turn`` (from 0), ``role, text``; inserted turns have an empty text.

    ``repairs`` is the result of ``conversation_repairs`` for the same turns.
    """
    new = repairs.select("conv_id", F.posexplode("turns").alias("turn", "new")).select("conv_id", "turn", "new.*")
    # A conversation keeps a role and text once only, so they name the row.
    texts = _parts(turns).groupBy(F.col("conv_id").cast("long").alias("conv_id"), "key").agg(F.first("text").alias("text"))
    return new.join(texts, ["conv_id", "key"], "left").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``conversation_repairs``, stored, and the ``repaired_turns`` that follow from them."""
    repairs = stored(conversation_repairs(turns), "repairs")
    return repairs, repaired_turns(turns, repairs)
