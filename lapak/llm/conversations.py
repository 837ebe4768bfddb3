"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns can be kept (K), given the role that is due
(R), deleted (D) or inserted without text (I). Blank and repeated turns have to
go; keeping a turn that breaks off costs extra.

Iterative-deepening A* looks for the edits: a depth-first search that takes edits
in alphabetical order, under a cost bound that rises until a path is accepted. A
table of states that failed with a given budget keeps it from searching them
again. The first accepted path is the cheapest, and of equally cheap ones the
first in alphabetical order.

In nine flawless turns of alternating roles the middle one is kept by every
cheapest repair: four such turns in a row that are all changed cost 12 or more,
while bringing them in line costs 10 at most. Long conversations are therefore
searched in pieces that end in such a turn.

A conversation passes through one task in the order of its turns, with a byte for
each turn in memory; its texts stream past.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.common import SPACES, stored

RELABEL, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
#: A turn is one byte: four times its role plus its fault.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
#: What the turns so far ask for next. Nothing yet and a finished pair may also end the conversation.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
CERTAIN = re.compile(b"(?:\x04\x08){4}\x04|(?:\x08\x04){4}\x08")
MISSING = 255
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _after(state: int, role: int) -> int | None:
    """The state after a turn of this role, or None if it isn't due."""
    if role == SYSTEM and state == START:
        return AFTER_SYSTEM
    if role == USER and state != AFTER_USER:
        return AFTER_USER
    return AFTER_ASSISTANT if role == ASSISTANT and state == AFTER_USER else None


def _due(state: int) -> int:
    return ASSISTANT if state == AFTER_USER else USER


@lru_cache(maxsize=200_000)
def _search(turns: bytes, start: int, more: bool) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; with ``more`` to come, the last turn has to be kept."""
    n = len(turns)
    rest = [0] * (n + 1)  # what the turns from here on cost at least
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + (0, BROKEN_OFF, DELETE, DELETE)[turns[i] % 4]
    failed: dict[tuple[int, int], int] = {}
    bound = rest[0]
    while True:
        higher = None
        stack = [(0, start, 0, None)]
        while stack:
            at, state, spent, path = stack.pop()
            if at == n and (more or state in (START, AFTER_ASSISTANT)):
                letters = []
                while path:
                    path, letter = path
                    letters.append(letter)
                return spent, "".join(reversed(letters))
            if failed.get((at, state), -1) >= bound - spent:
                continue
            failed[at, state] = bound - spent
            due = _after(state, _due(state))
            steps = [("I", at, due, INSERT)]
            if at < n:
                role, fault = divmod(turns[at], 4)
                extra = BROKEN_OFF if fault == TRUNCATED else 0
                free = not (more and at == n - 1)
                if free:
                    steps.insert(0, ("D", at + 1, state, DELETE))
                if fault <= TRUNCATED:
                    if (kept := _after(state, role)) is not None:
                        steps.append(("K", at + 1, kept, extra))
                    if free:
                        steps.append(("R", at + 1, due, RELABEL + extra))
            for letter, to, then, cost in reversed(steps):
                total = spent + cost + rest[to]
                if total <= bound:
                    stack.append((to, then, spent + cost, (path, letter)))
                elif higher is None or total < higher:
                    higher = total
        bound = higher


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation, one byte for each turn."""
    cost, letters, start, state = 0, [], 0, START
    ends = [match.start() + 5 for match in CERTAIN.finditer(turns)]
    for end in [*ends, None]:
        spent, part = _search(turns[start:end], state, end is not None)
        cost += spent
        letters.append(part)
        if end is not None:
            start, state = end, AFTER_USER if turns[end - 1] == 4 * USER else AFTER_ASSISTANT
    return cost, "".join(letters)


@lru_cache(maxsize=200_000)
def _findings(turns: bytes) -> tuple[int, int, int, int, int, str]:
    faults = [turn % 4 for turn in turns]
    roles = [turn // 4 for turn in turns]
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    illegal = sum(pair not in legal for pair in zip(roles, roles[1:]))
    return faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, *cheapest_edits(turns)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of rows (conv_id, turn, code), which come in order."""
    names = ["conv_id", *(column.split()[0] for column in REPORT.split(", "))]
    held: tuple | None = None  # id, turns, gaps and last turn number of a conversation that may go on
    kind = None

    def finished(groups):
        rows = [(key, gaps, *_findings(bytes(turns))) for key, turns, gaps, _ in groups]
        columns = [list(column) for column in zip(*rows)] if rows else [[] for _ in names]
        kinds = [kind, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        if not len(batch):
            continue
        kind = batch.schema.field(0).type
        runs = pc.run_end_encode(batch.column(0), run_end_type=pa.int64())
        keys, ends = runs.values.to_pylist(), runs.run_ends.to_pylist()
        codes = batch.column(2).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint8)
        numbers, done = batch.column(1), []
        known = numbers.is_valid().to_numpy(zero_copy_only=False)
        numbers = numbers.fill_null(0).to_numpy(zero_copy_only=False)
        for key, start, end in zip(keys, [0, *ends], ends):
            if held is None or key != held[0]:
                if held is not None:
                    done.append(held)
                held = (key, bytearray(), 0, None)
            _, turns, gaps, last = held
            part = codes[start:end]
            turns += part[part != MISSING].tobytes()
            seen = numbers[start:end][known[start:end]].tolist()
            for number in seen:
                gaps += max(0, number - last - 1) if last is not None else 0
                last = number
            held = (key, turns, gaps, last)
        yield finished(done)
    if held is not None:
        yield finished([held])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, list[tuple[str, str, str]]]]:
    """For each row: the report, if it starts a conversation, and the edits (letter, role, text) that follow from it."""
    letters, at, state = "", 0, START
    for batch in batches:
        heads = batch.column("audit").is_valid().to_pylist()
        reports = iter(batch.drop_columns(["role", "text"]).filter(batch.column("audit").is_valid()).to_pylist())
        for head, role, text in zip(heads, batch.column("role").to_pylist(), batch.column("text").to_pylist()):
            report, edits = None, []
            if head:
                report = next(reports)
                letters, at, state = report["audit"], 0, START
            else:
                letter = letters[at]
                at += 1
                if letter == "R":
                    role = "assistant" if _due(state) == ASSISTANT else "user"
                if letter != "D":
                    state = _after(state, "sua".index(role[0]))
                edits.append((letter, role, text))
            while letters[at:at + 1] == "I":
                role = "assistant" if _due(state) == ASSISTANT else "user"
                state = _after(state, _due(state))
                edits.append(("I", role, ""))
                at += 1
            yield report, edits


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edited turns as rows (conv_id, step, edit, role, text)."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field("conv_id"), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def everything():
        yield first
        yield from batches

    rows, key, step = [], None, 0
    for report, edits in _edits(everything()):
        if report is not None:
            key, step = report["conv_id"], 0
        for edit, role, text in edits:
            rows.append({"conv_id": key, "step": step, "edit": edit, "role": role, "text": text})
            step += 1
        if len(rows) >= 1000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The reports with the SHA-256 of the repaired conversation, its turns written as role:text lines."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([field for field in first.schema if field.name not in ("role", "text")] + [pa.field("repaired_sha256", pa.string())])

    def everything():
        yield first
        yield from batches

    rows, digest, lines = [], None, 0
    for report, edits in _edits(everything()):
        if report is not None:
            if rows:
                rows[-1]["repaired_sha256"] = digest.hexdigest()
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
            rows.append(report)
            digest, lines = hashlib.sha256(), 0
        for edit, role, text in edits:
            if edit != "D":
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
    if rows:
        rows[-1]["repaired_sha256"] = digest.hexdigest()
    yield pa.RecordBatch.from_pylist(rows, schema)


def _with_reports(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's report, followed by its turns in order, in one partition."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).withColumn("same", F.xxhash64("text"))
    inner = F.btrim("text", F.lit(SPACES))
    role = F.coalesce(*[F.when(F.left("role", F.lit(1)) == letter, number) for number, letter in enumerate("sua")], F.lit(OTHER))
    fault = F.when(inner == "", BLANK).when(F.right(inner, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    coded = turns.select("conv_id", "turn", "role", "same", role.alias("part"), fault.alias("fault"))
    copies = Window.partitionBy("conv_id", "role", "same").orderBy(F.asc_nulls_first("turn"))
    repeated = (F.row_number().over(copies) > 1) & (F.col("fault") != BLANK)
    coded = coded.select("conv_id", "turn", "role", "same",
                         (4 * F.col("part") + F.when(repeated, DUPLICATE).otherwise(F.col("fault"))).cast("int").alias("code"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "same"]
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    key = turns.schema["conv_id"].dataType.simpleString()
    coded = coded.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "code")
    reports = stored(coded.mapInArrow(_reports, f"conv_id {key}, {REPORT}"), "conversation-reports")
    both = reports.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:]).drop("turn", "same")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair the conversations of (conv_id, turn, role, text), as (conv_id, step, edit, role, text).

    Without the deleted turns (edit D) these are the repaired conversations.

    A missing role or text counts as empty. Turns without a number come first;
    turns of one number are taken by role, then in a fixed order. Rows that repeat
    a turn are repeated turns and get deleted. Other columns are left out.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    return _with_reports(turns, None).mapInArrow(_repaired, f"conv_id {key}, step long, edit string, role string, text string")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cheapest edits with their cost, and the SHA-256 of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours whose roles
    don't follow on each other. Each turn counts for its first fault: blank,
    duplicate (same role and text as an earlier turn), or truncated (no closing
    punctuation). Conversations that only ``conversations`` names have no turns
    and need no edits. Odd rows are taken as in ``repaired_turns``.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    return _with_reports(turns, conversations).mapInArrow(_digested, f"conv_id {key}, {REPORT}, repaired_sha256 string")
