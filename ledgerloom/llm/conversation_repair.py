"""Repair of conversations whose turns are lost, repeated, cut off or out of turn.

A sound conversation alternates between user and assistant, after at most one system turn,
and ends with the assistant. Its roles are a string of the grammar ``(s?(ua)+)?``. The
repair is the cheapest alignment of the turns with such a string: turns are kept, given
another role or deleted, and empty turns are inserted.

Turns are aligned in blocks of consecutive turns, so that a very long conversation is spread
over many tasks. A block does not know where in the target string it begins or ends; it
offers its best alignment for every case, and neighbours are put together two by two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import in_small_batches
from ledgerloom.operators.ordering import number_rows
from ledgerloom.session import materialize

BLOCK_TURNS = 64
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# A way through a block: the target's last role before it ("" at the start) and after it,
# the cost, and the initials of the edits (Delete, Insert, Keep, Rerole).
Ways = dict[tuple[str, str], tuple[int, str]]


def _keep_least(ways: Ways, ends: tuple[str, str], cost: int, audit: str) -> None:
    if ends not in ways or (cost, audit) < ways[ends]:
        ways[ends] = (cost, audit)


class _Alignment:
    """Edit distances between the last turns of a block and the last roles of a target that
    alternates and ends with ``last``. ``costs[i][k]`` belongs to the turns from i on and
    the last k roles, so one table holds the targets of all lengths.

    Giving every usable turn the role at its place is always possible and costs REROLE for
    each that differs. A cheaper alignment has fewer insertions and deletions than that,
    which bounds the distance between turns and roles left: other cells are not computed."""

    def __init__(self, turns: str, last: str):
        self.roles, self.faults = turns[::2], turns[1::2]
        self.last, self.other = last, "u" if last == "a" else "a"
        size = len(self.roles)
        left, differ = [0] * (size + 1), 0
        for i in range(size - 1, -1, -1):
            left[i] = left[i + 1] + (self.faults[i] not in "bd")
            differ += self.faults[i] not in "bd" and self.roles[i] != self.role(left[i])
        self.reach = differ + 2
        self.left = left
        self.costs = [{} for _ in range(size + 1)]
        for i in range(size, -1, -1):
            for k in range(max(0, left[i] - self.reach), left[i] + self.reach + 1):
                self.costs[i][k] = min((cost for _, cost, _, _ in self.steps(i, k)), default=0)

    def role(self, k: int) -> str:
        """The role that stands k places from the target's end."""
        return self.last if k % 2 else self.other

    def steps(self, i: int, k: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits possible before turn i with k roles left, in the order of their initials:
        initial, total cost, and the cell that follows."""
        some = i < len(self.roles)
        if some and k in self.costs[i + 1]:
            yield "D", self.costs[i + 1][k] + DELETE, i + 1, k
        if k and k - 1 in self.costs[i]:
            yield "I", self.costs[i][k - 1] + INSERT, i, k - 1
        if some and k and self.faults[i] not in "bd" and k - 1 in self.costs[i + 1]:
            cost = self.costs[i + 1][k - 1] + TRUNCATED * (self.faults[i] == "t")
            if self.roles[i] == self.role(k):
                yield "K", cost, i + 1, k - 1
            else:
                yield "R", cost + REROLE, i + 1, k - 1

    def audit(self, i: int, k: int) -> str:
        """The first in order of the cheapest alignments from a cell on."""
        edits = []
        while i < len(self.roles) or k:
            edit, _, i, k = next(step for step in self.steps(i, k) if step[1] == self.costs[i][k])
            edits.append(edit)
        return "".join(edits)

    def best(self, i: int, odd: int) -> tuple[int, str]:
        """Cheapest alignment of the turns from i on with one or more roles, their number
        being odd or even."""
        lengths = [k for k in self.costs[i] if k and k % 2 == odd]
        least = min(self.costs[i][k] for k in lengths)
        return least, min(self.audit(i, k) for k in lengths if self.costs[i][k] == least)


@lru_cache(maxsize=1 << 16)
def align_block(turns: str) -> Ways:
    """All ways through a block. ``turns`` has two characters for each turn: the initial of
    its role and that of its fault (blank, duplicate, truncated or -)."""
    size = len(turns) // 2
    ways: Ways = {(at, at): (DELETE * size, "D" * size) for at in ("", "s", "u", "a")}
    for last in "ua":
        alignment = _Alignment(turns, last)
        for odd in (0, 1):
            found = alignment.best(0, odd)
            first = alignment.role(odd or 2)
            for before in ("u",) if first == "a" else ("", "s", "a"):
                _keep_least(ways, (before, last), *found)
        # A system turn can open the target; then no turn before it stays.
        for i in range(size):
            if turns[2 * i] == "s" and turns[2 * i + 1] not in "bd":
                cost, opening = DELETE * i + TRUNCATED * (turns[2 * i + 1] == "t"), "D" * i + "K"
                rest = DELETE * (size - i - 1), "D" * (size - i - 1)
                _keep_least(ways, ("", "s"), cost + rest[0], opening + rest[1])
                rest = alignment.best(i + 1, last == "u")
                _keep_least(ways, ("", last), cost + rest[0], opening + rest[1])
    return ways


def _joined(left: Ways, right: Ways) -> Ways:
    ways: Ways = {}
    for (before, middle), (cost, audit) in left.items():
        for (after, last), (more, edits) in right.items():
            if middle == after:
                _keep_least(ways, (before, last), cost + more, audit + edits)
    return ways


def choose_edits(blocks: list[Ways]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    while len(blocks) > 1:
        pairs = [_joined(a, b) for a, b in zip(blocks[::2], blocks[1::2])]
        blocks = pairs + blocks[len(pairs) * 2 :]
    return min(blocks[0][ends] for ends in (("", ""), ("", "a")) if ends in blocks[0])


def _repaired_turns(audit: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation, the turn that it comes from (none if
    inserted) and its new role (none if kept)."""
    length = len(audit) - audit.count("D")
    turns, source = [], 0
    for edit in audit:
        if edit != "D":
            role = ROLES["ua"[(length - len(turns)) % 2]]
            turns.append((None if edit == "I" else source, None if edit == "K" else role))
        source += edit != "I"
    return turns


_WAYS = "array<struct<before string, after string, cost long, audit string>>"
_CHOICE = "illegal long, cost long, audit string, repaired array<struct<source int, role string>>"


def _align(blocks: pd.Series) -> pd.Series:
    return blocks.map(lambda turns: [(*ends, *way) for ends, way in align_block(turns).items()])


def _choose(blocks: pd.Series) -> pd.DataFrame:
    rows = []
    for parts in blocks:
        ways = [{(w["before"], w["after"]): (w["cost"], w["audit"]) for w in part["ways"]} for part in parts]
        roles = "".join(part["turns"][::2] for part in parts)
        illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        cost, audit = choose_edits(ways)
        rows.append((illegal, cost, audit, _repaired_turns(audit)))
    return pd.DataFrame(rows, columns=["illegal", "cost", "audit", "repaired"])


def _judged(rows: DataFrame) -> DataFrame:
    """Every numbered row with the initial of its role (? if none of the grammar's) and that
    of its first fault."""
    seen = rows.groupBy("conv_id", "role", "text").agg(F.min("place").alias("first_place")).select("first_place")
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    fault = F.when(F.col("end") == "", "b").when(F.col("first_place").isNull(), "d")
    return (
        rows.select("conv_id", "turn", "place", initial.alias("initial"), end.alias("end"))
        .join(seen, F.col("place") == F.col("first_place"), "left")
        .select(
            "conv_id",
            "turn",
            "place",
            F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?").alias("initial"),
            fault.when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
        )
    )


def _fault_counts(judged: DataFrame) -> DataFrame:
    faults = {"blank": "b", "duplicate": "d", "truncated": "t"}
    by_turn = judged.groupBy("conv_id", "turn").agg(
        *[F.count_if(F.col("fault") == initial).alias(name) for name, initial in faults.items()]
    )
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return by_turn.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"), *[F.sum(name).alias(name) for name in faults]
    )


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each conversation of a sorted partition."""
    conversation, digest = None, None
    for frame in frames:
        done = []
        for conv_id, line in zip(frame["conv_id"].astype("object"), frame["line"]):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            if digest is not None and conv_id == conversation:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            digest.update(line.encode("utf-8", "replace"))
        yield _digests(done)
    if digest is not None:
        yield _digests([(conversation, digest.hexdigest())])


def _digests(rows: list[tuple[int | None, str]]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations of ``turns`` (conv_id, turn, role, text).

    A conversation's rows are taken by turn, nulls first, then by role and text. The first
    fault of a row counts: blank (no character but white space, or null), duplicate (role
    and text seen earlier in the conversation) or truncated (the last character is none of
    ``.!?``). Blank and duplicate rows are deleted. Among repairs of equal cost the one
    whose edits come first in the alphabet is taken.

    Returns two tables. The first has a row for each conversation: conv_id, gaps (turn
    numbers missing between the lowest and the highest), blank, duplicate, truncated,
    illegal (neighbours whose roles may not follow each other), cost and audit (initials of
    the edits). The second holds the repaired conversations: conv_id, turn from 0, role and
    text. Rows without a conv_id are one conversation; other columns are left out. One
    conversation's edits, but not its texts, have to fit in a task."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = number_rows(in_small_batches(turns).select("conv_id", "turn", "role", "text"), order, "place")
    judged = materialize(_judged(rows))
    blocks = (
        judged.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS))
        .agg(F.array_sort(F.collect_list(F.struct("place", F.concat("initial", "fault").alias("code")))).alias("codes"))
        .select("conv_id", F.col("codes")[0]["place"].alias("first"), F.array_join("codes.code", "").alias("turns"))
        .withColumn("ways", F.pandas_udf(_align, _WAYS)("turns"))
    )
    chosen = materialize(
        blocks.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("first", "turns", "ways"))).alias("blocks"))
        .select("conv_id", F.col("blocks")[0]["first"].alias("first"), F.pandas_udf(_choose, _CHOICE)("blocks").alias("choice"))
        .select("conv_id", "first", "choice.*")
    )
    edits = chosen.select("conv_id", "first", F.posexplode("repaired").alias("turn", "edit")).select(
        "conv_id", "turn", (F.col("first") + F.col("edit.source")).alias("source"), F.col("edit.role").alias("new_role")
    )
    texts = rows.select("place", "role", "text")
    repaired = (
        edits.where("source IS NOT NULL")
        .join(texts, F.col("source") == F.col("place"))
        .select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), "text")
        .unionByName(edits.where("source IS NULL").select("conv_id", "turn", F.col("new_role").alias("role"), F.lit("").alias("text")))
    )
    return _fault_counts(judged).join(
        chosen.select(F.col("conv_id").alias("of_conv"), "illegal", "cost", "audit"), F.col("conv_id").eqNullSafe(F.col("of_conv"))
    ).drop("of_conv"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256): digest of each conversation's ``role:text`` lines in order of turn.

    A digest has to read its lines in order, so one task takes a whole conversation, but
    it holds no more than a batch of it."""
    lines = turns.select("conv_id", "turn", F.concat_ws(":", "role", "text").alias("line"))
    ordered = in_small_batches(lines).repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.select("conv_id", "line").mapInPandas(_digest, "conv_id long, sha256 string")
