"""Repair of conversations: the cheapest edits that give one an order of roles a chat model can learn from.

A sound conversation may open with a system turn, followed by pairs of a user and an
assistant turn. Blank turns and turns that repeat an earlier one must go. Edits and costs:
keep a turn (K, 0), give it another role (R, 1), delete it (D, 2), insert an empty user or
assistant turn (I, 5). A turn that breaks off in the middle of a sentence costs 5 more,
unless it is deleted. The audit of a conversation names its edits in order; among the
cheapest ones, the audit that comes first in ASCII order is taken.

1. From the end of a conversation back to its start, each place and each last role so far
   get the least cost of what is still to come.
2. The edits that keep to this cost link the places to a graph. They are ranked by the first
   letter of the audits that they begin, then by 2, 4, 8 letters and so on: an edit's rank and
   that of the edit half way ahead give the rank for twice the length.
3. The same pointers ahead, doubled each time, lay out the whole path from the best first edit.

Conversations are planned many at a time. Texts take no part in planning and are joined to
the edits afterwards, turn by turn, so a very long conversation costs one task some hundred
bytes a turn, never its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
EDITS = "DIKR"                        # in ASCII order
NEVER = 1 << 40                       # no way on

# What has been said last: nothing, the system turn, a user turn, an assistant turn.
STATES = 4
SPOKEN = np.array([2, 2, 3, 2])       # the state after the only other role that may follow
KEPT = np.array([[-1, -1, -1, -1],    # the state after a turn of another role, a system, user or assistant turn
                 [1, -1, -1, -1],
                 [2, 2, -1, 2],
                 [-1, -1, 3, -1]])
CLOSED = np.array([0, INSERT * 2, INSERT, 0])    # cost of closing the last pair
ROLES = np.array([None, "system", "user", "assistant"], object)


def costs_ahead(roles: np.ndarray, faults: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Least cost from each place and state to the end; conversation k has one place more than turns."""
    sizes = np.diff(first)
    last = first[1:] + np.arange(len(sizes))
    ahead = np.empty((len(roles) + len(sizes), STATES), np.int64)
    ahead[last] = CLOSED
    for back in range(1, int(sizes.max(initial=0)) + 1):
        open_ = np.flatnonzero(sizes >= back)
        at, turn = last[open_] - back, first[1:][open_] - back
        rest, extra = ahead[at + 1], (TRUNCATED * (faults[turn] == 1))[:, None]
        following = KEPT[roles[turn]]
        keep = np.where(following < 0, NEVER, extra + np.take_along_axis(rest, following % STATES, axis=1))
        spoken = np.minimum(keep, extra + REROLE + rest[:, SPOKEN])
        best = np.minimum(DELETE + rest, np.where(faults[turn][:, None] == 2, NEVER, spoken))
        for _ in range(2):
            best = np.minimum(best, INSERT + best[:, SPOKEN])
        ahead[at] = best
    return ahead


def cheapest_edits(roles: np.ndarray, faults: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cost of each conversation, and of each edit its conversation, letter (index in EDITS), turn and state after it.

    ``roles``: 0 other, 1 system, 2 user, 3 assistant; ``faults``: 1 truncated, 2 must go. Conversation k
    has the turns from first[k] to first[k + 1]. Edits come in order.
    """
    ahead = costs_ahead(roles, faults, first)
    sizes = np.diff(first)
    places, begin = len(ahead), first[:-1] + np.arange(len(sizes))
    within = np.ones(places, bool)
    within[begin + sizes] = False
    turn_of = np.cumsum(within) - within
    role, fault = (x[np.minimum(turn_of, len(x) - 1)] for x in (roles, faults))
    # Heads and costs of the edits D, I, K and R from every place and state.
    state, place = np.arange(STATES)[None], np.arange(places)[:, None]
    extra, stays, kept = TRUNCATED * (fault == 1)[:, None], (within & (fault < 2))[:, None], KEPT[role]
    arcs = [(place + 1, state, DELETE, within[:, None]), (place, SPOKEN, INSERT, True),
            (place + 1, kept % STATES, extra, stays & (kept >= 0)), (place + 1, SPOKEN, extra + REROLE, stays)]
    heads = np.stack([np.broadcast_to(np.minimum(p, places - 1) * STATES + s, ahead.shape) for p, s, _, _ in arcs], axis=-1)
    optimal = np.stack([ok & (ahead == cost + ahead.ravel()[heads[..., k]]) for k, (_, _, cost, ok) in enumerate(arcs)], axis=-1)
    tail, letter = np.nonzero(optimal.reshape(-1, len(EDITS)))
    head = heads.reshape(-1, len(EDITS))[tail, letter]

    # The edits are numbered from 1; 0 is the end, which follows itself. No two edits from one place and
    # state share a letter, so the one with the first letter goes on with the best audit.
    following = np.zeros(places * STATES, np.int64)
    following[tail[::-1]] = np.arange(len(tail), 0, -1)
    ranks, pointers = np.append(0, letter + 1), [np.append(0, following[head])]
    while pointers[-1].any():
        ranks = np.unique(ranks * (len(ranks) + len(EDITS)) + ranks[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    ranked = np.lexsort((ranks[1:], tail))
    path = ranked[np.searchsorted(tail[ranked], begin * STATES)][:, None] + 1
    for pointer in pointers:
        path = np.concatenate([path, pointer[path]], axis=1)
    conversation, step = np.nonzero(path)
    edit = path[conversation, step] - 1
    return ahead[begin, 0], conversation, letter[edit], turn_of[tail[edit] // STATES], head[edit] % STATES


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroups sorted turns so that no conversation is split; each starts at position 1."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["position"].to_numpy() == 1)
        if len(starts) and (held or starts[-1]):
            yield pa.concat_batches([*held, batch.slice(0, starts[-1])])
            held = []
        held.append(batch.slice(starts[-1] if len(starts) else 0))
    if held:
        yield pa.concat_batches(held)


def planned(turns: DataFrame) -> DataFrame:
    """Per conversation its cost, audit and edits, from turns with position, role_code and fault_code."""
    edit_type = pa.struct([("edit", pa.string()), ("position", pa.int32()), ("new_role", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_conversations(batches):
            if not len(batch):
                continue
            first = np.append(np.flatnonzero(batch["position"].to_numpy() == 1), len(batch))
            roles, faults = batch["role_code"].to_numpy(), batch["fault_code"].to_numpy()
            sizes = np.diff(first)
            # Conversations of about the same length together, as their paths are laid out side by side.
            for width in np.unique(np.log2(sizes).astype(int)):
                chosen = np.flatnonzero(np.log2(sizes).astype(int) == width)
                own = np.concatenate([[0], np.cumsum(sizes[chosen])])
                rows = np.repeat(first[chosen] - own[:-1], sizes[chosen]) + np.arange(own[-1])
                cost, of, letter, turn, state = cheapest_edits(roles[rows], faults[rows], own)
                ends = np.searchsorted(of, np.arange(len(chosen) + 1)).astype(np.int32)
                names = np.frombuffer(EDITS.encode(), np.uint8)[letter].tobytes().decode()
                edits = pa.StructArray.from_arrays([
                    pa.array(list(names), pa.string()),
                    pa.array((turn - own[of] + 1).astype(np.int32), mask=letter == EDITS.index("I")),
                    pa.array(np.where((letter == EDITS.index("I")) | (letter == EDITS.index("R")), ROLES[state], None),
                             pa.string())], fields=list(edit_type))
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"].take(pa.array(first[chosen])), pa.array(cost),
                     pa.array([names[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends), edits)], ["conv_id", "cost", "audit", "edits"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "position", "role_code", "fault_code").repartition("conv_id").sortWithinPartitions(
        "conv_id", "position").mapInArrow(run, f"conv_id {kind}, cost long, audit string, "
                                               "edits array<struct<edit:string,position:int,new_role:string>>")


def examined(turns: DataFrame) -> DataFrame:
    """The turns of each conversation numbered in order, with the first fault of each."""
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    initial, trimmed = F.left("role", F.lit(1)), F.rtrim("text", F.lit(SPACES))
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.select("*", F.row_number().over(in_order).alias("position"), F.lag("turn").over(in_order).alias("turn_before"),
                       F.lag(initial).over(in_order).alias("initial_before"))
    fault = F.when(trimmed == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(
        ~F.right(trimmed, F.lit(1)).isin(*".!?"), "truncated")
    return rows.withColumn("fault", fault).select(
        "conv_id", "turn", "role", "text", "position", "fault",
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
        (F.col("initial_before").isNotNull() & ~F.concat("initial_before", initial).isin("su", "ua", "au")).alias("illegal"),
        F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0).alias("role_code"),
        F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNull(), 0).otherwise(2).alias("fault_code"))


def repaired_conversations(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and the repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The first table has, per
    conv_id, the numbers of missing turn numbers (``gaps``), of blank, duplicate and truncated turns and
    of neighbours whose roles may not follow each other (``illegal``), and the ``cost`` and ``audit`` of
    its repair. The second has conv_id, step (in order), role, text and edit.

    Turns count in the order of their numbers, those without one first, and equal numbers by role and
    text. A role or text that is null counts as one blank; a null conv_id is a conversation like others.
    Roles are told by their first letter, and kept turns keep their role's spelling.
    """
    rows = stored(spark, examined(turns), "examined-turns")
    plans = stored(spark, planned(rows), "conversation-edits")
    numbers = F.max("turn").cast("long") - F.min("turn").cast("long") + 1 - F.count_if("new_turn")
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS],
        F.count_if("illegal").alias("illegal"))
    conversations = faults.join(plans.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        *faults.columns, "cost", "audit")
    edits = plans.select(F.col("conv_id").alias("id"), F.posexplode("edits").alias("step", "e")).select(
        "id", "step", "e.edit", F.col("e.position").alias("place"), "e.new_role").where("edit <> 'D'")
    repaired = edits.join(rows, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("place") == F.col("position")), "left").select(
        F.col("id").alias("conv_id"), "step", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit")
    return conversations, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation the SHA-256 of its ``role:text`` lines, read in order without holding more than one batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv_id: pa.Scalar, digest: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv_id.as_py()], conv_id.type), pa.array([digest])],
                                              ["conv_id", "repaired_sha256"])

        current, digest = None, None
        for batch in batches:
            for conv_id, opens, line in zip(batch["conv_id"], batch["opens"].to_pylist(), batch["line"]):
                if opens:
                    if digest:
                        yield row(current, digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256(line.as_py().encode())
                else:
                    digest.update(b"\n" + line.as_py().encode())
        if digest:
            yield row(current, digest.hexdigest())

    kind = repaired.schema["conv_id"].dataType.simpleString()
    in_order = Window.partitionBy("conv_id").orderBy("step")
    lines = repaired.select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"),
                            (F.row_number().over(in_order) == 1).alias("opens"))
    return lines.sortWithinPartitions("conv_id", "step").select("conv_id", "opens", "line").mapInArrow(
        run, f"conv_id {kind}, repaired_sha256 string")


def conversation_report(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation, with the digest of its repaired lines."""
    conversations, repaired = repaired_conversations(spark, turns)
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "id")
    return conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *conversations.columns, F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
