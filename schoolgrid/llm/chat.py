"""Repair of the roles in conversations, and their rendering as chat training text.

A chat must follow an automaton: an optional system turn, then user and
assistant in turn, the assistant last.  Where the recorded roles don't, dynamic
programming finds the cheapest repair: merge a turn into the one before, give
it another role, or insert an empty turn.  A turn is never dropped.

The cost of a stretch of turns, for each state it can begin and end in, is a
small table, and the tables of neighbouring stretches combine.  So a
conversation may reach over many partitions, each of which handles its own part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolgrid.llm.texts import quoted
from schoolgrid.session import materialize

STATES = ["start", "system", "user", "assistant"]
NEXT = {"start": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}
LAST = "assistant"
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "developer": "system"}

MERGE, INSERT = 1, 3
# Cost to give a turn with the first role the second one; what isn't listed is impossible.
RELABEL = {("system", "user"): 2, ("user", "assistant"): 5, ("assistant", "user"): 5, ("", "user"): 1, ("", "assistant"): 1}
# Costs are counted in these units.  Below them, small weights that depend on the turn alone
# tell equally cheap repairs apart, so that the choice doesn't depend on the partitions.
UNIT = 1 << 40
NEVER = UNIT << 40

OPEN, CLOSE, JOIN = "<|im_start|>{}\n", "<|im_end|>\n", "\n\n"


def _paths() -> dict[tuple[int, int], list[str]]:
    """The empty turns to insert between a state and the next turn's role, as few as possible."""
    found = {}
    for begin in STATES:
        reached = [(role, []) for role in NEXT[begin]]
        for role, between in reached:
            if (key := (STATES.index(begin), STATES.index(role))) not in found:
                found[key] = between
                reached += [(after, [*between, role]) for after in NEXT[role]]
    return found


BETWEEN = _paths()
ENDING = [[*BETWEEN[s, STATES.index(LAST)], LAST] if STATES[s] != LAST else [] for s in range(len(STATES))]
END_COST = [INSERT * UNIT * len(e) for e in ENDING]


def _step_cost(before: int, role: str, after: int) -> int | None:
    """Cost for a recorded role to follow one state and lead to another; None if it can't."""
    relabel = 0 if role == STATES[after] else RELABEL.get((role, STATES[after]))
    if after == 0 or relabel is None:
        return None
    if before == after:
        return UNIT * (relabel + MERGE)
    return UNIT * (relabel + INSERT * len(BETWEEN[before, after])) if (before, after) in BETWEEN else None


STEPS = {role: [(a, b, c) for a in range(4) for b in range(4) if (c := _step_cost(a, role, b)) is not None]
         for role in ["", *STATES[1:]]}


def advance(cost: list[int], turns: list[tuple[str, int]]) -> tuple[list[int], list[list[int]]]:
    """Cheapest cost to reach each state after the turns, and for each turn the state before it on the way there.

    turns: the role ('' if unknown) and a number that breaks ties.
    """
    back = []
    for role, mark in turns:
        new, came = [NEVER] * 4, [0] * 4
        for a, b, c in STEPS[role]:
            total = cost[a] + c + (mark >> 8 * b & 0xFF)
            if total < new[b]:
                new[b], came[b] = total, a
        cost = new
        back.append(came)
    return cost, back


def states_along(back: list[list[int]], last: int) -> list[int]:
    """The state before the first turn and after every turn, for the way that ends in this state."""
    states = [last]
    for came in reversed(back):
        states.append(came[states[-1]])
    return states[::-1]


def _parts(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, bool, pd.DataFrame]]:
    """The conversations of a sorted partition, and whether each is the first and the last there."""
    held, first = [], True
    for frame in frames:
        for _, part in frame.groupby("conversation", sort=False, dropna=False):
            if held and not _same(held[-1]["conversation"].iloc[0], part["conversation"].iloc[0]):
                yield first, False, pd.concat(held)
                held, first = [], False
            held.append(part)
    if held:
        yield first, True, pd.concat(held)


def _same(a: object, b: object) -> bool:
    return a == b or (pd.isna(a) and pd.isna(b))


def _turns(part: pd.DataFrame) -> list[tuple[str, int]]:
    return list(zip(part["known_role"], part["mark"].astype(int)))


def _edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost tables of the conversations that may go on in a neighbouring partition."""
    for first, last, part in _parts(frames):
        if first or last:
            turns = _turns(part)
            table = [advance([0 if s == begin else NEVER for s in range(4)], turns)[0] for begin in range(4)]
            yield pd.DataFrame({"partition": part["partition"].iloc[:1].to_numpy(), "first": first, "last": last,
                                "conversation": part["conversation"].iloc[:1].to_numpy(), "costs": json.dumps(table)})


def _join_edges(edges: list) -> dict[tuple[int, bool], tuple[int, int | None]]:
    """State before and after each part of the conversations that reach over partitions.

    Keys: partition, and whether the part is the first there.  The state after
    a conversation's last part is None.
    """
    chains: list[list] = []
    for e in sorted(edges, key=lambda e: (e.partition, not e.first)):
        if e.first and chains and chains[-1][-1].last and chains[-1][-1].conversation == e.conversation:
            chains[-1].append(e)
        else:
            chains.append([e])
    states = {}
    for chain in chains:
        if len(chain) == 1:
            continue
        costs, tables = [[0, NEVER, NEVER, NEVER]], [json.loads(e.costs) for e in chain]
        for table in tables:
            costs.append([min(costs[-1][a] + table[a][b] for a in range(4)) for b in range(4)])
        after = min(range(4), key=lambda s: costs[-1][s] + END_COST[s])
        for k in range(len(chain) - 1, -1, -1):
            before = min(range(4), key=lambda s: costs[k][s] + tables[k][s][after])
            states[chain[k].partition, chain[k].first] = before, None if k == len(chain) - 1 else after
            after = before
    return states


def repair_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repair the roles of all conversations at least cost and render them; one row per recorded turn.

    Columns: conv_id, turn, role (as recorded), new_role, merged (into the turn
    before), inserted (roles of the empty turns put before it, and at the end
    of a conversation also after it), seq (rises in the order of the
    conversation), and rendered.  The rendered strings of a conversation joined
    by seq are its training text.

    Turns are ordered by turn number, nulls last, then by a hash of role and
    text; repeated rows are turns of their own.  Roles are compared in lower
    case without outer spaces; null and unknown ones fit either speaker.  A null
    text counts as empty, and marks of the template inside a text are broken up
    by a space.  Rows without conv_id form one conversation.  Other columns are
    not read.
    """
    cleaned = F.lower(F.trim(F.coalesce(F.col(quoted(role)), F.lit(""))))
    known = F.coalesce(*[F.when(cleaned == a, r) for a, r in ALIASES.items()], F.when(cleaned.isin(STATES[1:]), cleaned), F.lit(""))
    rows = turns.select(
        F.col(quoted(conv_id)).cast("string").alias("conversation"), F.col(quoted(turn)).alias("turn"), F.col(quoted(role)).alias("role"),
        F.regexp_replace(F.coalesce(F.col(quoted(text)), F.lit("")), r"<\|im_", "<| im_").alias("text"), known.alias("known_role"),
        F.xxhash64(quoted(turn), quoted(role), quoted(text)).bitwiseAND(0xFFFFFFFF).alias("mark"),
        F.monotonically_increasing_id().alias("place"))
    order = [F.col("conversation").asc(), F.col("turn").asc_nulls_last(), F.col("mark").asc(), F.col("place").asc()]
    # The partition is a column, since one task may handle several of them.
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("partition", F.spark_partition_id()))
    # At most two rows per partition come to the driver.
    states = _join_edges(rows.select("conversation", "known_role", "mark", "partition").mapInPandas(
        _edges, "partition int, first boolean, last boolean, conversation string, costs string").collect())

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = 0
        for first, last, part in _parts(frames):
            partition = int(part["partition"].iloc[0])
            before, after = states.get((partition, first), (0, None)) if first or last else (0, None)
            cost, back = advance([0 if s == before else NEVER for s in range(4)], _turns(part))
            end = min(range(4), key=lambda s: cost[s] + END_COST[s]) if after is None else after
            way = states_along(back, end)
            merged = [a == b for a, b in zip(way, way[1:])]
            inserted = [[] if m else [*BETWEEN[a, b]] for m, a, b in zip(merged, way, way[1:])]
            rendered = []
            for a, b, m, more, t in zip(way, way[1:], merged, inserted, part["text"]):
                close = CLOSE if a else ""
                rendered.append(JOIN + t if m else close + "".join(OPEN.format(r) + CLOSE for r in more) + OPEN.format(STATES[b]) + t)
            if after is None:
                rendered[-1] += CLOSE + "".join(OPEN.format(r) + CLOSE for r in ENDING[end])
                inserted[-1] += ENDING[end]
            yield part[["conversation", "turn", "role"]].assign(
                new_role=[STATES[s] for s in way[1:]], merged=merged, inserted=inserted,
                seq=range((partition << 33) + done, (partition << 33) + done + len(part)), rendered=rendered)
            done += len(part)

    kinds = dict(rows.dtypes)
    rendered = rows.mapInPandas(render, f"conversation string, turn {kinds['turn']}, role {kinds['role']}, new_role string, "
                            "merged boolean, inserted array<string>, seq long, rendered string")
    own_type = turns.select(quoted(conv_id)).schema[0].dataType
    return rendered.select(F.col("conversation").cast(own_type).alias("conv_id"), *rendered.columns[1:])
