"""Repairs the turn order of chat conversations with the fewest and mildest edits.

A repaired conversation may begin with a system turn; user and assistant turns follow in
alternation, from a user's to an assistant's.  Rows can be kept (K), given the role user or
assistant (R), deleted (D), and empty turns can be inserted (I).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import SPACES
from orderlake.operators.snapshots import stage_table

#: Cost of giving a row another role, of deleting it, of inserting a turn, and of keeping a row
#: whose text is cut off.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What may follow: nothing yet, a system turn, a user turn, an assistant turn.
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
#: Rows between two places whose distances to the end are settled first.  It keeps the time for
#: long conversations in proportion to their length.
STRETCH = 32


def cheapest_edits(roles: str, faults: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits and resulting turns of the cheapest repair; of equals the first by letters.

    ``roles`` and ``faults`` have one letter per row: the role's initial, and b(lank),
    d(uplicate), t(runcated) or a dot.  A turn is its row (None if inserted) and its new role
    (None if kept).

    This is a shortest path through places (row, last role), found by an auction.  Every place
    has a price, which never exceeds its distance to the end.  A path grows from its last place
    to the neighbour that is cheapest by price.  If even that one costs more than the place's
    own price, the price is raised and the path gives the place up again.  Once the path meets
    a settled place, all prices along it are true distances.  An edit is part of a cheapest
    repair exactly if it costs the difference of the prices at its ends.
    """
    rows = len(roles)
    end = (rows + 1, 0)
    price = [[0] * 4 for _ in range(rows + 2)]
    settled = {end}

    def edits(place: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Letter, cost and next place of every edit, in letter order."""
        row, last = place
        after = FOLLOWING[last]
        if row < rows:
            yield "D", DELETE, (row + 1, last)
        yield from (("I", INSERT, (row, to)) for role, to in after.items() if role in NAMES)
        if row == rows:
            if last in COMPLETE:
                yield "", 0, end
        elif faults[row] not in "bd":
            cut = TRUNCATED * (faults[row] == "t")
            if roles[row] in after:
                yield "K", cut, (row + 1, after[roles[row]])
            yield from (("R", REROLE + cut, (row + 1, to)) for role, to in after.items() if role in NAMES)

    def settle(start: tuple[int, int]) -> None:
        path = [start]
        while path[-1] not in settled:
            row, last = path[-1]
            cost, to = min((cost + price[to[0]][to[1]], to) for _, cost, to in edits(path[-1]))
            if price[row][last] >= cost:
                path.append(to)
                continue
            price[row][last] = cost
            if len(path) > 1:
                path.pop()
        settled.update(path)

    for row in range(rows, 0, -STRETCH):
        for last in range(4):
            settle((row, last))
    place = (0, 0)
    settle(place)
    total, letters, turns = price[0][0], [], []
    while place != end:
        for letter, cost, to in edits(place):
            left = price[place[0]][place[1]] - cost
            if price[to[0]][to[1]] <= left:
                settle(to)
                if price[to[0]][to[1]] == left:
                    break
        if letter in ("K", "R", "I"):
            role = None if letter == "K" else NAMES[next(role for role, state in FOLLOWING[place[1]].items() if state == to[1])]
            turns.append((None if letter == "I" else place[0], role))
        letters.append(letter)
        place = to
    return total, "".join(letters), turns


def _repair(roles: Column, endings: Column, keys: Column) -> Column:
    """Faults, cost, edits and turns of each conversation.  Rows with an earlier row's key are duplicates."""
    @F.pandas_udf("faults STRING, cost BIGINT, audit STRING, turns ARRAY<STRUCT<row: INT, role: STRING>>")
    def of(roles: pd.Series, endings: pd.Series, keys: pd.Series) -> pd.DataFrame:
        found = []
        for initials, ends, own in zip(roles, endings, keys):
            seen: set[int] = set()
            faults = "".join("d" if key in seen and end != "b" else seen.add(key) or end for end, key in zip(ends, own))
            cost, audit, turns = cheapest_edits(initials, faults)
            found.append((faults, cost, audit, [{"row": row, "role": role} for row, role in turns]))
        return pd.DataFrame(found, columns=["faults", "cost", "audit", "turns"])

    return of(roles, endings, keys)


def _last(text: Column) -> Column:
    """The last character that is no white space; empty for a blank text."""
    return F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))


def repair_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation, and all turns after repair.

    The audit has one row per conversation: id, ``gaps`` (missing turn numbers), the rows that
    are ``blank``, ``duplicate`` (role and text occurred before) or ``truncated`` (no mark at
    the end), each row counted once, ``illegal`` (neighbours whose roles may not follow each
    other), and ``cost`` and ``audit``, the letters of the cheapest edits.  The turns are id,
    ``place`` (from 0), ``role`` and ``text``.

    Rows stand in the order of their turn, missing numbers first; rows of one turn follow by
    role and text hash.  Missing roles and texts count as empty, and rows without an id form
    a conversation.  Blank and duplicate rows are always deleted.  Only a few bytes per row
    meet in one task; texts stay where they are until the turns are read.
    """
    read = rows.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                       F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    last = _last(F.col("text"))
    fact = F.struct("turn", "role", F.xxhash64("role", "text").alias("key"),
                    F.when(last == "", "b").when(last.isin(*".!?"), ".").otherwise("t").alias("ending"))
    facts = read.groupBy("id").agg(F.sort_array(F.collect_list(fact)).alias("facts"))
    initials = F.transform("facts", lambda row: F.when(row["role"] == "", " ").otherwise(F.left(row["role"], F.lit(1))))
    repaired = stage_table(facts.select(
        "id", "facts", F.array_join(initials, "").alias("roles"),
        _repair(F.array_join(initials, ""), F.array_join(F.col("facts.ending"), ""), F.col("facts.key")).alias("repair")),
        "conversations")

    turns = F.filter("facts.turn", lambda turn: turn.isNotNull())
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda k: F.substring("roles", k, F.lit(2)))
    legal = F.filter(pairs, lambda pair: (F.length(pair) == 2) & ~pair.isin("su", "ua", "au"))
    audit = repaired.select(
        F.col("id").alias(id_column),
        F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns)), F.lit(0)).cast("bigint").alias("gaps"),
        *[(F.length("repair.faults") - F.length(F.replace("repair.faults", F.lit(letter)))).cast("bigint").alias(name)
          for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
        F.size(legal).cast("bigint").alias("illegal"), "repair.cost", "repair.audit")

    kept = repaired.select("id", "facts", F.posexplode("repair.turns").alias("place", "turn")).select(
        "id", "place", F.get("facts", F.col("turn.row")).alias("fact"), F.col("turn.role").alias("new_role"))
    placed = kept.select(F.col("id").alias("owner"), "place", "new_role", F.col("fact.role").alias("old_role"), "fact.key")
    texts = read.groupBy("id", F.xxhash64("role", "text").alias("text_key")).agg(F.min("text").alias("text"))
    spoken = placed.join(texts, F.col("owner").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")), "left")
    return audit, spoken.select(F.col("owner").alias(id_column), "place", F.coalesce("new_role", "old_role").alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
