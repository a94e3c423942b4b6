"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A conversation should be empty, or an optional system turn and then pairs of a user and an
assistant turn. The cheapest edits that lead there are found for all conversations at once:
each one is a short string of turn kinds, frequent neighbours in these strings are replaced by
grammar rules, and the costs of a rule are worked out once for every conversation that uses it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiprint.functions.running import running_totals
from wifiprint.llm.tables import WHITE_SPACE, saved

#: Grammar rules made in one pass over all conversations, and passes, at most. Turns that no rule
#: covers are worked out one by one, so these bounds never change a result.
RULES, PASSES = 256, 8

#: Costs of giving a turn to another speaker, of deleting one, of inserting an empty one, and of keeping a cut-off text.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

_FINE, _BLANK, _DUPLICATE, _TRUNCATED = range(4)
_ROLES = "sua"
_FIRST_KIND, _FIRST_RULE = 0x41, 0x100
_CHUNK = 4096  # turns gathered at a time

#: What may follow: (state, speaker) -> state. States: 0 nothing yet, 1 after the system turn, 2 after a user
#: turn, 3 after an assistant turn. A conversation may end in 0 and 3.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_ENDS = {0: (0, ""), 1: (2 * INSERT, "IJ"), 2: (INSERT, "J"), 3: (0, "")}
#: In edits, single letters that sort like the initials stand for them: J inserts and S reroles to an assistant turn.

#: Edits are kept as nested pairs of strings, so that rules share the text of the rules they are made of.
Rope = str | tuple
#: Cheapest edits from one state to another.
Costs = dict[tuple[int, int], tuple[int, Rope]]


def _letters(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        else:
            stack += (part[1], part[0])


def _better(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether edits ``a`` cost less than ``b``, or as much and come first in the alphabet. Of two
    equally dear ways to different states, neither begins with the other."""
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    both = zip(*(chain.from_iterable(_letters(x[1])) for x in (a, b)), strict=False)
    return next((x < y for x, y in both if x != y), False)


def _joined(first: Costs, second: Costs) -> Costs:
    """The min-plus product: cheapest edits of two stretches of turns, one after the other."""
    out: Costs = {}
    for (i, k), (cost, edits) in first.items():
        for j in range(4):
            if (k, j) in second:
                more = second[k, j]
                both = (cost + more[0], (edits, more[1]))
                if _better(both, out.get((i, j))):
                    out[i, j] = both
    return out


def _turn_costs(role: str, fault: int) -> Costs:
    """Cheapest edits of one turn, with insertions before it."""
    inserts: Costs = {(i, i): (0, "") for i in range(4)} | {(0, 2): (INSERT, "I"), (1, 2): (INSERT, "I"), (3, 2): (INSERT, "I")}
    inserts |= {(2, 3): (INSERT, "J"), (0, 3): (2 * INSERT, "IJ"), (1, 3): (2 * INSERT, "IJ")}
    own: Costs = {(i, i): (DELETE, "D") for i in range(4)}
    if fault in (_FINE, _TRUNCATED):
        kept = CUT_OFF if fault == _TRUNCATED else 0
        for (i, speaker), j in _NEXT.items():
            if speaker != "s":
                own[i, j] = (REROLE + kept, "R" if speaker == "u" else "S")
        for (i, speaker), j in _NEXT.items():
            if speaker == role:
                own[i, j] = (kept, "K")
    return _joined(inserts, own)


class Stretch:
    """What a conversation's total needs to know of some successive turns."""

    def __init__(self, costs: Costs, faults: tuple[int, ...], illegal: int, first: str, last: str):
        self.costs, self.faults, self.illegal, self.first, self.last = costs, faults, illegal, first, last

    def __add__(self, other: Stretch) -> Stretch:
        wrong = self.last + other.first not in ("su", "ua", "au")
        return Stretch(
            _joined(self.costs, other.costs),
            tuple(a + b for a, b in zip(self.faults, other.faults, strict=True)),
            self.illegal + other.illegal + wrong,
            self.first,
            other.last,
        )


def _kinds() -> dict[str, Stretch]:
    """Every kind of turn, by its letter: a speaker (or none of the three) and a fault."""
    out = {}
    for r, role in enumerate([*_ROLES, "?"]):
        for fault in range(4):
            seen = tuple(int(fault == f) for f in (_BLANK, _DUPLICATE, _TRUNCATED))
            out[chr(_FIRST_KIND + 4 * r + fault)] = Stretch(_turn_costs(role, fault), seen, 0, role, role)
    return out


def _replaced(texts: list[str], rules: list[str]) -> list[str]:
    """``texts`` with each rule's pair of letters replaced by the rule's own, in the order of the rules."""
    whole = "\n".join(texts)
    for i, pair in enumerate(rules):
        whole = whole.replace(pair, chr(_FIRST_RULE + i))
    return whole.split("\n")


def _pair_counts(rules: list[str]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = "\n".join(_replaced(batch.column(0).to_pylist(), rules))
            letter = np.frombuffer(whole.encode("utf-32-le"), np.uint32).astype(np.int64)
            inside = (letter[:-1] != 10) & (letter[1:] != 10)
            pair, times = np.unique((letter[:-1] << 32 | letter[1:])[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"])

    return count


def fit_grammar(kinds: DataFrame) -> list[str]:
    """Re-Pair rules for the strings in ``kinds``: pairs of letters that a new letter stands for.

    Each pass over all strings counts the pairs left by the rules so far and turns the most
    frequent ones into rules. At most ``RULES * PASSES`` rules reach the driver."""
    rules: list[str] = []
    for _ in range(PASSES):
        counts = kinds.mapInArrow(_pair_counts(rules), "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
        best = counts.where("times > 1").orderBy(F.desc("times"), "pair").limit(RULES).collect()
        rules += [chr(r.pair >> 32) + chr(r.pair & 0xFFFFFFFF) for r in best]
        if len(best) < RULES:
            break
    return rules


def _evaluating(rules: list[str]) -> Callable:
    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _kinds()
        for i, (a, b) in enumerate(rules):
            known[chr(_FIRST_RULE + i)] = known[a] + known[b]
        for batch in batches:
            rows = []
            for text in _replaced(batch.column("kinds").to_pylist(), rules):
                parts = [known[letter] for letter in text]
                while len(parts) > 1:  # in pairs, so that ropes stay shallow and are seldom compared
                    parts = [a + b for a, b in zip(parts[::2], parts[1::2], strict=False)] + parts[len(parts) & ~1 :]
                best = None
                for j, (more, edits) in _ENDS.items():
                    if (0, j) in parts[0].costs:
                        cost, own = parts[0].costs[0, j]
                        if _better((cost + more, (own, edits)), best):
                            best = (cost + more, (own, edits))
                rows.append((*parts[0].faults, parts[0].illegal, best[0], "".join(_letters(best[1]))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.string()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *_FOUND])

    return evaluate


_FOUND = ["blank", "duplicate", "truncated", "illegal", "cost", "edits"]


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: its place, the number of the turn that it comes from
    (null if inserted) and its new speaker, if any."""
    speaker = {"I": "user", "R": "user", "J": "assistant", "S": "assistant"}
    speakers = pa.array([speaker.get(chr(i)) for i in range(128)])
    for batch in batches:
        for i, edits in enumerate(batch.column("edits").to_pylist()):
            letter = np.frombuffer(edits.encode(), np.uint8)
            inserted = (letter == ord("I")) | (letter == ord("J"))
            number = np.cumsum(~inserted)
            left = np.flatnonzero(letter != ord("D"))
            for at in range(0, len(left), 1 << 16):
                some = left[at : at + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("conv_id").take(pa.array(np.full(len(some), i))),
                        pa.array(some + 1),
                        pa.array(number[some], mask=inserted[some]),
                        speakers.take(pa.array(letter[some])),
                    ],
                    ["conv_id", "place", "number", "speaker"],
                )


class Repairs:
    """The turns of a table of conversations in order, and the cheapest repairs of each conversation."""

    def __init__(self, turns: DataFrame):
        """``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

        Turns are taken by ``turn``, nulls first, then by role and text. Null roles and texts count as
        one space, a null ``conv_id`` as a conversation of its own. Equal rows are counted before
        they are sorted, and numbers are given over range partitions, so a conversation of any
        length is spread over many tasks. Only its string of turn kinds, one letter a turn, is
        brought together, as its edits are in the result."""
        blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
        rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
        single = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("times"))
        order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
        self.turns = saved(running_totals(single, ["conv_id"], order, {"last": F.col("times")}), "ordered_turns")
        self.found = saved(self._found(), "conversation_repairs")

    def _kinds(self) -> DataFrame:
        """Per conversation, the kinds of its turns as a string."""
        content = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"))
        core = F.btrim("text", F.lit(WHITE_SPACE))
        fault = (
            F.when(core == "", _BLANK).when(F.right(core, F.lit(1)).isin(".", "!", "?"), _FINE).otherwise(_TRUNCATED)
        )
        role = F.lit(len(_ROLES))
        for i, initial in enumerate(_ROLES):
            role = F.when(F.startswith("role", F.lit(initial)), i).otherwise(role)
        each = self.turns.select(
            "conv_id", "last", "times", content.alias("content"), role.alias("role"), fault.alias("fault"), F.lit(0).alias("first")
        )
        # The first turn with a content is marked by grouping again, not by a join, since one content may have most rows.
        first = each.groupBy("conv_id", "content").agg(F.min("last").alias("last")).select(
            "conv_id", "last", F.lit(1).alias("first")
        )
        marked = each.drop("content").unionByName(first, allowMissingColumns=True).groupBy("conv_id", "last").agg(
            *(F.max(c).alias(c) for c in ("times", "role", "fault", "first"))
        )
        kind = lambda f: F.chr(F.lit(_FIRST_KIND) + 4 * F.col("role") + f)
        again = kind(F.when(F.col("fault") == _BLANK, _BLANK).otherwise(_DUPLICATE))
        letters = F.concat(
            F.when(F.col("first") == 1, kind(F.col("fault"))).otherwise(again), F.repeat(again, (F.col("times") - 1).cast("int"))
        )
        joined = lambda at: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(at, "kinds"))), lambda x: x["kinds"]), "")
        chunks = marked.select("conv_id", "last", F.floor(F.col("last") / _CHUNK).alias("chunk"), letters.alias("kinds"))
        return chunks.groupBy("conv_id", "chunk").agg(joined("last").alias("kinds")).groupBy("conv_id").agg(joined("chunk").alias("kinds"))

    def _found(self) -> DataFrame:
        kinds = saved(self._kinds(), "turn_kinds")
        conv = self.turns.schema["conv_id"].dataType.simpleString()
        numbers = ", ".join(f"{c} long" for c in _FOUND[:-1])
        found = kinds.mapInArrow(_evaluating(fit_grammar(kinds.select("kinds"))), f"conv_id {conv}, {numbers}, edits string")
        missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
        gaps = self.turns.select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
        return found.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    def report(self) -> DataFrame:
        """Per conversation: missing turn numbers (``gaps``), turns that are ``blank``, ``duplicate`` or
        ``truncated``, neighbours that are no legal order of speakers (``illegal``), the ``cost`` of its
        edits and their initials (``audit``: Keep, Rerole, Delete, Insert)."""
        audit = F.translate("edits", "JS", "IR").alias("audit")
        return self.found.select("conv_id", "gaps", *_FOUND[:-1], audit)

    def repaired(self) -> DataFrame:
        """The repaired conversations: ``conv_id``, ``place`` (the order of their turns), ``role`` and ``text``."""
        conv = self.turns.schema["conv_id"].dataType.simpleString()
        edited = saved(
            self.found.select("conv_id", "edits").mapInArrow(_edited, f"conv_id {conv}, place long, number long, speaker string"),
            "edited_turns",
        )
        turns = self.turns.select(F.col("conv_id").alias("of"), (F.col("last") - F.col("times") + 1).alias("at"), "role", "text")
        same: Column = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("number") == F.col("at"))
        kept = edited.where("number is not null").join(turns, same)
        kept = kept.select("conv_id", "place", F.coalesce("speaker", "role").alias("role"), "text")
        return kept.unionByName(edited.where("number is null").select("conv_id", "place", F.col("speaker").alias("role"), F.lit("").alias("text")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, done = None, None, []

    def flushed() -> pa.RecordBatch:
        ids, sums = zip(*done, strict=True)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums)], ["conv_id", "sha256"])

    for batch in batches:
        kind = batch.column("conv_id").type
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if len(done) > 10_000:
            yield flushed()
    if digest is not None:
        done.append((current, digest.hexdigest()))
        yield flushed()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in the order of ``place``, joined by newlines.

    The hash must see a conversation from start to end, so one task reads it, a batch at a time."""
    conv = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_digests, f"conv_id {conv}, sha256 string")
