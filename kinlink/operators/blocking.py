"""Blocking: generate the candidate pairs of records that share a key.

A rule gives each eligible record one or more keys; records that share a key pair up, the
smaller id first in text order, and a pair predicate may then drop pairs. Each rule is one
inner equi self-join with an optional theta residual, never a cross product.

Skew. One key may hold a large share of all rows (a placeholder SSN, a common name). Its
pairs are quadratic and must all be produced, so the work of a large key is split into tiles:
a key with ``n > tile_rows`` rows is cut into ``s = ceil(n / tile_rows)`` chunks by a hash of
the record id, and the join runs on (key, lower chunk, upper chunk). Every tile then holds at
most ``2 * tile_rows`` rows, every pair of the key lies in exactly one tile, and the tiles of
one key spread over many tasks. Every key above ``tile_rows`` is split, however many there are;
Spark chooses how to join the keyed rows with the sizes of the large keys.

A rule that only compares keys can give far more pairs than there are records. When it runs by itself,
its pairs leave the join as they are: only pairs that may come up twice are shuffled to remove repeats.
When several rules run together, the same goes for the few of them whose keys give the most pairs: all
rows carry these keys, and two rows that share one are not paired again by another rule. Whatever is told
of these pairs (the rules that they meet, the distances of their fields) is worked out where the join finds
them, from both records; only the other pairs are shuffled for it.

Rules that only keep pairs with close fields do not need all pairs of a large key. When such a rule
runs by itself, its largest keys are searched by the values of the fields instead.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.functions.distance import edit_within, letters, letters_within
from kinlink.operators.close_pairs import close_join
from kinlink.sources.staging import stage

Side = Callable[[str], Column]

TILE_ROWS = 1024
# Keys with more rows than this many tiles hold are worth searching by close fields; below, comparing
# all pairs takes less time. Both ways find the same pairs.
SEARCHED_TILES = 16
# So many keys are carried along when several rules run together. Each makes every row a little longer.
CARRIED_KEYS = 3
# Sets of rules are kept as the bits of numbers, so many in each.
MET_BITS = 62
# A rule that names the field "first_name_letters" gets the letters of first_name, made once per record.
LETTERS = "_letters"


@dataclass(frozen=True)
class BlockingRule:
    """A blocking rule as data.

    name:      the value written in the ``blocker`` column.
    key:       a function giving one key per row (a string Column; NULL means not eligible).
    keys:      instead of ``key``, a function giving an array of keys per row.
    fields:    the raw columns the pair predicate and the row filter read, and ``<column>_letters``
               for those that it compares with ``near``.
    predicate: a function of the two sides (``a("ssn")``, ``b("ssn")``) giving a boolean Column.
    eligible:  an optional row filter, a function of one side (``s("first_name").isNotNull()``).
    key_name:  names the key definition; rules with the same key_name and key share one join
               when several rules run together.
    close:     fields, the most telling first, that the predicate wants within a number of edits
               or missing on one side: ``(("ssn", 2), ("last_name", 2))``.
    """

    name: str
    key: Callable[[], Column] | None = None
    keys: Callable[[], Column] | None = None
    fields: tuple[str, ...] = field(default_factory=tuple)
    predicate: Callable[[Side, Side], Column] | None = None
    eligible: Callable[[Side], Column] | None = None
    key_name: str | None = None
    close: tuple[tuple[str, int], ...] = ()

    def __post_init__(self) -> None:
        if (self.key is None) == (self.keys is None):
            raise ValueError(f"rule {self.name!r} needs exactly one of key or keys")


def near(a: Side, b: Side, name: str, k: int) -> Column:
    """``edit_within`` for the column ``name`` of both sides; pairs with too few letters in common fail at once."""
    return letters_within(a(name + LETTERS), b(name + LETTERS), k) & edit_within(a(name), b(name), k)


def _with_letters(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the ``<column>_letters`` among ``fields``."""
    missing = [f for f in fields if f.endswith(LETTERS) and f not in records.columns]
    return records.withColumns({f: letters(F.col(f.removesuffix(LETTERS))) for f in missing}) if missing else records


def keyed_rows(records: DataFrame, rule: BlockingRule, id_col: str = "record_id") -> DataFrame:
    """(k, id, fields...) for every eligible row and each of its distinct keys; repeats kept."""
    return _keyed(_with_letters(records, rule.fields), [rule], rule.fields, id_col)


def _keyed(records: DataFrame, rules: Sequence[BlockingRule], fields: Sequence[str], id_col: str) -> DataFrame:
    """Keyed rows of a group of rules sharing one key definition (the first rule's)."""
    first = rules[0]
    df = records
    if all(r.eligible is not None for r in rules):
        cond = None
        for r in rules:
            c = r.eligible(F.col)
            cond = c if cond is None else cond | c
        df = df.where(cond)
    extra = [F.col(f) for f in fields]
    if first.keys is not None:
        keys = F.array_distinct(F.array_compact(first.keys()))
        df = df.select(F.explode(keys).alias("k"), F.col(id_col).alias("id"), *extra)
    else:
        df = df.select(first.key().alias("k"), F.col(id_col).alias("id"), *extra)
    return df.where(F.col("k").isNotNull() & F.col("id").isNotNull())


def _tiled(keyed: DataFrame, tile_rows: int, staged: bool = False) -> DataFrame:
    """Adds (lo, hi, c): the tiles each row joins and the row's chunk, per (g, k) group.

    With ``staged``, the large keys are found beforehand. If they are few, as Spark then knows, the rows
    need no shuffle to learn of them.
    """
    sizes = keyed.groupBy("g", "k").agg(F.count(F.lit(1)).alias("n"))
    hot = sizes.where(F.col("n") > tile_rows).select(
        "g", "k", F.ceil(F.col("n") / F.lit(tile_rows)).cast("int").alias("s")
    )
    hot = stage(hot, "large_keys") if staged else hot
    t = keyed.join(hot, ["g", "k"], "left").withColumn("s", F.coalesce("s", F.lit(1)))
    t = t.withColumn("c", F.when(F.col("s") == 1, F.lit(0)).otherwise(
        F.pmod(F.xxhash64("id"), F.col("s")).cast("int")))
    j = F.explode(F.sequence(F.lit(0), F.col("s") - 1)).alias("j")
    t = t.select("*", j)
    return t.select(
        "*",
        F.least("c", "j").alias("lo"),
        F.greatest("c", "j").alias("hi"),
    ).drop("s", "j")


def _same_tile(a: Side, b: Side) -> Column:
    """Whether two rows of ``_tiled`` pair up in this tile, the smaller id first."""
    same = [a(c) == b(c) for c in ("g", "k", "lo", "hi")]
    return functools.reduce(Column.__and__, same) & (a("id") < b("id")) & ((a("c") != b("c")) | (a("lo") == a("hi")))


def _groups(rules: Sequence[BlockingRule]) -> list[list[BlockingRule]]:
    """Rules that share a key definition run as one group."""
    groups: dict[str, list[BlockingRule]] = {}
    for r in rules:
        groups.setdefault(r.key_name or f"rule:{r.name}", []).append(r)
    return list(groups.values())


def _group_predicate(group: Sequence[BlockingRule], a: Side, b: Side) -> Column | None:
    """A pair of the group qualifies when it qualifies for any of its rules."""
    out = None
    for r in group:
        term = F.lit(True) if r.predicate is None else r.predicate(a, b)
        if r.eligible is not None:
            term = r.eligible(a) & r.eligible(b) & term
        if r.predicate is None and r.eligible is None:
            return None
        out = term if out is None else out | term
    return out


def _eligible(group: Sequence[BlockingRule], side: Side) -> Column | None:
    """Whether a row may pair under any rule of the group; None when every row may."""
    if any(r.eligible is None for r in group):
        return None
    return functools.reduce(Column.__or__, [r.eligible(side) for r in group])


def _keyed_groups(
    records: DataFrame, groups: Sequence[Sequence[BlockingRule]], id_col: str, repeats: bool = False
) -> DataFrame:
    """(g, k, id, fields...): the distinct keyed rows of all groups, with a group number ``g``.

    With ``repeats``, rows of the same id may be alike.

    Groups with one key per row are read off the records in a single scan, one row for each key. One
    group alone is read plainly, so that its filters reach the scan.
    """
    together = sum(group[0].keys is None for group in groups) > 1
    fields = sorted({f for group in groups for r in group for f in r.fields})
    records = _with_letters(records, fields)
    kinds = {f: records.schema[f].dataType for f in fields}
    parts, cells = [], []
    for g, group in enumerate(groups):
        used = {f for r in group for f in r.fields}
        own = [F.col(f) if f in used else F.lit(None).cast(kinds[f]).alias(f) for f in fields]
        if group[0].keys is None and together:
            key, allowed = group[0].key(), _eligible(group, F.col)
            cells.append([F.lit(g), key if allowed is None else F.when(allowed, key), *own])
        else:
            parts.append(_keyed(records, group, sorted(used), id_col).select(F.lit(g).alias("g"), "k", "id", *own))
    if cells:
        rows = F.stack(F.lit(len(cells)), *[c for row in cells for c in row]).alias("g", "k", *fields)
        rows = records.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), rows)
        parts.append(rows.where("k IS NOT NULL").select("g", "k", "id", *fields))
    rows = functools.reduce(DataFrame.union, parts)
    return rows if repeats else rows.dropDuplicates()


def _side(name: str) -> Side:
    return lambda f: F.col(f"{name}.{f}")


def _qualifying(cond: Column, groups: Sequence[Sequence[BlockingRule]], a: Side, b: Side) -> Column:
    """``cond``, and for groups that have predicates or filters, that the pair meets one of them."""
    preds = [(g, _group_predicate(group, a, b)) for g, group in enumerate(groups)]
    choice = None
    for g, p in preds:
        if p is not None:
            choice = F.when(a("g") == g, p) if choice is None else choice.when(a("g") == g, p)
    return cond if choice is None else cond & F.coalesce(choice.otherwise(F.lit(True)), F.lit(False))


def _pair_join(records, rules, id_col, tile_rows, without=None, split=False, staged=False):
    """The tiled self-join of one or more rules: (joined rows, groups, left side, right side).

    Keys ``k`` of the table ``without`` are left out. With ``split``, the joined rows come in two tables:
    those that are the only ones of their pair and group, and those that may not be. With ``staged``, for
    distinct records, the keyed rows are written once, many for each record, and then shuffled only once.
    """
    groups = _groups(rules)
    keyed = _keyed_groups(records, groups, id_col, repeats=staged)
    if staged:
        keyed = stage(keyed, "keyed_rows")
    if without is not None:
        keyed = keyed.join(without, "k", "left_anti")
    if split:
        keyed = _with_again(keyed, records, groups, id_col)
    t = _tiled(keyed, tile_rows, staged)
    a, b = _side("l"), _side("r")
    cond = _same_tile(a, b)
    if not split:
        return t.alias("l").join(t.alias("r"), _qualifying(cond, groups, a, b), "inner"), groups, a, b
    # The condition needs both sides, so that both joins read the same shuffled rows.
    parts = [cond & (a("again") + b("again") == 0), cond & (a("again") + b("again") > 0)]
    return [t.alias("l").join(t.alias("r"), _qualifying(part, groups, a, b), "inner") for part in parts], groups, a, b


def _with_again(keyed: DataFrame, records: DataFrame, groups: Sequence[Sequence[BlockingRule]], id_col: str) -> DataFrame:
    """Add ``again``: 1 for rows that may meet the same id twice in a group, by several keys or rows; else 0."""
    several = records.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("n")).where("n > 1")
    several = stage(several.select("id", F.lit(1).alias("several")), "repeated_ids")
    many_keys = F.col("g").isin([g for g, group in enumerate(groups) if group[0].keys is not None])
    again = F.when(many_keys, 1).otherwise(F.coalesce("several", F.lit(0)))
    return keyed.join(several, "id", "left").withColumn("again", again).drop("several")


def _searched_pairs(records: DataFrame, rule: BlockingRule, id_col: str, tile_rows: int) -> DataFrame:
    """(id1, id2) of a rule with ``close`` fields: its largest keys are searched by those."""
    keyed = _keyed_groups(records, [[rule]], id_col)
    sizes = keyed.groupBy("k").agg(F.count("*").alias("n"))
    large = stage(sizes.where(F.col("n") > SEARCHED_TILES * tile_rows).select("k"), "large_keys")
    some = not large.isEmpty()
    joined, groups, a, b = _pair_join(records, [rule], id_col, tile_rows, large if some else None)
    pairs = joined.select(a("id").alias("id1"), b("id").alias("id2"))
    if not some:
        return pairs
    rows = stage(keyed.join(large, "k", "left_semi"), "large_blocks")
    found = close_join(rows, rule.close, _qualifying(F.lit(True), groups, a, b), tile_rows)
    return pairs.union(found.select(a("id"), b("id")))


def _pairs_by_key(records: DataFrame, rule: BlockingRule, id_col: str, tile_rows: int) -> DataFrame:
    """Distinct (id1, id2) of a rule with one key per row and no conditions.

    A pair comes up twice only if both ids have several keys, so several rows. Pairs of two such ids are
    formed apart from the others, and only they are compared with each other.
    """
    several = keyed_rows(records, rule, id_col).groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
    several = several.select(F.col("id").alias(id_col), F.lit(True).alias("_several"))
    others = replace(
        rule, fields=("_several",), predicate=lambda a, b: a("_several").isNull() | b("_several").isNull()
    )
    pairs = candidate_pairs(records.join(several, id_col, "left"), others, id_col, tile_rows)
    among = candidate_pairs(records.join(several, id_col, "left_semi"), rule, id_col, tile_rows)
    return pairs.union(among.distinct())


def _touched_join(records, rules, touched, id_col, tile_rows):
    """As ``_pair_join``, for pairs with a ``touched`` record only: touched rows meet all rows.

    A key without touched rows is left out before the join. Of the others, the touched rows and all
    rows are each cut into chunks, and every chunk of the one meets every chunk of the other.
    """
    groups = _groups(rules)
    ids = touched.select(F.col(id_col).alias("id"), F.lit(True).alias("touched")).distinct()
    rows = _keyed_groups(records, groups, id_col).join(ids, "id", "left")
    sizes = rows.groupBy("g", "k").agg(F.count("*").alias("n"), F.count("touched").alias("m")).where("m > 0")
    chunks = [F.ceil(F.col(c) / F.lit(tile_rows)).cast("int").alias(f"{c}_chunks") for c in ("n", "m")]
    rows = rows.join(sizes.select("g", "k", *chunks), ["g", "k"])

    def cut(df: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_chunks") - 1)).alias(other)
        return df.select("*", F.pmod(F.xxhash64("id"), F.col(f"{own}_chunks")).cast("int").alias(own), every)

    new, every = _side("new"), _side("every")
    cond = functools.reduce(Column.__and__, [new(c) == every(c) for c in ("g", "k", "n", "m")])
    cond = cond & (new("id") != every("id")) & (every("touched").isNull() | (new("id") < every("id")))
    smaller = new("id") < every("id")

    def a(f: str) -> Column:
        return F.when(smaller, new(f)).otherwise(every(f))

    def b(f: str) -> Column:
        return F.when(smaller, every(f)).otherwise(new(f))

    left, right = cut(rows.where("touched"), "m", "n").alias("new"), cut(rows, "n", "m").alias("every")
    return left.join(right, _qualifying(cond, groups, a, b), "inner"), groups, a, b


def candidate_pairs(
    records: DataFrame,
    rules: BlockingRule | Sequence[BlockingRule],
    id_col: str = "record_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """(id1, id2) pairs of one or more rules, before removing repeats.

    All rules run in one tiled self-join on (group, key, tile): each group's keyed rows carry
    a group number ``g`` and the fields its predicates read, and the join condition picks the
    group's predicate. A pair may appear more than once (several keys, versions, groups).
    """
    if isinstance(rules, BlockingRule):
        rules = [rules]
    if len(rules) == 1 and rules[0].close:
        return _searched_pairs(records, rules[0], id_col, tile_rows)
    joined, _, a, b = _pair_join(records, list(rules), id_col, tile_rows)
    return joined.select(a("id").alias("id1"), b("id").alias("id2"))


def _tagged(joined: DataFrame, groups: Sequence[Sequence[BlockingRule]], a: Side, b: Side) -> DataFrame:
    """(blocker, id1, id2) of the rules that each joined pair meets, before removing repeats."""
    tags = None
    for gi, group in enumerate(groups):
        names = []
        for r in group:
            term = F.lit(True) if r.predicate is None else r.predicate(a, b)
            if r.eligible is not None:
                term = r.eligible(a) & r.eligible(b) & term
            names.append(F.when(F.coalesce(term, F.lit(False)), F.lit(r.name)))
        arr = F.array(*names)
        tags = F.when(a("g") == gi, arr) if tags is None else tags.when(a("g") == gi, arr)
    return joined.select(
        F.explode(F.array_compact(tags)).alias("blocker"), a("id").alias("id1"), b("id").alias("id2")
    )


def tagged_pairs(
    records: DataFrame,
    rules: Sequence[BlockingRule],
    id_col: str = "record_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """(blocker, id1, id2) of several rules from one join: each pair tagged with every rule it meets.

    Equals the union of ``block`` over the rules, one row per rule and distinct pair. Only pairs that
    may come up twice under a rule are shuffled to remove repeats.
    """
    (once, again), groups, a, b = _pair_join(records, list(rules), id_col, tile_rows, split=True)
    return _tagged(once, groups, a, b).union(_tagged(again, groups, a, b).distinct())


def touched_pairs(
    records: DataFrame,
    rules: Sequence[BlockingRule],
    touched: DataFrame,
    id_col: str = "record_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """The rows of ``tagged_pairs`` with at least one id of ``touched``, without pairing the others.

    This is what changes in the candidates when the records of ``touched`` are new or have changed.
    """
    return _tagged(*_touched_join(records, list(rules), touched, id_col, tile_rows)).distinct()


def _common_key_pairs(
    records: DataFrame, groups: Sequence[Sequence[BlockingRule]], id_col: str, tile_rows: int, once: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Pairs of rows under groups of rules whose keys are the columns ``_key_0``, ``_key_1``... of ``records``.

    They have all columns of both rows as ``l`` and ``r``. The first table has the pairs of ids with one row each
    for which ``once`` holds, the second all others, whose ids may come up again.
    """
    several = records.groupBy(id_col).agg(F.count("*").alias("n")).where("n > 1")
    several = stage(several.select(id_col, F.lit(1).alias("_several")), "repeated_ids")
    keys = F.array(*[F.struct(F.lit(g).alias("g"), F.col(f"_key_{g}").alias("k")) for g in range(len(groups))])
    rows = records.where(F.col(id_col).isNotNull()).join(several, id_col, "left")
    rows = rows.withColumn("_several", F.coalesce("_several", F.lit(0)))
    rows = rows.select("*", F.col(id_col).alias("id"), F.explode(keys).alias("_by")).where("_by.k IS NOT NULL")
    t = _tiled(rows.select("*", "_by.*").drop("_by"), tile_rows, staged=True)
    a, b = _side("l"), _side("r")
    cond = _qualifying(_same_tile(a, b), groups, a, b)
    # The condition needs both sides, so that both joins can read the same shuffled rows.
    alone = a("_several") + b("_several") == 0
    alone = alone if once is None else alone & once
    return t.alias("l").join(t.alias("r"), cond & alone), t.alias("l").join(t.alias("r"), cond & ~alone)


def candidates_with_records(
    records: DataFrame,
    rules: Sequence[BlockingRule],
    id_col: str = "record_id",
    tile_rows: int = TILE_ROWS,
) -> tuple[DataFrame | None, DataFrame, DataFrame]:
    """The pairs of ``union_candidates`` in two tables, and the distinct records.

    The first table has most pairs, with all columns of both records as ``l`` and ``r``; it is None when no
    rule only compares keys. The second has the other pairs as (id1, id2), still to be joined to the records.
    """
    records, most, others = _without_repeats(records, list(rules))
    records = stage(records.distinct(), "records")
    if not most:
        return None, candidate_pairs(records, rules, id_col, tile_rows).distinct(), records
    once, again = _common_key_pairs(records, [[r] for r in most], id_col, tile_rows)
    rest = again.select(F.col("l.id").alias("id1"), F.col("r.id").alias("id2"))
    if others:
        joined, _, a, b = _pair_join(records, others, id_col, tile_rows, staged=True)
        rest = rest.union(joined.select(a("id"), b("id")))
    return once, rest.distinct(), records


def _rules_met(names: Sequence[str], groups: Sequence[Sequence[BlockingRule]], a: Side, b: Side) -> list[Column]:
    """The rules of its group that a joined pair meets, as the bits of numbers ``met_0``, ``met_1``..."""
    out = []
    for first in range(0, len(names), MET_BITS):
        bit = {n: F.lit(1 << i).cast("long") for i, n in enumerate(names[first : first + MET_BITS])}
        met = F.lit(0).cast("long")
        for g, group in enumerate(groups):
            own = [(bit[r.name], _group_predicate([r], a, b)) for r in group if r.name in bit]
            own = [b if wanted is None else F.when(wanted, b).otherwise(0) for b, wanted in own]
            if own:
                met = F.when(a("g") == g, functools.reduce(Column.bitwiseOR, own)).otherwise(met)
        out.append(met.alias(f"met_{first // MET_BITS}"))
    return out


def _with_marks(records: DataFrame, groups: Sequence[Sequence[BlockingRule]]) -> tuple[DataFrame, Column]:
    """Add marks of every group's keys, and tell from them whether a pair ``l``, ``r`` shares but one group's key.

    Equal keys have equal marks. In rare cases others have too, and the pair then seems to share more.
    """
    marks, shared = {}, F.lit(0)
    for g, group in enumerate(groups):
        x, y = F.col(f"l._mark_{g}"), F.col(f"r._mark_{g}")
        if group[0].keys is None:
            key = group[0].key()
            marks[f"_mark_{g}"] = F.when(key.isNotNull(), F.hash(key))
            same = x == y
        else:
            marks[f"_mark_{g}"] = F.transform(F.array_compact(group[0].keys()), lambda k: F.hash(k))
            same = F.arrays_overlap(x, y)
        shared = shared + F.when(same, 1).otherwise(0)
    return records.withColumns(marks), shared == 1


def _rule_sets(records: DataFrame, rules: Sequence[BlockingRule], id_col: str, tile_rows: int) -> DataFrame:
    """(met, n): the number of pairs that meet exactly the rules named in the array ``met``.

    Most pairs share one of the commonest keys and no other. They are counted where the join finds them. Only
    the others are shuffled, to bring together what each rule says of them.
    """
    names, groups = sorted(r.name for r in rules), {g[0].key_name or f"rule:{g[0].name}": g for g in _groups(rules)}
    records, most, _ = _without_repeats(records, list(rules))
    records = stage(records.distinct(), "records")
    common = [groups[r.key_name or f"rule:{r.name}"] for r in most]
    others = [r for g in groups.values() if g not in common for r in g]
    counts, parts = [], []
    if common:
        rows, once = _with_marks(records, list(groups.values()))
        rows = _with_letters(rows, sorted({f for g in common for r in g for f in r.fields}))
        once, again = _common_key_pairs(rows, common, id_col, tile_rows, once)
        met = _rules_met(names, common, _side("l"), _side("r"))
        counts.append(once.select(*met))
        parts.append(again.select(F.col("l.id").alias("id1"), F.col("r.id").alias("id2"), *met))
    if others:
        joined, own, a, b = _pair_join(records, others, id_col, tile_rows, staged=True)
        parts.append(joined.select(a("id").alias("id1"), b("id").alias("id2"), *_rules_met(names, own, a, b)))
    sets = [f"met_{i}" for i in range(-(-len(names) // MET_BITS))]
    together = functools.reduce(DataFrame.union, parts).groupBy("id1", "id2").agg(*[F.bit_or(c).alias(c) for c in sets])
    counts = [df.groupBy(*sets).agg(F.count("*").alias("n")) for df in (*counts, together)]
    total = functools.reduce(DataFrame.union, counts).groupBy(*sets).agg(F.sum("n").alias("n"))
    held = [F.col(f"met_{i // MET_BITS}").bitwiseAND(F.lit(1 << i % MET_BITS)) != 0 for i in range(len(names))]
    return total.select(F.array_compact(F.array(*[F.when(h, F.lit(n)) for h, n in zip(held, names)])).alias("met"), "n")


def rule_overlap(
    records: DataFrame,
    rules: Sequence[BlockingRule],
    id_col: str = "record_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For every two rules: their candidates, those they share, and those no other rule has.

    Each pair is reduced to the set of rules it meets, and equal sets are counted, so what is
    compared is a small table of rule sets. Rules that share nothing are listed too.
    """
    one = F.explode("met").alias("blocker1")
    both = _rule_sets(records, rules, id_col, tile_rows).select("met", "n", one)
    both = both.select("blocker1", F.explode("met").alias("blocker2"), "n", F.size("met").alias("rules"))
    alone = F.sum(F.when(F.col("rules") == 1, F.col("n")).otherwise(0)).alias("alone")
    both = both.where("blocker1 <= blocker2").groupBy("blocker1", "blocker2").agg(F.sum("n").alias("shared"), alone)
    both = stage(both, "rule_overlap")

    names = sorted(r.name for r in rules)
    out = records.sparkSession.createDataFrame(
        list(itertools.combinations(names, 2)), "blocker1 string, blocker2 string"
    ).join(both.drop("alone"), ["blocker1", "blocker2"], "left")
    for k in ("1", "2"):
        own = both.where("blocker1 = blocker2").select(
            F.col("blocker1").alias(f"blocker{k}"), F.col("shared").alias(f"pairs{k}"), F.col("alone").alias(f"alone{k}")
        )
        out = out.join(own, f"blocker{k}", "left")
    counts = ("pairs1", "pairs2", "shared", "alone1", "alone2")
    return out.select("blocker1", "blocker2", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def block(
    records: DataFrame,
    rule: BlockingRule,
    id_col: str = "record_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Candidate pairs of one rule: (blocker, id1, id2), one row per distinct pair, id1 < id2."""
    if rule.keys is None and rule.predicate is None and rule.eligible is None:
        pairs = _pairs_by_key(records, rule, id_col, tile_rows)
    else:
        pairs = candidate_pairs(records, rule, id_col, tile_rows).distinct()
    return pairs.select(F.lit(rule.name).alias("blocker"), "id1", "id2")


def union_candidates(
    records: DataFrame,
    rules: Sequence[BlockingRule],
    id_col: str = "record_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Distinct (id1, id2) over the chosen rules.

    The rules with the most pairs give each pair once, and the others only pairs that those do not
    have, so that most pairs need no shuffle to remove repeats.
    """
    if not rules:
        raise ValueError("choose at least one rule")
    records, most, others = _without_repeats(records, list(rules))
    if len(rules) == 1 or not most:
        return candidate_pairs(records, rules, id_col, tile_rows).distinct()
    records = stage(records.distinct(), "records")
    joined, _, a, b = _pair_join(records, most, id_col, tile_rows, split=True, staged=True)
    once, again = [part.select(a("id").alias("id1"), b("id").alias("id2")) for part in joined]
    if others:
        joined, _, a, b = _pair_join(records, others, id_col, tile_rows, staged=True)
        again = again.union(joined.select(a("id").alias("id1"), b("id").alias("id2")))
    return once.union(again.distinct())


def _without_repeats(
    records: DataFrame, rules: Sequence[BlockingRule]
) -> tuple[DataFrame, list[BlockingRule], list[BlockingRule]]:
    """The records with the keys to carry, the rules of these keys, and the other rules.

    No two rows meet a second time under the rules returned: each leaves out the pairs of those before it.
    """
    plain = [g[0] for g in _groups(rules) if g[0].keys is None and any(r.predicate is None and r.eligible is None for r in g)]
    if not plain:
        return records, [], list(rules)
    # n rows with d different keys give about n * n / d pairs.
    counts = [c for r in plain for c in (F.count(r.key()), F.approx_count_distinct(r.key()))]
    counts = records.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
    weights = [counts[2 * i] ** 2 / max(counts[2 * i + 1], 1) for i in range(len(plain))]
    most = [plain[i] for i in sorted(range(len(plain)), key=lambda i: -weights[i])[:CARRIED_KEYS]]
    carried = [f"_key_{i}" for i in range(len(most))]
    records = records.withColumns({c: r.key() for c, r in zip(carried, most)})

    def apart(rule: BlockingRule, keys: list[str]) -> BlockingRule:
        def predicate(a: Side, b: Side) -> Column:
            new = [F.coalesce(a(k) != b(k), F.lit(True)) for k in keys]
            return functools.reduce(Column.__and__, new + ([] if rule.predicate is None else [rule.predicate(a, b)]))

        return replace(rule, fields=(*rule.fields, *keys), predicate=predicate, close=()) if keys else rule

    first = [replace(r, predicate=None, eligible=None, fields=(), close=()) for r in most]
    names = {r.key_name or f"rule:{r.name}" for r in most}
    others = [apart(r, carried) for r in rules if (r.key_name or f"rule:{r.name}") not in names]
    return records, [apart(r, carried[:i]) for i, r in enumerate(first)], others


def block_size_profile(
    records: DataFrame, rules: Sequence[BlockingRule], id_col: str = "record_id"
) -> DataFrame:
    """Per rule: distinct keys, row-key assignments, largest group and the pair upper bound.

    Counts every row, repeats included, so it foresees the quadratic blocks before pairing. All
    rules are counted in one aggregation over their tagged key assignments (combined before the
    shuffle), then one row per rule.
    """
    one = [r for r in rules if r.keys is None]
    parts = [keyed_rows(records, r, id_col).select(F.lit(r.name).alias("blocker"), "k") for r in rules if r.keys is not None]
    if one:
        # All rules with one key per row are read off the records in a single scan.
        cells = [c for r in one for c in (F.lit(r.name), F.when(r.eligible(F.col), r.key()) if r.eligible else r.key())]
        rows = records.where(F.col(id_col).isNotNull()).select(F.stack(F.lit(len(one)), *cells).alias("blocker", "k"))
        parts.append(rows.where("k IS NOT NULL"))
    assigned = functools.reduce(DataFrame.union, parts)
    groups = assigned.groupBy("blocker", "k").agg(F.count(F.lit(1)).alias("n"))
    stats = groups.groupBy("blocker").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("n").alias("keyed_rows"),
        F.max("n").alias("largest"),
        F.sum(F.expr("n * (n - 1) div 2")).alias("pair_bound"),
    )
    names = records.sparkSession.createDataFrame([(r.name,) for r in rules], "blocker string")
    return names.join(stats, "blocker", "left").select(
        "blocker",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("keys", "keyed_rows", "largest", "pair_bound")],
    )
