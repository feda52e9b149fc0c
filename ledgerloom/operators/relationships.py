"""Links between tables: merges, key statistics, integrity checks and key discovery."""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Link:
    """A single-column link from a child table to its parent."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str

    @property
    def child(self) -> str:
        return f"{self.child_table}.{self.child_column}"

    @property
    def parent(self) -> str:
        return f"{self.parent_table}.{self.parent_column}"


# -- merges -------------------------------------------------------------------

def merge(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], how: str = "left",
          left_name: str = "left", right_name: str = "right", null_safe: bool = True,
          output_columns: Sequence[str] | None = None) -> DataFrame:
    """Join on paired keys compared as text; NULL keys match each other when ``null_safe``.

    Clashing non-key columns become ``<col>__<dataset>`` on both sides. Keys
    with the same name on both sides appear once (coalesced for right and
    outer joins); other keys are kept as they are.
    """
    left_keys, right_keys = list(left_keys), list(right_keys)
    shared_keys = [(a, b) for a, b in zip(left_keys, right_keys) if a == b]
    clash = {c for c in set(left.columns) & set(right.columns) if (c, c) not in shared_keys}
    l2 = left.select(*[F.col(f"`{c}`").alias(f"{c}__{left_name}" if c in clash else c) for c in left.columns])
    r2 = right.select(*[F.col(f"`{c}`").alias(f"{c}__{right_name}" if c in clash else c) for c in right.columns])
    lmap = {c: (f"{c}__{left_name}" if c in clash else c) for c in left.columns}
    rmap = {c: (f"{c}__{right_name}" if c in clash else c) for c in right.columns}
    l2 = l2.alias("l")
    r2 = r2.alias("r")
    cond = None
    for a, b in zip(left_keys, right_keys):
        la = F.col(f"l.`{lmap[a]}`").cast("string")
        rb = F.col(f"r.`{rmap[b]}`").cast("string")
        c = la.eqNullSafe(rb) if null_safe else (la == rb)
        cond = c if cond is None else cond & c
    joined = l2.join(r2, cond, how)
    cols = []
    shared = {a for a, _ in shared_keys}
    for c in left.columns:
        if c in shared and how in ("right", "outer", "full"):
            cols.append(F.coalesce(F.col(f"l.`{c}`"), F.col(f"r.`{c}`")).alias(c))
        else:
            cols.append(F.col(f"l.`{lmap[c]}`").alias(lmap[c]))
    for c in right.columns:
        if c in shared:
            continue
        cols.append(F.col(f"r.`{rmap[c]}`").alias(rmap[c]))
    out = joined.select(*cols)
    if output_columns is not None:
        keep = list(dict.fromkeys([*[lmap[k] for k in left_keys], *[c for c in output_columns if c in out.columns]]))
        out = out.select(*[F.col(f"`{c}`") for c in keep])
    return out


# -- key statistics -------------------------------------------------------------

def key_values(df: DataFrame, column: str, transform=None) -> DataFrame:
    c = F.col(column).cast("string")
    if transform is not None:
        c = transform(c)
    return df.select(c.alias("v"))


def uniqueness(values: DataFrame) -> DataFrame:
    """distinct / non-NULL (0 with no values), plus both counts."""
    agg = values.agg(F.count("v").alias("n"), F.count_distinct("v").alias("d"))
    return agg.select("n", "d", F.coalesce(F.try_divide(F.col("d"), F.col("n")), F.lit(0.0)).cast("double").alias("u"))


def containment(child_values: DataFrame, parent_values: DataFrame) -> DataFrame:
    """Distinct non-NULL child values, how many are found in the parent, and the share."""
    cd = child_values.filter(F.col("v").isNotNull()).distinct()
    pd_ = parent_values.filter(F.col("v").isNotNull()).distinct()
    found = cd.join(pd_, "v", "left_semi")
    tagged = cd.select(F.lit(False).alias("hit")).unionByName(found.select(F.lit(True).alias("hit")))
    return tagged.agg(F.count_if(~F.col("hit")).alias("child_distinct"), F.count_if("hit").alias("matched")).select(
        "child_distinct", "matched",
        F.coalesce(F.try_divide(F.col("matched"), F.col("child_distinct")), F.lit(0.0)).cast("double")
        .alias("containment"))


def link_stats(tables: dict[str, DataFrame], link: Link) -> DataFrame:
    """One row: child, parent, both uniquenesses, containment and matched values."""
    cv = key_values(tables[link.child_table], link.child_column)
    pv = key_values(tables[link.parent_table], link.parent_column)
    key = F.lit(link.child).alias("child")
    cu = uniqueness(cv).select(key, F.col("u").alias("child_uniqueness"))
    pu = uniqueness(pv).select(key, F.col("u").alias("parent_uniqueness"))
    ct = containment(cv, pv).select(key, "containment", "matched")
    return cu.join(pu, "child").join(ct, "child").select(
        "child", F.lit(link.parent).alias("parent"), "child_uniqueness",
        "parent_uniqueness", "containment", F.col("matched").cast("bigint"))


def duplicate_parent_rows(parent: DataFrame, key: str) -> DataFrame:
    """Parent rows whose non-NULL key appears more than once, with ``copies`` per key."""
    counts = parent.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(
        F.col("copies") > 1)
    return parent.join(counts, key, "inner").select(*parent.columns, "copies")


def orphan_child_rows(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key (as text) has no parent."""
    keys = parent.select(F.col(parent_key).cast("string").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    c = child.withColumn("_k", F.col(child_key).cast("string")).filter(F.col("_k").isNotNull())
    return c.join(keys, "_k", "left_anti").drop("_k")


def check_link(tables: dict[str, DataFrame], link: Link) -> DataFrame:
    """Verdict for one link: duplicate parents fail first, then orphans; with containment and child rows."""
    child, parent = tables[link.child_table], tables[link.parent_table]
    key = F.lit(link.child).alias("child")
    dup = duplicate_parent_rows(parent.select(link.parent_column), link.parent_column).agg(
        F.count(F.lit(1)).alias("duplicate_parents")).select(key, "duplicate_parents")
    orph = orphan_child_rows(child.select(link.child_column), link.child_column, parent, link.parent_column).agg(
        F.count(F.lit(1)).alias("orphans")).select(key, "orphans")
    rows = child.agg(F.count(F.lit(1)).alias("child_rows")).select(key, "child_rows")
    ct = containment(key_values(child, link.child_column), key_values(parent, link.parent_column)).select(
        key, "containment")
    out = dup.join(orph, "child").join(rows, "child").join(ct, "child")
    verdict = (F.when(F.col("duplicate_parents") > 0, "duplicate_parents").when(F.col("orphans") > 0, "orphans")
               .otherwise("ok"))
    return out.select("child", F.lit(link.parent).alias("parent"), verdict.alias("verdict"),
                      F.col("duplicate_parents").cast("bigint"), F.col("orphans").cast("bigint"), "containment",
                      F.col("child_rows").cast("bigint"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def enforceable(links: Sequence[Link], verdicts: dict[tuple[str, str], str]) -> list[tuple[Link, bool, str]]:
    """Enforce clean links in order unless one closes a cycle among enforced links."""
    enforced: list[Link] = []
    out = []
    for link in links:
        verdict = verdicts[(link.child, link.parent)]
        if verdict != "ok":
            out.append((link, False, verdict))
            continue
        if _closes_cycle(enforced, link):
            out.append((link, False, "cycle"))
            continue
        enforced.append(link)
        out.append((link, True, "ok"))
    return out


def _closes_cycle(enforced: Sequence[Link], new: Link) -> bool:
    if new.child_table == new.parent_table:
        return True
    edges: dict[str, set[str]] = {}
    for e in enforced:
        edges.setdefault(e.child_table, set()).add(e.parent_table)
    stack, seen = [new.parent_table], set()
    while stack:
        t = stack.pop()
        if t == new.child_table:
            return True
        if t in seen:
            continue
        seen.add(t)
        stack.extend(edges.get(t, ()))
    return False


# -- key discovery ------------------------------------------------------------

#: Endings that say that a column is a key, and names that say nothing else.
KEY_WORDS = ("id", "no", "code", "key", "num", "number", "ref")
KEY_ENDING = re.compile(f"_?({'|'.join(KEY_WORDS)})$")


def singular(name: str) -> str:
    if name.endswith("ies"):
        return name[:-3] + "y"
    if name.endswith("s") and not name.endswith("ss"):
        return name[:-1]
    return name


def column_subjects(table: str, column: str) -> set[str]:
    """What a column may refer to: its name, less a key ending, less its own table's name.

    A bare key word refers to the table itself.
    """
    table, column = table.lower(), column.lower()
    if is_generic(column):
        return {table, singular(table)}
    readings = [column, KEY_ENDING.sub("", column)]
    return {subject for r in readings for subject in (r, r.removeprefix(f"{table}_")) if subject}


def alike(left: set[str], right: set[str]) -> bool:
    """Whether a subject is on both sides, or one of three letters or more begins another."""
    return any(x == y or (min(len(x), len(y)) >= 3 and (x.startswith(y) or y.startswith(x)))
               for x, y in itertools.product(left, right))


def is_generic(column: str) -> bool:
    return column.lower() in (*KEY_WORDS, "pk")


def suggest_links(tables: dict[str, DataFrame], min_uniqueness: float = 0.99, min_containment: float = 0.60
                  ) -> DataFrame:
    """Foreign-key candidates by name affinity, uniqueness and containment, ranked.

    Candidate pairs come from column names (schema only). Uniqueness for every
    involved column is one aggregation per table, and containment for all
    pairs is a single join of a distinct ``(table, column, value)`` table with
    itself on value.
    """
    spark = next(iter(tables.values())).sparkSession
    cols = [(t, c) for t, df in tables.items() for c in df.columns]
    toks = {(t, c): column_subjects(t, c) for t, c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]
             if a[0] != b[0] and alike(toks[a], toks[b])]
    if not pairs:
        return spark.createDataFrame([], "child_table string, child_column string, parent_table string, "
                                         "parent_column string, parent_uniqueness double, containment double, "
                                         "matched bigint, rank int")
    involved = sorted({x for p in pairs for x in p})
    by_table: dict[str, list[str]] = {}
    for t, c in involved:
        by_table.setdefault(t, []).append(c)
    longs = []
    for t, cs in by_table.items():
        items = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(c).alias("c"), F.col(f"`{c}`").cast("string").alias("v"))
                          for c in cs])
        longs.append(tables[t].select(F.inline(items)))
    long = union_all(longs).filter(F.col("v").isNotNull())
    stats = long.groupBy("t", "c").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("v").alias("d"))
    stats = stats.withColumn("u", F.coalesce(F.try_divide(F.col("d"), F.col("n")), F.lit(0.0)))
    uniq = {(r.t, r.c): (r.u, r.d) for r in stats.collect()}
    oriented = []
    for a, b in pairs:
        ua, ub = uniq.get(a, (0.0, 0))[0], uniq.get(b, (0.0, 0))[0]
        if ua > ub:
            parent, child = a, b
        elif ub > ua:
            parent, child = b, a
        else:
            ga, gb = is_generic(a[1]), is_generic(b[1])
            if ga != gb:
                parent, child = (a, b) if ga else (b, a)
            else:
                parent, child = (a, b) if a[0] > b[0] else (b, a)
        if uniq.get(parent, (0.0, 0))[0] >= min_uniqueness:
            oriented.append((child, parent))
    if not oriented:
        return spark.createDataFrame(
            [], "child_table string, child_column string, parent_table string, parent_column string, "
                "parent_uniqueness double, containment double, matched bigint, rank int")
    pair_df = spark.createDataFrame([(c[0], c[1], p[0], p[1]) for c, p in oriented], "ct string, cc string, pt string, pc string")
    distinct = long.distinct()
    child_side = distinct.join(F.broadcast(pair_df), (distinct.t == pair_df.ct) & (distinct.c == pair_df.cc))
    parent_side = distinct.select(F.col("t").alias("pt"), F.col("c").alias("pc"), F.col("v").alias("pv"))
    found = child_side.join(parent_side, (child_side.pt == parent_side.pt) & (child_side.pc == parent_side.pc)
                            & (child_side.v == parent_side.pv), "left_semi")
    matched = found.groupBy("ct", "cc", "pt", "pc").agg(F.count(F.lit(1)).alias("matched"))
    rows = []
    for (child, parent) in oriented:
        rows.append((child[0], child[1], parent[0], parent[1], float(uniq[parent][0]), int(uniq.get(child, (0, 0))[1])))
    base = spark.createDataFrame(rows, "child_table string, child_column string, parent_table string, "
                                       "parent_column string, parent_uniqueness double, child_distinct bigint")
    out = base.join(matched, (base.child_table == matched.ct) & (base.child_column == matched.cc)
                    & (base.parent_table == matched.pt) & (base.parent_column == matched.pc), "left").select(
        "child_table", "child_column", "parent_table", "parent_column", "parent_uniqueness",
        F.coalesce(F.try_divide(F.col("matched"), F.col("child_distinct")), F.lit(0.0)).cast("double")
        .alias("containment"), F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))
    out = out.filter(F.col("containment") >= min_containment)
    from pyspark.sql.window import Window
    rank = F.row_number().over(Window.orderBy(F.desc(F.col("parent_uniqueness") * F.col("containment")),
                                              F.desc("matched"), "child_table", "child_column"))
    return out.withColumn("rank", rank.cast("int"))
