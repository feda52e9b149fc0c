"""Release linked tables together, once their links have been checked.

New tables are written first and checked as written; only then do they replace the set before.
A link that the current set enforces is a promise to its readers: a set that would break it is
refused and the old one stays. Links are looked at again only if one of their key columns changed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import quote_name
from ledgerloom.operators import relationships as RL
from ledgerloom.sources.sinks import current_version, publish_set, read_set

LINKS = "_Links"
LINKS_SCHEMA = ("child string, parent string, verdict string, enforced boolean, reason string, child_keys string, "
                "parent_keys string, checked boolean")


class ReleaseRefused(ValueError):
    """A set of tables that breaks a link which has to hold."""


def key_fingerprints(tables: Mapping[str, DataFrame], links: Sequence[RL.Link]) -> dict[str, str]:
    """A fingerprint of each key column in ``links``, the same for the same keys in any order.

    It adds up hashes, so each table is read once, and only its key columns, without a shuffle of rows.
    """
    columns: dict[str, set[str]] = {}
    for link in links:
        columns.setdefault(link.child_table, set()).add(link.child_column)
        columns.setdefault(link.parent_table, set()).add(link.parent_column)
    found = {}
    for table, names in columns.items():
        names = sorted(names)
        sums = []
        for name in names:
            key = F.col(quote_name(name)).cast("string")
            hashes = [F.sum(F.xxhash64(F.lit(seed), key).cast("decimal(38,0)")) for seed in (1, 2)]
            sums.append(F.concat_ws(":", F.count("*"), F.count(key), *hashes))
        row = tables[table].agg(*sums).first()
        found |= {f"{table}.{name}": value for name, value in zip(names, row)}
    return found


def release_tables(spark: SparkSession, tables: Mapping[str, DataFrame], links: Sequence[RL.Link], target: str,
                   required: Sequence[RL.Link] | None = None) -> DataFrame:
    """Publish ``tables`` under ``target`` with a table of their ``links``, which is returned.

    Clean links that close no cycle are enforced; the others stay usable for left joins. If a
    ``required`` link cannot be enforced, ``ReleaseRefused`` is raised and readers keep the set before. By
    default these are the links among ``links`` that the current set enforces. ``checked`` tells
    whether a link was checked anew or its keys were the same as in the current set.
    """
    before = read_set(spark, target)[LINKS].collect() if current_version(spark, target) is not None else []
    known = {(r.child, r.parent, r.child_keys, r.parent_keys): r.verdict for r in before}
    if required is None:
        held = {(r.child, r.parent) for r in before if r.enforced}
        required = [link for link in links if (link.child, link.parent) in held]

    def check(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        keys = key_fingerprints(written, links)
        state = {link: (link.child, link.parent, keys[link.child], keys[link.parent]) for link in links}
        changed = [link for link in links if state[link] not in known]
        verdicts = {state[link][:2]: known[state[link]] for link in links if link not in changed}
        if changed:
            checks = RL.union_all([RL.check_link(written, link) for link in changed])
            verdicts |= {(r.child, r.parent): r.verdict for r in checks.collect()}
        decided = RL.enforceable(links, verdicts)
        broken = [f"{link.child} -> {link.parent}: {reason}" for link, enforced, reason in decided
                  if link in required and not enforced]
        if broken:
            raise ReleaseRefused("; ".join(broken))
        rows = [(link.child, link.parent, verdicts[(link.child, link.parent)], enforced, reason, *state[link][2:], link in changed)
                for link, enforced, reason in decided]
        return {LINKS: spark.createDataFrame(rows, LINKS_SCHEMA)}

    publish_set(spark, tables, target, describe=check)
    return read_set(spark, target)[LINKS]
