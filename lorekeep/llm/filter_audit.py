"""What each document filter removes, in every order in which the filters may run.

Every filter keeps a sorted list of the ids that fail it.  What a filter still
removes after others is its list without the union of theirs, so all orders
follow from the sizes of unions and differences.  Lists are cut into ranges of
ids: the parts of one range meet in one task and are merged there, and the
sizes add up over the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.tables import stored

RANGE_BITS = 12
SIZES = ["total", "failing", "removed", "after", "good_lost", "toxic_lost"]


def held_in(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of ``ids`` stand in ``other``; both are sorted, and each step leaps ahead by halving."""
    if not len(other):
        return np.zeros(len(ids), bool)
    at = np.searchsorted(other, ids)
    return other[np.minimum(at, len(other) - 1)] == ids


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The union of two sorted lists; the shorter one is looked up in the longer one."""
    short, long = sorted((one, other), key=len)
    new = short[~held_in(short, long)]
    return np.insert(long, np.searchsorted(long, new), new)


def removals(lists: Sequence[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple[int, ...]]:
    """For each filter, after each set of others: what it removes, as ``filter, before, *SIZES[1:]``.

    ``before`` has one bit for each filter that ran earlier.
    """
    unions = [np.zeros(0, np.int64)]
    for before in range(1, 1 << len(lists)):
        last = before.bit_length() - 1
        unions.append(merged(unions[before ^ 1 << last], lists[last]))
    for own, failing in enumerate(lists):
        for before, gone in enumerate(unions):
            if not before >> own & 1:
                removed = failing[~held_in(failing, gone)]
                yield (own, before, len(failing), len(removed), len(unions[before | 1 << own]),
                       int(held_in(removed, good).sum()), int(held_in(removed, toxic).sum()))


def audit_filters(judged: DataFrame, filters: Sequence[str], key: str = "doc_id", part: str = "part",
                  good: str = "good", toxic: str = "toxic") -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` with what the step's filter does there.

    ``judged`` has a boolean column for each filter (true: fails it) and two
    that mark good and toxic documents; null counts as false.  ``filter_order``
    joins the filters' names.  ``removed`` are the documents that this step
    takes out and ``kept`` those left after it; ``redundant`` ones fail the
    filter but were gone already, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are those among the removed.  ``shapley``
    sums what the filter removes over all orders.  A null part is an empty
    string.  Rows with one key are one document, which fails a filter if any
    of them does; rows with a null key are left out, as no list can name them.
    Without documents there are no rows.
    """
    n = len(filters)
    bits = sum((F.when(F.col(name), F.lit(1 << i)).otherwise(0) for i, name in enumerate([*filters, good, toxic])), F.lit(0))
    rows = (judged.where(F.col(key).isNotNull())
            .select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(key).cast("long").alias("id"), bits.alias("bits"))
            .groupBy("part", "id").agg(F.bit_or("bits").alias("bits")))

    def count(table: pa.Table) -> pa.Table:
        found = []
        parts = table["part"].combine_chunks().dictionary_encode()
        number, ids, marks = parts.indices.to_numpy(), table["id"].to_numpy(), table["bits"].to_numpy()
        for i, name in enumerate(parts.dictionary.to_pylist()):
            own = np.flatnonzero(number == i)
            own = own[np.argsort(ids[own])]
            *lists, good_ids, toxic_ids = [ids[own[marks[own] >> bit & 1 == 1]] for bit in range(n + 2)]
            found += [(name, *sizes[:2], len(own), *sizes[2:]) for sizes in removals(lists, good_ids, toxic_ids)]
        return pa.table([pa.array(values) for values in zip(*found, strict=True)], names=["part", "filter", "before", *SIZES])

    schema = "part string, filter long, before long, " + ", ".join(f"{name} long" for name in SIZES)
    sizes = (rows.withColumn("ids", F.shiftright("id", RANGE_BITS)).groupBy("ids").applyInArrow(count, schema)
             .groupBy("part", "filter", "before").agg(*[F.sum(name).alias(name) for name in SIZES]))
    sizes = stored(sizes, "filter-sizes")

    earlier = F.bit_count("before")
    orders = F.element_at(F.array(*[F.lit(factorial(i) * factorial(n - 1 - i)) for i in range(n)]), (earlier + 1).cast("int"))
    overall = sizes.groupBy("part", "filter").agg(F.sum(F.col("removed") * orders).alias("shapley"),
                                                  F.max(F.when(earlier == n - 1, F.col("removed"))).alias("unique_fails"))
    steps = [("".join(filters[f] for f in order), step + 1, own, sum(1 << f for f in order[:step]))
             for order in permutations(range(n)) for step, own in enumerate(order)]
    steps = judged.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    return (sizes.join(overall, ["part", "filter"]).join(F.broadcast(steps), ["filter", "before"])
            .select("part", "filter_order", "step", (F.col("total") - F.col("after")).alias("kept"), "removed",
                    (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley"))


def text_failures(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``key``, ``part`` and five booleans ``A`` to ``E``: which filters each text fails.

    A: fewer than 100 words.  B: fewer than 80 % of them distinct.  C: more than
    10 % of the characters are ASCII capitals.  D: a character of ``#$%&*|``.
    E: a smaller key has the same text.  Words are separated by ASCII white
    space; a null text is an empty one.  Rows with a null key are left out.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    judged = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(part).alias("part"), (F.size(words) < 100).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 80 * F.size(words)).alias("B"), (100 * capitals > 10 * F.length(whole)).alias("C"),
        whole.rlike(r"[#$%&*|]").alias("D"), F.unhex(F.sha2(whole, 256)).alias("print"))
    judged = stored(judged, "text-failures")
    copied = judged.groupBy("print").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copied = stored(copied, "copied-texts")  # Spark can then split a text that very many documents share
    copy = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return (judged.join(copied.select("print", "first"), "print", "left")
            .select(F.col("id").alias(key), F.col("part").alias(part), "A", "B", "C", "D", copy.alias("E")))
