"""How quality filters interact: what each one removes in every order of applying them.

A document's *mask* says which filters it fails. All orders of the filters are
numbered alphabetically (by their Lehmer codes), so the orders that begin alike
have neighbouring numbers. A filter removes a document where those before it
let it pass: a few ranges of orders for each mask. Each mask's count is added
where such a range begins and taken off where it ends; running sums over the
orders then give what every step of every order removes. Only the counts per
mask depend on the size of the corpus.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, read_table, written

MEASURES = ["documents", "good", "toxic"]
BLANKS = r"[\x20\x09-\x0D]+"


def order_number(first: tuple[int, ...], filters: int) -> int:
    """The number of the first order that begins with ``first``."""
    return sum((f - sum(e < f for e in first[:i])) * factorial(filters - 1 - i) for i, f in enumerate(first))


def removal_ranges(filters: int) -> np.ndarray:
    """Rows of (mask, step from 0, first order, order after the last) in which that step removes the mask's documents."""
    found = []
    for mask in range(1, 1 << filters):
        failed = [f for f in range(filters) if mask >> f & 1]
        passed = [f for f in range(filters) if not mask >> f & 1]
        for step in range(len(passed) + 1):
            for before in permutations(passed, step):
                for f in failed:
                    start = order_number((*before, f), filters)
                    found.append((mask, step, start, start + factorial(filters - 1 - step)))
    return np.array(found)


def interactions(counts: np.ndarray, names: str) -> pd.DataFrame:
    """Every step of every order, from the documents, good and toxic ones of each mask (one row each)."""
    filters, orders = len(names), factorial(len(names))
    mask, step, start, end = removal_ranges(filters).T
    change = np.zeros((filters, orders + 1, len(MEASURES)), np.int64)
    np.add.at(change, (step, start), counts[mask])
    np.add.at(change, (step, end), -counts[mask])
    removed = np.cumsum(change, axis=1)[:, :-1].transpose(1, 0, 2)  # by order, step and measure
    letter = np.array(list(permutations(range(filters))))
    documents, gone = counts[:, 0], removed[:, :, 0]
    masks = np.arange(len(counts))
    failing = np.array([documents[masks >> f & 1 == 1].sum() for f in range(filters)])
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(names[f] for f in order) for order in letter], filters),
        "step": np.tile(np.arange(1, filters + 1), orders),
        "kept": (documents.sum() - np.cumsum(gone, axis=1)).ravel(),
        "removed": gone.ravel(),
        "redundant": (failing[letter] - gone).ravel(),
        "unique_fails": documents[1 << letter].ravel(),
        "good_lost": removed[:, :, 1].ravel(),
        "toxic_lost": removed[:, :, 2].ravel(),
        "shapley": np.bincount(letter.ravel(), gone.ravel(), filters).astype(np.int64)[letter].ravel(),
    })


def audit_filters(rows: DataFrame, part: str, failures: dict[str, Column], good: Column, toxic: Column) -> DataFrame:
    """For each value of ``part``, order of the filters and step: what it keeps, removes, loses.

    ``failures`` maps one letter per filter, in ascending order, to the condition
    under which a row fails it. A null part is an empty string, null conditions
    don't hold. A part's ``shapley`` is what the step's filter removes, summed
    over all orders. No rows give no parts.
    """
    names = "".join(failures)
    mask = reduce(lambda a, b: a + b, [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())])
    counts = rows.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), good.alias("good"), toxic.alias("toxic")).groupBy(
        "part", "mask").agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def audit(found: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), len(MEASURES)), np.int64)
        table[found["mask"]] = found[MEASURES]
        result = interactions(table, names)
        result.insert(0, "part", found["part"].iloc[0])
        return result

    # A group has one row per mask, however large the table is.
    return counts.groupBy("part").applyInPandas(audit, (
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long"))


def text_checks(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """What five usual filters look at, one short row per document: lang, short, repetitive, shouting, symbols, copy, good, toxic.

    Null texts are empty. A copy has the text of a row with a smaller doc_id; a
    row without a doc_id is none. Repeated labels of a document count once.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", BLANKS), "")
    rows = docs.select("doc_id", "lang", text.alias("text")).select("doc_id", "lang", "text", words.alias("words")).select(
        "doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 200).alias("short"),
        (2 * F.size(F.array_distinct("words")) < F.size("words")).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 3 * F.char_length("text").cast("long")).alias("shouting"),
        F.col("text").rlike(r"[#$%&*|]").alias("symbols"))
    rows = written(rows, folder, "checked")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Joined by text and id, so that the rows of a common text are spread over all tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").withColumn(
        "copy", F.col("first").isNull() & F.col("doc_id").isNotNull())


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of five filters, by language: short (A), repetitive (B), shouting (C), with symbols (D), copies (E)."""
    rows = text_checks(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), new_folder(spark, "filter_audit"))
    failures = dict(zip("ABCDE", map(F.col, ["short", "repetitive", "shouting", "symbols", "copy"])))
    return audit_filters(rows, "lang", failures, F.col("good"), F.col("toxic"))
