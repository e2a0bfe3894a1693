"""Direct REST load: each successful response is one batch appended to its entity's final table.

A batch is rejected whole when it repeats a primary key, within itself or
against rows already loaded, including batches accepted before it (batches
apply in fetched_at, then response_id order).

Deciding batches one by one would be a sequential loop. Instead, batches are
decided in rounds over (key, batch) pairs: a batch is rejected as soon as
an accepted earlier batch holds one of its keys, and accepted once it is
the earliest remaining batch for every one of its keys. The earliest
undecided batch is always decided, so the rounds end, and the result equals
the one-by-one order. Every round is a grouped aggregate and a join; no
per-key list of batches or pairs of batches is ever built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.functions.hashing import md5_of
from emporion.operators.numbering import number_rows
from emporion.sources.api import records_of
from emporion.sources.landing import typed_columns
from emporion.sources.store import TableStore
from emporion.specs import COMMERCE, FEEDBACK, ORDER_ITEMS, ORDERS, EntitySpec

# Timestamp profile of each entity's direct load: orders know only US formats.
PROFILES = {ORDERS.name: "us", ORDER_ITEMS.name: "iso_us", FEEDBACK.name: "iso_us"}


def _pk_hash(spec: EntitySpec):
    """Digest of the typed primary key; NULL when a key part is NULL."""
    parts = [F.col(k).cast("string") for k in spec.primary_key]
    return F.when(reduce(lambda a, b: a & b, [p.isNotNull() for p in parts]), md5_of(parts))


def _namespaced_key(spec: EntitySpec):
    """The primary-key digest prefixed by the endpoint; NULL when a key part is NULL."""
    pk = _pk_hash(spec)
    return F.when(pk.isNotNull(), F.concat(F.lit(spec.endpoint), pk))


def decide_batches(pairs: DataFrame, preloaded: DataFrame) -> DataFrame:
    """Accept or reject batches given (batch, key) pairs.

    ``pairs`` has columns batch (orderable) and key, one row per record;
    ``preloaded`` holds keys already in the final table. Returns batch and
    accepted (boolean) for every batch.
    """
    spark = pairs.sparkSession
    per_batch = pairs.groupBy("batch").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"))
    blocked_now = (pairs.join(preloaded.select("key").distinct(), "key", "left_semi")
                   .select("batch").distinct())
    status = (per_batch.join(blocked_now.withColumn("_pre", F.lit(True)), "batch", "left")
              .select("batch", F.when((F.col("records") > F.col("keys")) | (F.col("null_keys") > 0)
                             | F.col("_pre").isNotNull(), F.lit("rejected"))
                      .alias("state"))).checkpoint()
    links = pairs.filter(F.col("key").isNotNull()).select("batch", "key").distinct().checkpoint()
    while True:
        undecided = status.filter(F.col("state").isNull()).count()
        if undecided == 0:
            break
        live = links.join(status.filter(F.col("state").isNull() | (F.col("state") == "accepted")), "batch")
        per_key = live.groupBy("key").agg(
            F.min("batch").alias("first_live"),
            F.min(F.when(F.col("state") == "accepted", F.col("batch"))).alias("first_accepted"))
        verdict = (live.filter(F.col("state").isNull()).join(per_key, "key").groupBy("batch").agg(
            F.max(F.col("first_accepted") < F.col("batch")).alias("blocked"),
            F.min(F.col("first_live") == F.col("batch")).alias("free")))
        status = (status.join(verdict, "batch", "left")
                  .select("batch", F.coalesce(
                      F.col("state"),
                      F.when(F.col("blocked"), F.lit("rejected")).when(F.col("free"), F.lit("accepted")))
                      .alias("state"))).checkpoint()
    return status.select("batch", (F.col("state") == "accepted").alias("accepted"))


def load_direct(spark: SparkSession, responses: DataFrame, store: TableStore) -> DataFrame:
    """Append accepted batches of all seven entities; one summary row per endpoint.

    Keys are namespaced by endpoint, so the batches of all entities are
    decided in one pass of rounds.
    """
    batches = number_rows(
        responses.select("response_id", "fetched_at").distinct(),
        [F.col("fetched_at"), F.col("response_id")], "batch")
    keyed, preloaded = {}, []
    for spec in COMMERCE:
        typed = records_of(responses, spec).select(
            "response_id", "fetched_at", "position", *typed_columns(spec, PROFILES.get(spec.name, "full")))
        keyed[spec.name] = (typed.join(batches, ["response_id", "fetched_at"])
                            .withColumn("key", _namespaced_key(spec)))
        existing = store.read(f"{spec.name}_direct_final")
        if existing is not None:
            preloaded.append(existing.select(_namespaced_key(spec).alias("key")))
    pairs = reduce(lambda a, b: a.unionByName(b), [k.select("batch", "key") for k in keyed.values()])
    known = reduce(lambda a, b: a.unionByName(b), preloaded) if preloaded else spark.createDataFrame([], "key string")
    decisions = decide_batches(pairs, known).checkpoint()
    summaries = []
    for spec in COMMERCE:
        accepted = keyed[spec.name].join(decisions.filter("accepted"), "batch", "left_semi")
        accepted.select(*spec.names).write.mode("append").parquet(store.path(f"{spec.name}_direct_final"))
        tag = F.lit(spec.endpoint).alias("endpoint")
        of_endpoint = batches.join(responses.filter(F.col("endpoint") == spec.endpoint)
                                   .select("response_id", "fetched_at"), ["response_id", "fetched_at"], "left_semi")
        per_endpoint = responses.filter(F.col("endpoint") == spec.endpoint).groupBy(tag).agg(
            F.count(F.lit(1)).alias("responses"))
        batch_stats = decisions.join(of_endpoint, "batch", "left_semi").groupBy(tag).agg(
            F.count_if("accepted").alias("batches_loaded"), F.count_if(~F.col("accepted")).alias("batches_rejected"))
        loaded = accepted.groupBy(tag).agg(F.count(F.lit(1)).alias("records_loaded"))
        summaries.append(per_endpoint.join(batch_stats, "endpoint", "left").join(loaded, "endpoint", "left")
                         .select("endpoint", "responses",
                                 *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ("batches_loaded", "batches_rejected", "records_loaded")]))
    return reduce(lambda a, b: a.unionByName(b), summaries)
