"""Incremental loads into staging, final and duplicate-archive tables.

File loads treat every delivery (file_name, landed_at) as one run with load
time = landed_at, processed in landing order. A delivery whose file name is
already in the final table is skipped whole, rows are typed and key-hashed
with the load time as salt, and within a run only the lowest line of each
hash is promoted; the rest is archived. All deliveries are handled in one
set-based pass that gives the same tables as running them one by one.

A ledger lists every line that was loaded. It is written last, so a stopped
load can be run again: archive and final skip rows they already hold, and a
rerun of a finished load finds its lines in the ledger and adds nothing. As the
ledger knows lines, not just file names, a delivery may also arrive in parts.

``continue_files`` keeps the tables up to date over many runs: it also records
the outcome of every delivery, failed ones included, and leaves out deliveries
on record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporion.functions.hashing import content_hash, key_hash, key_part
from emporion.functions.parse import strict_int_error, strip_outer
from emporion.operators.current import first_per_key
from emporion.plans.audit import HISTORY, record_load_counts
from emporion.plans.sessions import SESSION_COLUMNS, hashed_sessions
from emporion.sources.landing import listed, typed_columns
from emporion.sources.store import TableStore
from emporion.specs import FEEDBACK, SESSIONS, SPARK_TYPES, EntitySpec

AUDIT = ["md5_hash", "dv_load_timestamp", "event_id"]


@dataclass(frozen=True)
class FileLoadOptions:
    """Per-entity switches of the file load.

    ``micros_salt`` appends the load time with microseconds to the key hash;
    ``trim_keys`` stores key text stripped (NULL as ''); ``strict_column``
    names an int column whose invalid text fails the whole delivery.
    """

    micros_salt: bool = False
    trim_keys: bool = False
    strict_column: str | None = None


OPTIONS = {FEEDBACK.name: FileLoadOptions(micros_salt=True, trim_keys=True, strict_column="feedback_score")}


@dataclass
class LoadResult:
    final: DataFrame
    archive: DataFrame
    counts: DataFrame


# Up to this number of keys that may repeat, rows stay where they are.
LISTED_REPEATS = 500_000


def mark_first(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``_first``: whether the row comes first among rows sharing ``key``, which is never NULL.

    Most keys occur once. Short hashes tell which may repeat; only their rows are
    compared, and the first positions broadcast. Beyond LISTED_REPEATS such keys,
    all rows are joined with the first positions. Either way these come from a
    map-side combined ``min``: copies of one key that make up a large share of a
    load are never sorted in a single task.
    """
    position, short = F.struct(*[F.col(c) for c in order]), F.xxhash64(key)
    repeats = rows.groupBy(short.alias("_short")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_short")
    few = repeats.count() <= LISTED_REPEATS
    compared = rows.join(F.broadcast(repeats), short == F.col("_short"), "left_semi") if few else rows
    firsts = compared.groupBy(key).agg(F.min(position).alias("_head"))
    return (rows.join(F.broadcast(firsts) if few else firsts, key, "left")
            .withColumn("_first", F.coalesce(position == F.col("_head"), F.lit(True))).drop("_head"))


def _final_schema(spec: EntitySpec) -> str:
    cols = [f"{c} {SPARK_TYPES[k].simpleString()}" for c, k in spec.columns]
    return ", ".join(cols + ["md5_hash string", "dv_load_timestamp timestamp_ntz", "event_id string"])


def _typed_run_rows(raw: DataFrame, spec: EntitySpec, opts: FileLoadOptions) -> DataFrame:
    overrides: dict[str, Column] = {}
    if opts.trim_keys:
        overrides = {k: strip_outer(F.coalesce(F.col(k), F.lit(""))) for k in spec.file_keys}
    typed = raw.select("file_name", "line_no", "landed_at", *typed_columns(spec, "full", overrides))
    parts = [key_part(F.col(k), SPARK_TYPES[spec.kind(k)]) for k in spec.file_keys]
    return typed.withColumns({
        "md5_hash": key_hash(parts, F.col("landed_at"), micros=opts.micros_salt),
        "dv_load_timestamp": F.col("landed_at"),
        "event_id": F.col("file_name"),
    })


def landing_schema(spec: EntitySpec) -> str:
    return ", ".join(f"{c} string" for c in spec.names) + ", file_name string, line_no int, landed_at timestamp_ntz"


def load_schemas(spark: SparkSession, spec: EntitySpec) -> dict[str, StructType]:
    """The columns of the staging, final and archive tables that ``load_files`` fills."""
    empty = spark.createDataFrame([], landing_schema(spec))
    rows = _typed_run_rows(empty, spec, OPTIONS.get(spec.name, FileLoadOptions()))
    return {f"{spec.name}_staging": rows.withColumn("promote", F.lit(True)).schema,
            f"{spec.name}_final": rows.select(*spec.names, *AUDIT).schema, f"{spec.name}_archive": rows.schema}


def _loaded_together(table: DataFrame, time: str, deliveries: DataFrame) -> DataFrame:
    """Key hashes (``_known``) of ``table`` with the load time of one of ``deliveries``, to the second.

    The load time is part of the hash, so no other row can have the hash of a row of these deliveries.
    """
    second = F.date_trunc("second", F.col("landed_at")).alias("_second")
    return (table.select(F.col("md5_hash").alias("_known"), F.date_trunc("second", F.col(time)).alias("_second"))
            .join(F.broadcast(deliveries.select(second).distinct()), "_second", "left_semi").select("_known"))


def load_files(raw: DataFrame, spec: EntitySpec, store: TableStore) -> LoadResult:
    """Load every new delivery of ``raw`` into ``store``'s tables for ``spec``."""
    opts = OPTIONS.get(spec.name, FileLoadOptions())
    final_name, stage_name, archive_name = f"{spec.name}_final", f"{spec.name}_staging", f"{spec.name}_archive"
    final = store.read_or_empty(final_name, _final_schema(spec))

    ledger_name = f"{spec.name}_ledger"
    ledger = store.read_or_empty(ledger_name, "file_name string, landed_at timestamp_ntz, line_no int, md5_hash string, promote boolean")

    # A file name belongs to the delivery that was loaded first; a failed delivery (invalid
    # strict int) loads nothing, so a later delivery of the same name is still eligible.
    bad = strict_int_error(opts.strict_column) if opts.strict_column else F.lit(False)
    per_delivery = listed(raw.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("read"), F.max(bad).alias("failed")))
    owners = ledger.groupBy("file_name").agg(F.min("landed_at").alias("_owner"))
    chosen = listed(per_delivery.filter(~F.col("failed")).join(owners, "file_name", "left")
                    .filter(F.col("_owner").isNull() | (F.col("_owner") == F.col("landed_at")))
                    .groupBy("file_name").agg(F.min("landed_at").alias("landed_at")))

    fresh = raw.join(chosen, ["file_name", "landed_at"], "left_semi")
    begun = ledger.join(chosen, ["file_name", "landed_at"], "left_semi").select("file_name", "landed_at", "line_no")
    if not begun.isEmpty():
        fresh = fresh.join(begun, ["file_name", "landed_at", "line_no"], "left_anti")
    rows = _typed_run_rows(fresh, spec, opts)
    staged = mark_first(rows, "md5_hash", ["landed_at", "file_name", "line_no"]).withColumnRenamed("_first", "promote")
    known = _loaded_together(ledger, "landed_at", chosen)
    if not known.isEmpty():
        staged = (staged.join(known.distinct(), F.col("md5_hash") == F.col("_known"), "left")
                  .withColumn("promote", F.col("promote") & F.col("_known").isNull()))
    staged = store.write(staged.select(*rows.columns, "promote"), stage_name)

    archive_rows = staged.filter(~F.col("promote")).drop("promote")
    existing_archive = store.read(archive_name)
    if existing_archive is not None:
        archive_rows = archive_rows.join(
            existing_archive.select("event_id", "dv_load_timestamp", "line_no"),
            ["event_id", "dv_load_timestamp", "line_no"], "left_anti").select(archive_rows.columns)
    store.append(archive_rows, archive_name)

    promoted = staged.filter("promote").select(*spec.names, *AUDIT)
    held = _loaded_together(final, "dv_load_timestamp", chosen)
    if not held.isEmpty():  # by a run that was cut off
        promoted = promoted.join(held, F.col("md5_hash") == F.col("_known"), "left_anti")
    store.append(promoted, final_name)

    # Lines of these deliveries that an earlier, cut-off run had finished count as well.
    lines = ledger.join(per_delivery, ["file_name", "landed_at"], "left_semi").select("file_name", "landed_at", "promote")
    done = lines.unionByName(staged.select("file_name", "landed_at", "promote")).groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("promote").alias("promoted"))
    owner = F.coalesce("_owner", "_chosen")
    skipped = F.coalesce((F.col("landed_at") > owner) | (~F.col("failed") & (F.col("landed_at") < owner)), F.lit(False))
    counts = (per_delivery.join(owners, "file_name", "left")
              .join(chosen.withColumnRenamed("landed_at", "_chosen"), "file_name", "left")
              .join(done, ["file_name", "landed_at"], "left")
              .select(F.lit(spec.landing).alias("table_name"), "file_name", "landed_at",
                      skipped.alias("skipped"), (F.col("failed") & ~skipped).alias("failed"),
                      F.coalesce("lines", "read").alias("read"), F.coalesce("promoted", F.lit(0)).cast("bigint").alias("promoted"),
                      F.coalesce(F.col("lines") - F.col("promoted"), F.lit(0)).cast("bigint").alias("archived")))
    counts = store.write(counts, f"{spec.name}_load_counts")
    store.append(staged.select("file_name", "landed_at", "line_no", "md5_hash", "promote"), ledger_name)
    return LoadResult(store.read(final_name), store.read(archive_name), counts)


def continue_files(raw: DataFrame, spec: EntitySpec, store: TableStore) -> LoadResult:
    """Load the deliveries of ``raw`` that no earlier run handled; the result's counts list only those.

    The outcome of each delivery is recorded last, so a delivery whose load was cut
    off is loaded again, which adds what was missing. A failed delivery is on
    record too and is not tried again.
    """
    history = store.read(HISTORY)
    if history is not None:
        handled = listed(history.where(F.col("table_name") == spec.landing).select("file_name", "landed_at"))
        raw = raw.join(handled, ["file_name", "landed_at"], "left_anti")
    result = load_files(raw, spec, store)
    record_load_counts(result.counts, store)
    return result


def _session_rows(raw: DataFrame) -> DataFrame:
    return hashed_sessions(raw).withColumns({"dv_load_timestamp": F.col("landed_at"), "event_id": F.col("file_name")})


def session_schemas(spark: SparkSession) -> dict[str, StructType]:
    """The columns of the staging, final and archive tables that ``load_sessions`` fills."""
    rows = _session_rows(spark.createDataFrame([], landing_schema(SESSIONS)))
    return {"sessions_staging": rows.withColumns({"promote": F.lit(True), "kept": F.lit(True)}).schema,
            "sessions_final": rows.select(*SESSION_COLUMNS, *AUDIT).schema, "sessions_archive": rows.schema}


def load_sessions(raw: DataFrame, store: TableStore) -> LoadResult:
    """Session snapshot load: one final row per distinct session, every extra copy archived.

    There is no file guard; staging is replaced on each run and only session
    hashes not yet final are promoted. Rows that are already final or archived
    are not archived again, so a rerun adds no rows at all.
    """
    final_name, stage_name, archive_name = "sessions_final", "sessions_staging", "sessions_archive"
    rows = _session_rows(raw)
    final = store.read("sessions_final")
    staged = mark_first(rows, "md5_hash", ["landed_at", "line_no", "file_name"])
    if final is not None:
        known = final.select(F.col("md5_hash").alias("_known"), F.col("event_id").alias("_file"), F.col("dv_load_timestamp").alias("_time"))
        staged = staged.join(known, F.col("md5_hash") == F.col("_known"), "left").withColumns({
            "promote": F.col("_first") & F.col("_known").isNull(),
            "kept": F.coalesce(F.col("_first") & (F.col("_file") == F.col("event_id")) & (F.col("_time") == F.col("landed_at")), F.lit(False)),
        }).drop("_known", "_file", "_time")
    else:
        staged = staged.withColumns({"promote": F.col("_first"), "kept": F.lit(False)})
    staged = store.write(staged.select(*rows.columns, "promote", "kept"), stage_name)
    extra = staged.filter(~F.col("promote") & ~F.col("kept")).drop("promote", "kept")
    archived = store.read(archive_name)
    if archived is not None:
        place = ["event_id", "dv_load_timestamp", "line_no"]
        extra = extra.join(archived.select(place), place, "left_anti").select(extra.columns)
    store.append(extra, archive_name)
    store.append(staged.filter("promote").select(*SESSION_COLUMNS, *AUDIT), final_name)
    counts = store.write(staged.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("read"), F.count_if("promote").alias("promoted"),
        F.count_if(~F.col("promote") & ~F.col("kept")).alias("archived")), "sessions_load_counts")
    return LoadResult(store.read(final_name), store.read(archive_name), counts)


def staged_api_load(records: DataFrame, spec: EntitySpec, profile: str, key: str, store: TableStore) -> LoadResult:
    """Content-hash staged load of REST records (one run per response).

    ``records`` holds response_id, fetched_at, position and the entity's text
    columns. A record whose content hash is already final is archived;
    otherwise it is staged, and promoted only when no final row has its key
    or hash. Runs apply in fetched_at then response_id order, so the promoted
    rows are the first record of every key over all runs.
    """
    names = spec.names
    final_name, stage_name, archive_name = f"{spec.name}_api_final", f"{spec.name}_api_staging", f"{spec.name}_api_archive"
    typed = records.select("response_id", "fetched_at", "position", *typed_columns(spec, profile))
    fields = sorted(names)
    hashed = typed.withColumns({
        "md5_hash": content_hash([(F.col(c), SPARK_TYPES[spec.kind(c)]) for c in fields]),
        "dv_load_timestamp": F.col("fetched_at"),
    })
    schema = ", ".join([f"{c} {SPARK_TYPES[k].simpleString()}" for c, k in spec.columns]
                       + ["md5_hash string", "dv_load_timestamp timestamp_ntz"])
    final = store.read_or_empty(final_name, schema)
    order = [F.col("fetched_at"), F.col("response_id"), F.col("position")]
    run = F.struct("fetched_at", "response_id")
    known_hash = final.select(F.col("md5_hash").alias("_fh")).distinct()
    new_rows = (hashed.filter(F.col(key).isNotNull())
                .join(final.select(F.col(key).alias("_fk")).distinct(), F.col(key) == F.col("_fk"), "left_anti")
                .join(known_hash, F.col("md5_hash") == F.col("_fh"), "left_anti"))
    promoted = first_per_key(new_rows, [key], order)
    # Once promoted, a hash is final: its copies in later runs are archived.
    promoted_runs = promoted.select(F.col("md5_hash").alias("_ph"), run.alias("_prun"))
    staged = (hashed.join(known_hash, F.col("md5_hash") == F.col("_fh"), "left")
              .join(promoted_runs, F.col("md5_hash") == F.col("_ph"), "left")
              .withColumn("archived", F.col("_fh").isNotNull()
                          | (F.col("_ph").isNotNull() & (run > F.col("_prun"))))
              .drop("_fh", "_ph", "_prun"))
    staged = store.write(staged, stage_name)
    staged.filter("archived").write.mode("append").parquet(store.path(archive_name))
    promoted.select(*names, "md5_hash", "dv_load_timestamp").write.mode("append").parquet(store.path(final_name))
    promoted_ids = promoted.select("response_id", "position", F.lit(True).alias("_promoted"))
    counts = store.write(staged.join(promoted_ids, ["response_id", "position"], "left").groupBy("response_id").agg(
        F.count(F.lit(1)).alias("read"), F.count_if(~F.col("archived")).alias("staged"),
        F.count_if("archived").alias("archived"), F.count_if(F.col("_promoted").isNotNull()).alias("promoted")),
        f"{spec.name}_api_load_counts")
    return LoadResult(store.read(final_name), store.read(archive_name), counts)
