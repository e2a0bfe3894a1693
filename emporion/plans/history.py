"""Histories that the current rows of the warehouse do not show: changed deliveries and former addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporion.functions.parse import strip_outer
from emporion.operators.current import first_per_key, normalized_key
from emporion.plans.audit import run_key
from emporion.sources.landing import first_landings, redeliveries, without_redeliveries
from emporion.specs import EntitySpec


def redelivery_changes(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Values that differ between a file's first delivery and each later one of its name.

    Rows match on their normalised business key, wherever they stand in the file;
    of rows sharing a key the lowest line counts. A key that only one delivery
    has counts as all null in the other. Only files delivered again are shuffled.
    """
    later = redeliveries(raw)
    first = first_landings(raw.join(F.broadcast(later.select("file_name").distinct()), "file_name", "left_semi"))
    key = F.concat_ws("|", *run_key(spec))

    def lines(deliveries: DataFrame) -> DataFrame:
        own = raw.join(F.broadcast(deliveries), ["file_name", "landed_at"], "left_semi").withColumn("key_text", key)
        kept = first_per_key(own, ["file_name", "landed_at", "key_text"], [F.col("line_no")])
        return kept.select("file_name", "landed_at", "key_text", F.struct(*spec.names).alias("value"))

    # Each later delivery is compared with a copy of the first one's rows.
    before = lines(first).drop("landed_at").join(later, "file_name").withColumnRenamed("value", "old")
    after = lines(later).withColumnRenamed("value", "new")
    both = before.join(after, ["file_name", "landed_at", "key_text"], "full")
    pairs = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in spec.names]))
    return (both.select(F.lit(spec.landing).alias("table_name"), "file_name", "landed_at", "key_text", pairs.alias("pair"))
            .select("table_name", "file_name", "landed_at", "key_text", "pair.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def _place(column: str) -> Column:
    return F.upper(strip_outer(column))


def address_history(users: DataFrame) -> DataFrame:
    """Every address a customer has had: ``valid_from`` until ``valid_to``, which is null for the latest.

    Redeliveries are ignored. Case and outer spaces never start a version; going
    back to an earlier address does. The windows run over one customer's rows,
    cut to one for each landing time before they are shuffled.
    """
    rows = without_redeliveries(users).withColumn("userid", normalized_key("user_name")).where("userid != ''")
    rows = first_per_key(rows, ["userid", "landed_at"], [F.col("line_no").desc(), F.col("file_name").desc()])
    address = ["userzipcode", "usercity", "userstate"]
    rows = rows.select("userid", "landed_at", strip_outer("customer_zip_code").alias("userzipcode"),
                       _place("customer_city").alias("usercity"), _place("customer_state").alias("userstate"))
    own = Window.partitionBy("userid").orderBy("landed_at")
    before = F.lag(F.struct(*address)).over(own)
    starts = rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*address)))
    return starts.select("userid", *address, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(own).alias("valid_to"))
