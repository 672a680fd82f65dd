"""Copies of each film that a store holds, against the most ever out at once.

Rentals of one copy are merged where they overlap. Each merged one adds a copy at its start and takes one back
at its end; running sums over these moments give the copies out. The sums run month by month, with what was out at
the start of each month added, so a film on which a third of all rentals fall is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEVER = "9999-12-31 00:00:00"


def _seconds(text: str) -> Column:
    """Seconds of a ``YYYY-MM-DD HH:MM:SS`` text since a fixed day, without regard to time zones."""
    hours, minutes, seconds = (F.substring(text, at, 2).cast("bigint") for at in (12, 15, 18))
    return F.unix_date(F.to_date(F.substring(text, 1, 10))).cast("bigint") * 86400 + hours * 3600 + minutes * 60 + seconds


def film_stock_use(inventory: DataFrame, payments: DataFrame) -> DataFrame:
    """Per store and film: copies, most out at one moment and when that was first reached, and the hours in which
    all were out, up to the latest rental."""
    film = ["store_id", "film_id"]
    copies = inventory.groupBy(*film).agg(F.count(F.lit(1)).alias("copies"))
    rentals = (payments.where("rental_date is not null").select("inventory_id", "rental_date", F.coalesce("return_date", F.lit(NEVER)).alias("end"))
               .distinct().where("end > rental_date"))
    of_copy = Window.partitionBy("inventory_id").orderBy("rental_date", "end")
    back = F.max("end").over(of_copy.rowsBetween(Window.unboundedPreceding, -1))
    apart = rentals.withColumn("new", F.when(back >= F.col("rental_date"), 0).otherwise(1))
    spells = (apart.withColumn("spell", F.sum("new").over(of_copy)).groupBy("inventory_id", "spell")
              .agg(F.min("rental_date").alias("begin"), F.max("end").alias("end")).join(inventory.select("inventory_id", *film), "inventory_id"))
    moments = (spells.select(*film, F.explode(F.array(F.struct(F.col("begin").alias("time"), F.lit(1).alias("change")),
                                                       F.struct(F.col("end").alias("time"), F.lit(-1).alias("change")))).alias("m"))
               .select(*film, "m.*").groupBy(*film, "time").agg(F.sum("change").alias("change")).withColumn("month", F.substring("time", 1, 7)))

    of_film = Window.partitionBy(*film).orderBy("month")
    months = (moments.groupBy(*film, "month").agg(F.sum("change").alias("total"), F.min("time").alias("first"))
              .select(*film, "month", F.coalesce(F.sum("total").over(of_film.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                      F.lead("first").over(of_film).alias("next_month")))
    in_month = Window.partitionBy(*film, "month").orderBy("time")
    states = (moments.withColumn("out", F.sum("change").over(in_month)).withColumn("until", F.lead("time").over(in_month))
              .join(months, [*film, "month"]).join(copies, film)
              .select(*film, "copies", "time", (F.col("out") + F.col("before")).alias("out"), F.coalesce("until", "next_month", F.lit(NEVER)).alias("until")))
    latest = payments.select(F.max("rental_date").alias("latest"))
    held = (F.when(F.col("out") == F.col("copies"), F.greatest(_seconds("stop") - _seconds("time"), F.lit(0))).otherwise(0))
    use = (states.withColumn("stop", F.least("until", latest.scalar())).groupBy(*film)
           .agg(F.max("out").alias("peak_out"),
                F.min(F.struct((-F.col("out")).alias("out"), "time")).alias("first"), (F.sum(held) / 3600).alias("hours")))
    return copies.join(use, film, "left").select(
        *film, "copies", F.coalesce("peak_out", F.lit(0)).cast("bigint").alias("peak_out"), F.when(F.col("peak_out") > 0, F.col("first.time")).alias("peak_from"),
        F.coalesce("hours", F.lit(0.0)).alias("sold_out_hours"))


def run_film_stock_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return film_stock_use(spark.read.parquet(f"{source_dir}/inventory.parquet"), spark.read.parquet(f"{source_dir}/payment.parquet"))


# For every moment at which a rental starts or ends, the copies out are counted directly.
FILM_STOCK_USE_SQL = """
WITH r AS (SELECT DISTINCT i.store_id, i.film_id, p.inventory_id, CAST(rental_date AS TIMESTAMP) AS a, coalesce(CAST(return_date AS TIMESTAMP), TIMESTAMP '9999-01-01') AS b
           FROM payment p JOIN inventory i USING (inventory_id) WHERE rental_date IS NOT NULL AND (return_date IS NULL OR return_date > rental_date)),
t AS (SELECT DISTINCT store_id, film_id, unnest([a, b]) AS t FROM r),
o AS (SELECT t.store_id, t.film_id, t.t, count(DISTINCT inventory_id) AS n FROM t LEFT JOIN r ON r.store_id = t.store_id AND r.film_id = t.film_id AND a <= t.t AND t.t < b GROUP BY 1, 2, 3),
c AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY 1, 2),
l AS (SELECT max(CAST(rental_date AS TIMESTAMP)) AS latest FROM payment),
s AS (SELECT o.*, copies, least(lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t), latest) AS stop FROM o JOIN c USING (store_id, film_id), l),
u AS (SELECT store_id, film_id, max(n) AS peak, arg_min(t, (-n, t)) AS since,
             sum(CASE WHEN n = copies AND stop > t THEN date_diff('second', t, stop) ELSE 0 END) / 3600.0 AS hours FROM s GROUP BY 1, 2)
SELECT store_id, film_id, copies, coalesce(peak, 0) AS peak_out, CASE WHEN peak > 0 THEN strftime(since, '%Y-%m-%d %H:%M:%S') END AS peak_from,
       CAST(coalesce(hours, 0) AS DOUBLE) AS sold_out_hours FROM c LEFT JOIN u USING (store_id, film_id)"""
