"""Film-rental reports: counts, previews, row changes, and inner, outer and theta joins over
the rental schema (actor, film, film_actor, language, country, city, address, customer,
store, payment). Every function takes the tables as DataFrames."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagegrid.operators import changes


def large_payments(payment: DataFrame, min_amount: float = 10.0, limit: int = 10) -> DataFrame:
    """Payments with amount above ``min_amount``, the first ``limit`` by rental id."""
    return (payment.where(F.col("amount") > F.lit(min_amount).cast("decimal(5,2)"))
            .orderBy("rental_id", "payment_id").limit(limit))


def actor_changes(actor: DataFrame, new_actors: list[tuple[str, str]],
                  stamps: list[datetime.datetime]) -> DataFrame:
    """Insert actors with the next free ids, set their last_update, then delete them,
    reading back the id range after each change. Returns the read-backs with a ``stage``."""
    spark = actor.sparkSession
    top = actor.agg(F.max("actor_id")).scalar()
    first_id = F.coalesce(top, F.lit(0)) + 1
    ids = [first_id + i for i in range(len(new_actors))]
    schema: StructType = actor.schema
    rows = spark.createDataFrame(
        [(i, fn, ln) for i, (fn, ln) in enumerate(new_actors)], "i int, first_name string, last_name string")
    rows = rows.select((first_id + F.col("i")).cast(schema["actor_id"].dataType).alias("actor_id"),
                       "first_name", "last_name",
                       F.lit(datetime.datetime(2020, 9, 8)).cast(schema["last_update"].dataType).alias("last_update"))
    inserted = changes.insert_rows(actor, rows)
    updated = inserted
    for i, stamp in enumerate(stamps):
        updated = changes.update_where(updated, F.col("actor_id") == ids[i],
                                       {"last_update": F.lit(stamp).cast(schema["last_update"].dataType)})
    deleted = updated
    for i in ids:
        deleted = changes.delete_where(deleted, F.col("actor_id") == i)
    window = F.col("actor_id") > (first_id - 2)
    return (inserted.where(window).withColumn("stage", F.lit("inserted"))
            .unionByName(updated.where(window).withColumn("stage", F.lit("updated")))
            .unionByName(deleted.where(F.col("actor_id") > (first_id - 11)).withColumn("stage", F.lit("deleted")))
            .select("stage", *actor.columns))


def actors_by_rating(actor: DataFrame, film_actor: DataFrame, film: DataFrame, rating: str = "PG",
                     limit: int = 10) -> DataFrame:
    """Actors in films of ``rating``, the first ``limit`` by film id."""
    films = film.where(F.col("rating") == rating).select("film_id", "title", "rating")
    return (actor.join(film_actor, "actor_id").join(films, "film_id")
            .select("actor_id", "first_name", "last_name", "film_id", "title", "rating")
            .orderBy("film_id", "actor_id").limit(limit))


def cheap_films(film: DataFrame, language: DataFrame, max_rate: float = 3.0, limit: int = 10) -> DataFrame:
    """Films with rental rate below ``max_rate`` and their language, the first by rate."""
    return (film.where(F.col("rental_rate") < F.lit(max_rate).cast("decimal(4,2)"))
            .join(language, "language_id")
            .select("film_id", "title", "description", "language_id", "name", "rental_rate")
            .orderBy("rental_rate", "film_id").limit(limit))


def city_addresses(city: DataFrame, address: DataFrame, max_city_id: str = "10", limit: int = 10) -> DataFrame:
    """Addresses of cities with id below ``max_city_id`` (a text literal compared as a
    number), the first by city name; the address's city id is kept under its own name."""
    bound = F.lit(max_city_id).cast(city.schema["city_id"].dataType)
    c = city.where(F.col("city_id") < bound)
    a = address.select(F.col("city_id").alias("address_city_id"), "address_id", "postal_code")
    return (c.join(a, c["city_id"] == a["address_city_id"])
            .select("city_id", "city", "country_id", "address_city_id", "address_id", "postal_code")
            .orderBy("city", "address_id").limit(limit))


def country_addresses(country: DataFrame, city: DataFrame, address: DataFrame, name: str,
                      limit: int = 10) -> DataFrame:
    """Addresses in the country ``name`` through left joins (a country without cities or a
    city without addresses still shows, with NULLs), the first by address, NULL last."""
    c = country.where(F.col("country") == name)
    joined = (c.join(city.select("city_id", "city", F.col("country_id").alias("city_country_id")),
                     c["country_id"] == F.col("city_country_id"), "left")
              .join(address.select(F.col("city_id").alias("address_city_id"), "address", "postal_code", "address_id"),
                    F.col("city_id") == F.col("address_city_id"), "left"))
    return (joined.orderBy(F.col("address").asc_nulls_last(), F.col("address_id").asc_nulls_last())
            .limit(limit).select("country_id", "country", "city", "address", "postal_code"))


def language_films(film: DataFrame, language: DataFrame, language_id: int = 1, limit: int = 10) -> DataFrame:
    """Films of one language through a right join with languages, the first by title."""
    f = film.select("film_id", "title", F.col("language_id").alias("film_language_id"))
    joined = f.join(language, f["film_language_id"] == language["language_id"], "right")
    return (joined.where(language["language_id"] == language_id)
            .orderBy(F.col("title").asc_nulls_last(), F.col("film_id").asc_nulls_last()).limit(limit)
            .select("film_id", "title", F.col("film_language_id").alias("language_id"), "name"))


def customers_other_stores(customer: DataFrame, store: DataFrame, min_customer_id: str = "5",
                           limit: int = 10) -> DataFrame:
    """Customers with id above ``min_customer_id`` paired with every store numbered higher
    than their own, by a full outer inequality join; the first by store address, NULL last.
    An inequality join has no key to shuffle on, so Spark evaluates it as a nested-loop join
    that ships the store dimension (one row per store) to every task; the customer filter
    turns the full join into a left join, so the customer side is never shipped."""
    c = customer.select(F.col("store_id").alias("customer_store_id"), "customer_id", "create_date")
    s = store.select("store_id", "manager_staff_id", "address_id")
    joined = c.join(s, c["customer_store_id"] < s["store_id"], "full")
    bound = F.lit(min_customer_id).cast(customer.schema["customer_id"].dataType)
    return (joined.where(F.col("customer_id") > bound)
            .orderBy(F.col("address_id").asc_nulls_last(), "customer_id", F.col("store_id").asc_nulls_last())
            .limit(limit)
            .select("customer_store_id", "customer_id", "create_date", "store_id", "manager_staff_id", "address_id"))
