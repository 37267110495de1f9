"""Real places behind spelled addresses, and sales per place.

One city is written with and without accents, in other cases, with spaces or a typing
error, which splits its buyers over several addresses. Spellings of one zip prefix and state
that differ in at most one character are one place.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import line_revenue
from marketlens.session import ensure_checkpoint_dir

PERSON = "customer_unique_id"
ADDRESS = ["customer_zip_code_prefix", "customer_state", "customer_city"]


def plain_name(name: str) -> str:
    """A name without case, accents and white space."""
    letters = unicodedata.normalize("NFD", name.casefold())
    return "".join(c for c in letters if not unicodedata.combining(c) and not c.isspace())


def _plain_names(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else plain_name(n) for n in names.to_pylist()], pa.string())


def similar_names(names: DataFrame, within: list[str]) -> DataFrame:
    """Links (within, a, b) that join all names one inserted, removed or replaced character apart.

    ``names`` has distinct names. Every name files itself under its neighbours' keys:
    with one character masked, and with one removed. Names that share a masked key all
    differ in that character at most, so each is linked to the smallest of them only. A
    name with a character removed is linked where that is a name itself. So no two names are
    compared that aren't similar.
    """
    places = F.when(F.char_length("name") > 0, F.sequence(F.lit(1), F.char_length("name"))).otherwise(F.array().cast("array<int>"))
    keys = names.select(*within, "name", F.explode(places).alias("i"))
    head, tail = F.substring(F.col("name"), F.lit(1), F.col("i") - 1), F.substring(F.col("name"), F.col("i") + 1, F.char_length("name"))
    keys = keys.select(*within, "name", "i", head.alias("head"), tail.alias("tail"))
    masked = keys.groupBy(*within, "head", "i", "tail").agg(F.min("name").alias("a"), F.count("*").alias("n"))
    replaced = keys.join(masked.where("n > 1"), [*within, "head", "i", "tail"]).select(*within, "a", F.col("name").alias("b"))
    shorter = keys.select(*within, F.concat("head", "tail").alias("a"), F.col("name").alias("b"))
    return replaced.union(shorter.join(names.withColumnRenamed("name", "a"), [*within, "a"]).select(*within, "a", "b")).where("a <> b").distinct()


def linked_groups(names: DataFrame, links: DataFrame, within: list[str]) -> DataFrame:
    """Add ``first``, the smallest name that chains of links reach; takes as many rounds as the longest chain."""
    both = links.union(links.select(*within, F.col("b"), F.col("a"))).distinct().checkpoint()
    groups = names.withColumn("first", F.col("name")).checkpoint()
    while True:
        near = both.join(groups.select(*within, F.col("name").alias("a"), "first"), [*within, "a"])
        near = near.groupBy(*within, F.col("b").alias("name")).agg(F.min("first").alias("_near"))
        lower = F.least("first", "_near")
        step = groups.join(near, [*within, "name"], "left").select(*within, "name", lower.alias("first"), (lower < F.col("first")).alias("_moved"))
        step = step.checkpoint()
        groups = step.drop("_moved")
        if step.where("_moved").isEmpty():
            return groups


def address_places(customers: DataFrame) -> DataFrame:
    """The place of every spelled address: ADDRESS, rows (customers that spell it so), state and place."""
    ensure_checkpoint_dir(customers.sparkSession)
    within = ["customer_zip_code_prefix", "state"]
    spelled = customers.groupBy(*ADDRESS).agg(F.count("*").alias("rows"))
    # Text functions can't take accents off; only distinct spellings go through Python.
    plain = F.arrow_udf(_plain_names, "string")
    state = F.upper(F.regexp_replace("customer_state", r"(?U)\s", ""))
    spelled = spelled.select("*", state.alias("state"), plain("customer_city").alias("name")).checkpoint()
    names = spelled.select(*within, "name").distinct()
    groups = linked_groups(names, similar_names(names, within), within)
    return spelled.join(groups, [*within, "name"]).select(*ADDRESS, "rows", "state", F.col("first").alias("place"))


def sales_by_matched_place(fact: DataFrame, customers: DataFrame, places: DataFrame) -> DataFrame:
    """Revenue per place where a buyer has an address, each fact row once per place, and per state.

    ``places`` are the stored ``address_places`` of ``customers``. A place is named
    by its most frequent spelling, ties by the smallest.
    """
    place = ["customer_zip_code_prefix", "state", "place"]
    per_city = places.groupBy(*place, "customer_city").agg(F.sum("rows").alias("rows"))
    named = per_city.groupBy(*place).agg(
        F.min(F.struct((-F.col("rows")).alias("few"), "customer_city"))["customer_city"].alias("customer_city"),
        F.count("*").alias("spelling_count"),
    )
    spent = fact.groupBy(PERSON).agg(F.sum(line_revenue()).alias("_spent"))
    homes = customers.select(PERSON, *ADDRESS).distinct().join(places, ADDRESS).select(PERSON, *place).distinct()
    sales = spent.join(homes, PERSON).groupBy(*place).agg(F.coalesce(F.sum("_spent"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"))
    states = sales.groupBy("state").agg(F.sum("total_revenue").cast("decimal(38,2)").alias("state_revenue"))
    return sales.join(named, place).join(states, "state").select(
        F.col("state").alias("customer_state"), "customer_zip_code_prefix", "customer_city", "spelling_count",
        "total_revenue", "state_revenue",
    )
