"""Buyers behind customer ids: ids with one name and one delivery place belong together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from shopframe.operators.components import smallest_reachable, star_links
from shopframe.sources.model import as_model


@pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """The name in Unicode form NFC, in lower case, with single spaces between its words."""
    return names.map(lambda n: " ".join(unicodedata.normalize("NFC", n).lower().split()), na_action="ignore")


def resolve_customer_identities(spark: SparkSession, source) -> DataFrame:
    """Each customer id with the smallest id of its buyer and the number of that buyer's ids.

    Two ids are linked if they share a name and a postal code that their order
    lines shipped to; ids connected by a chain of links are one buyer. NULL and
    empty names link nothing. Orders are read only for ids whose name another id
    has too, and a name and place shared by many ids links each of them with the
    smallest one.
    """
    m = as_model(spark, source)
    names = (m.customers.select("customer_id", "customer_name").where("customer_id IS NOT NULL").distinct()
             .select("customer_id", plain_name("customer_name").alias("name")).where("name != ''").distinct())
    shared = names.groupBy("name").agg(F.count(F.lit(1)).alias("ids")).where("ids > 1")
    namesakes = names.join(shared.select("name"), "name", "left_semi")
    orders = (m.orders.select("customer_id", "order_id").where("order_id IS NOT NULL").distinct()
              .join(namesakes, "customer_id", "left_semi"))
    places = (m.lines.select("order_id", "postal_code").where("order_id IS NOT NULL AND postal_code IS NOT NULL")
              .distinct().join(orders, "order_id").select("customer_id", "postal_code").distinct())
    roots = smallest_reachable(star_links(namesakes.join(places, "customer_id"), ["name", "postal_code"], "customer_id"))
    ids = m.customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
    buyers = ids.join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("buyer_id"))
    sizes = buyers.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("id_count"))
    return buyers.join(sizes, "buyer_id").select("customer_id", "buyer_id", "id_count")
