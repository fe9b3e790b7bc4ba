"""READMEs of renamed repositories: who had a name when a README was fetched under it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs


def name_history(sightings: DataFrame) -> DataFrame:
    """(full_name, id, valid_from, valid_to): which repository had a name from one time until before another.

    ``sightings`` has id, full_name and fetched_at. NULL means from ever and until ever: a name belongs
    to its first owner before it was first seen. Of repositories seen under one name at one time, the
    smallest id counts. Almost every name has one owner only, so few sightings are put in order.
    """
    owners = sightings.groupBy("full_name").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    never = F.lit(None).cast("timestamp_ntz")
    lasting = owners.where("id = last").select("full_name", "id", never.alias("valid_from"), never.alias("valid_to"))
    passed_on = owners.where("id <> last").select("full_name")
    order = Window.partitionBy("full_name").orderBy("fetched_at")
    turns = (sightings.join(passed_on, "full_name", "left_semi").groupBy("full_name", "fetched_at").agg(F.min("id").alias("id"))
             .withColumn("before", F.lag("id").over(order)).where("before is null or before <> id")
             .select("full_name", "id", F.when(F.col("before").isNotNull(), F.col("fetched_at")).alias("valid_from"),
                     F.lead("fetched_at").over(order).alias("valid_to")))
    return lasting.union(turns)


def readmes_across_renames(sightings: DataFrame, readme_payloads: DataFrame) -> DataFrame:
    """Each repository's latest README that is not empty, under whatever name it was fetched."""
    history = name_history(sightings).withColumnRenamed("full_name", "readme_name")
    texts = readme_payloads.select(F.col("full_name").alias("readme_name"), "fetched_at", exprs.decode_base64_text(F.col("content")).alias("readme_text"))
    owned = (texts.where("readme_text <> ''").join(history, "readme_name")
             .where("(valid_from is null or fetched_at >= valid_from) and (valid_to is null or fetched_at < valid_to)"))
    latest = owned.groupBy("id").agg(F.max(F.struct("fetched_at", "readme_name", "readme_text")).alias("_r"))
    names = sightings.groupBy("id").agg(F.max(F.struct("fetched_at", "full_name")).alias("_n"))
    return latest.join(names, "id").select("id", "_n.full_name", "_r.readme_name", "_r.fetched_at", "_r.readme_text")
