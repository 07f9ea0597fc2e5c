"""Repairing centre postcodes, without which a centre has no place in the geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.functions import first_part
from dosemart.operators import similar_texts
from dosemart.session import stored
from dosemart.sources.tables import read_table


def repair_centre_postcodes(centres: DataFrame, communes: DataFrame, most: int = 2) -> DataFrame:
    """``id, com_cp, repaired_cp, edits`` of every centre whose postcode no commune has.

    A postcode that is right up to its first '.' and surrounding spaces is repaired with 0 edits.
    Otherwise postcode and commune name are compared with those of every commune, and the
    postcode that takes the fewest edits of both together is the repair, if these are ``most`` at
    most and no other postcode takes as few. What a centre lacks costs no edits.
    Postcodes starting '99' lie abroad and are left out.
    """
    places = stored(communes.select("code_postal", F.lower("nom_commune_complet").alias("place"))
                    .dropna(subset=["code_postal"]).distinct(), "places")
    codes = places.select("code_postal").distinct()
    broken = stored(centres.where(F.col("com_cp").isNull() | ~F.col("com_cp").startswith("99"))
                    .join(codes, F.col("com_cp") == F.col("code_postal"), "left_anti")
                    .select("id", "com_cp", F.trim(first_part(F.col("com_cp"))).alias("cp"),
                            F.lower("com_nom").alias("name")), "broken")
    asked = broken.select("cp", "name").distinct()
    right = asked.join(codes, F.col("cp") == F.col("code_postal")).select("cp", "name", "code_postal", F.lit(0).alias("edits"))
    wrong = stored(asked.join(codes, F.col("cp") == F.col("code_postal"), "left_anti"), "wrong")
    named = places.dropna(subset=["place"])

    near_names = similar_texts(wrong.select("name"), named.select("place"), most)
    by_name = (wrong.join(near_names, wrong["name"] == near_names["text"])
               .join(named, F.col("similar") == F.col("place"))
               .select("cp", "name", "code_postal",
                       (F.col("edits") + F.coalesce(F.levenshtein("cp", "code_postal"), F.lit(0))).alias("edits")))
    unnamed = wrong.where("name is null")
    near_codes = similar_texts(unnamed.select("cp"), named.select("code_postal"), most)
    by_code = (unnamed.join(near_codes, unnamed["cp"] == near_codes["text"])
               .select("cp", "name", F.col("similar").alias("code_postal"), "edits"))
    found = right.union(by_name).union(by_code)
    # A centre with neither is equally near to every postcode: that is a repair only if there is just one.
    some = named.select("code_postal").distinct().limit(2).collect()
    if len(some) == 1:
        found = found.union(unnamed.where("cp is null").select("cp", "name", F.lit(some[0][0]), F.lit(0)))

    # Of the postcodes with the fewest edits, the first and the last are one if there is no other.
    best = (found.where(F.col("edits") <= most).groupBy("cp", "name")
            .agg(F.min(F.struct("edits", "code_postal")).alias("first"),
                 F.max(F.struct(-F.col("edits"), "code_postal")).alias("last"))
            .where("first.code_postal = last.code_postal")
            .select(F.col("cp").alias("_cp"), F.col("name").alias("_name"), F.col("first.code_postal").alias("repaired_cp"),
                    F.col("first.edits").cast("int").alias("edits")))
    same = F.col("cp").eqNullSafe(F.col("_cp")) & F.col("name").eqNullSafe(F.col("_name"))
    return broken.join(best, same, "left").select("id", "com_cp", "repaired_cp", "edits")


def run_repair_centre_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_centre_postcodes(read_table(spark, tables_dir, "centres"), read_table(spark, tables_dir, "communes"))
