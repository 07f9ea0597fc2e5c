"""Centres as places and as records: who is nearest, who is the same, what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosemart.functions import as_decimal_text, int_or_null
from dosemart.operators import components
from dosemart.plans.centres import DEFAULT_OPEN_DAY, open_on
from dosemart.plans.feeds import snapshot_rows
from dosemart.schemas import CENTRES
from dosemart.session import stored
from dosemart.sources.tables import read_table

EARTH_KM = 6371.0
#: Width of the first search grid, and how much wider each next one is.
FIRST_CELL_KM, WIDER = 4.0, 4.0
_KEY_COLUMNS = ("nom", "com_cp", "rdv_site_web")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), F.greatest(F.lit(0.0), chord))))


def _cells(lat: Column, lon: Column, width_km: float, around: int = 0) -> Column:
    """The cell of a place in a cubic grid through the globe, or all cells up to ``around``
    steps from it. In space there is no date line, and cells do not narrow at the poles."""
    flat = F.cos(F.radians(lat))
    place = (flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat)))
    steps = [F.floor(x * (EARTH_KM / width_km)).cast("long") for x in place]
    packed = lambda i, j, k: (steps[0] + i) * (1 << 40) + (steps[1] + j) * (1 << 20) + (steps[2] + k)
    span = range(-around, around + 1)
    return F.array(*[packed(i, j, k) for i in span for j in span for k in span])


def nearest_open_centre(communes: DataFrame, centres: DataFrame, day: str = DEFAULT_OPEN_DAY,
                        first_cell_km: float = FIRST_CELL_KM) -> DataFrame:
    """For every commune with coordinates, the centre nearest to it of those open on ``day``.

    Places are searched in grids of growing width. A centre at most one cell width away
    lies in the cell of a place or in one next to it, so a place whose best find is that
    near is done, and only the others go on to the next, wider grid: dense areas are settled
    in small cells, remote ones among few centres. Communes and centres at one place are
    searched as one. Equally near centres give the smallest gid; without any open
    centre, gid and distance are NULL.
    """
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    sites = stored(centres.where(open_on(day) & F.col("gid").isNotNull())
                   .select("gid", F.col("lat_coor1").cast("double").alias("lat"), F.col("long_coor1").cast("double").alias("lon"))
                   .where(known("lat") & known("lon")).groupBy("lat", "lon").agg(F.min("gid").alias("gid")), "sites")
    asked = stored(communes.select("id", "code_commune_insee", "code_postal", "latitude", "longitude")
                   .where(known("latitude") & known("longitude")).repartition("id").distinct(), "asked")
    places = stored(asked.select("latitude", "longitude").distinct(), "places")
    found, width, open_places = None, first_cell_km, not sites.isEmpty()
    while open_places:
        near = places.withColumn("cell", F.explode(_cells(F.col("latitude"), F.col("longitude"), width, 1)))
        held = sites.withColumn("cell", _cells(F.col("lat"), F.col("lon"), width)[0])
        away = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        best = (near.join(held, "cell").groupBy("latitude", "longitude")
                .agg(F.min(F.struct(away.alias("distance_km"), "gid")).alias("best"))
                .select("latitude", "longitude", "best.gid", "best.distance_km"))
        # The widest cells hold half the globe each: nothing is farther than those around.
        last = width >= 2 * EARTH_KM
        sure = stored(best if last else best.where(F.col("distance_km") <= width * (1 - 1e-9)), "nearest")
        found = sure if found is None else found.union(sure)
        places = stored(places.join(sure, ["latitude", "longitude"], "left_anti"), "places")
        open_places, width = not last and not places.isEmpty(), min(width * WIDER, 2 * EARTH_KM)
    if found is None:
        found = places.select("latitude", "longitude", F.lit(None).cast("long").alias("gid"),
                              F.lit(None).cast("double").alias("distance_km"))
    return (asked.join(found, ["latitude", "longitude"], "left")
            .select("id", "code_commune_insee", "code_postal", F.col("gid").cast("long").alias("gid"), "distance_km"))


def dose_access_by_commune(communes: DataFrame, centres: DataFrame, allocations: DataFrame,
                           radius_km: float = 30.0) -> DataFrame:
    """``id, code_commune_insee, centres, doses``: what each commune with coordinates can count on nearby.

    centres are those at most ``radius_km`` away. Each shares its allocated doses equally among all
    communes that near, and doses adds up a commune's shares. The doses of all communes together are
    thus those of all centres that reach one. A centre lies where its newest record with
    coordinates, by id, puts it. Communes at one place count as one in the search, and so do centres.
    """
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    asked = stored(communes.select("id", "code_commune_insee", "latitude", "longitude")
                   .where(known("latitude") & known("longitude")).repartition("id").distinct(), "asked")
    given = allocations.groupBy("id_centre").agg(F.sum(int_or_null(F.col("doses_allouees"))).alias("doses"))
    located = (centres.select("id", "gid", F.col("lat_coor1").cast("double").alias("lat"), F.col("long_coor1").cast("double").alias("lon"))
               .where(F.col("gid").isNotNull() & known("lat") & known("lon"))
               .groupBy("gid").agg(F.max_by(F.struct("lat", "lon"), "id").alias("at")))
    sites = (located.join(given, as_decimal_text(F.col("gid")) == F.col("id_centre"), "left")
             .groupBy("at.lat", "at.lon").agg(F.count("*").alias("centres"), F.coalesce(F.sum("doses"), F.lit(0)).alias("doses")))
    places = asked.groupBy("latitude", "longitude").agg(F.count("*").alias("communes"))
    near = (places.withColumn("cell", F.explode(_cells(F.col("latitude"), F.col("longitude"), radius_km, 1)))
            .join(sites.withColumn("cell", _cells(F.col("lat"), F.col("lon"), radius_km)[0]), "cell")
            .where(distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= radius_km))
    near = stored(near.drop("cell"), "near")
    sharing = near.groupBy("lat", "lon").agg(F.sum("communes").alias("sharing"))
    shares = (near.join(sharing, ["lat", "lon"]).groupBy("latitude", "longitude")
              .agg(F.sum("centres").alias("centres"), F.sum(F.col("doses") / F.col("sharing")).alias("doses")))
    return (asked.join(shares, ["latitude", "longitude"], "left")
            .select("id", "code_commune_insee", F.coalesce("centres", F.lit(0)).alias("centres"),
                    F.coalesce("doses", F.lit(0.0)).alias("doses")))


def name_key(name: Column) -> Column:
    """A centre's name for comparison: lower case, single spaces, none around it."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def merge_centre_records(centres: DataFrame) -> DataFrame:
    """Which records describe the same centre: ``id, gid, centre_id, records``.

    Records with the same number are linked, and so are records with the same name key
    and postcode. centre_id is the smallest id that links reach, records how many do.
    Every record is linked to one of those that share a value, not to all of them.
    """
    rows = stored(centres.select("id", F.xxhash64("id").alias("node"), "gid", name_key(F.col("nom")).alias("name"),
                                 "com_cp"), "records")
    links = None
    for keys in (["gid"], ["name", "com_cp"]):
        shared = rows.dropna(subset=keys)
        hubs = shared.groupBy(*keys).agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
        found = shared.join(hubs, keys).select(F.col("node").alias("a"), "b")
        links = found if links is None else links.union(found)
    rooted = stored(rows.select("id", "gid", "node").join(components(links), "node", "left")
                    .select("id", "gid", F.coalesce("root", "node").alias("root")), "rooted")
    groups = rooted.groupBy("root").agg(F.min("id").alias("centre_id"), F.count("*").alias("records"))
    return rooted.join(groups, "root").select("id", "gid", "centre_id", "records")


def centre_history(snapshots: DataFrame) -> DataFrame:
    """Dated versions of every centre's name, postcode and booking site.

    ``snapshots``: execution_date, row_no and fields of each record of each archived
    snapshot of centres (see ``snapshot_rows``). Snapshots with another number of fields are ignored.
    A version lasts over successive snapshots that describe the centre alike, and ends
    with the first that does not or that lacks it. The last record of a number counts.
    """
    at = {name: i for i, name in enumerate(CENTRES.column_names)}
    field = lambda name: F.col("fields")[at[name]].alias(name)
    whole = snapshots.where(F.size("fields") == CENTRES.width)
    # One row for each day with a snapshot.
    days = whole.select("execution_date").distinct().select(
        "execution_date", F.row_number().over(Window.orderBy("execution_date")).alias("day"),
        F.lead("execution_date").over(Window.orderBy("execution_date")).alias("next_date"))
    described = (whole.select("execution_date", "row_no", field("gid"), F.struct(*map(field, _KEY_COLUMNS)).alias("now"))
                 .where("gid is not null").groupBy("execution_date", "gid")
                 .agg(F.max_by("now", "row_no").alias("now")).join(F.broadcast(days), "execution_date"))
    # From here on a centre has at most one row for each day.
    order = Window.partitionBy("gid").orderBy("day")
    goes_on = (F.lag("day").over(order) == F.col("day") - 1) & F.lag("now").over(order).eqNullSafe(F.col("now"))
    begun = described.withColumn("begins", F.coalesce(~goes_on, F.lit(True)).cast("int"))
    return (begun.withColumn("version", F.sum("begins").over(order)).groupBy("gid", "version")
            .agg(F.first("now").alias("now"), F.min("execution_date").alias("valid_from"),
                 F.max_by("next_date", "day").alias("valid_to"))
            .select("gid", "now.*", "valid_from", "valid_to"))


def run_nearest_open_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_open_centre(read_table(spark, tables_dir, "communes"), read_table(spark, tables_dir, "centres"))


def run_dose_access_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dose_access_by_commune(*(read_table(spark, tables_dir, name) for name in ("communes", "centres", "allocations")))


def run_merge_centre_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_centre_records(read_table(spark, tables_dir, "centres"))


def run_centre_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "feed_files").where(F.col("feed") == CENTRES.name)
    return centre_history(snapshot_rows(files))
