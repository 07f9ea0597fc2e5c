"""Schemas of the six base tables and the registry of landed feeds.

Column names keep the feeds' French spelling because they are the public
surface of the datamart. A feed's CSV carries the columns of its table in
this order, without ``id`` and ``execution_date``, which the load adds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column types used by the typed loads. Each is a name understood by
# ``dosemart.sources.typed``; "text255" is text limited to 255 characters.
STRING, INT, DATE, DECIMAL, DOUBLE, TIMESTAMP, BOOLEAN, TEXT255 = (
    "string", "int", "date", "decimal", "double", "timestamp", "boolean", "text255")

_SPARK_TYPES = {
    STRING: T.StringType(),
    TEXT255: T.StringType(),
    INT: T.IntegerType(),
    DATE: T.DateType(),
    DECIMAL: T.DecimalType(38, 18),
    DOUBLE: T.DoubleType(),
    TIMESTAMP: T.TimestampNTZType(),
    BOOLEAN: T.BooleanType(),
}


@dataclass(frozen=True)
class Feed:
    """A landed feed: its name in ``feed_files``, its table and its columns."""

    name: str
    table: str
    columns: tuple[tuple[str, str], ...]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def load_schema(self) -> T.StructType:
        """Schema of the typed base table: id, the feed columns, run date."""
        fields = [T.StructField("id", T.LongType())]
        fields += [T.StructField(c, _SPARK_TYPES[t]) for c, t in self.columns]
        fields.append(T.StructField("execution_date", T.DateType()))
        return T.StructType(fields)


APPOINTMENTS = Feed("appointments", "appointments", (
    ("code_region", STRING), ("region", STRING), ("departement", STRING),
    ("id_centre", STRING), ("nom_centre", STRING), ("rang_vaccinal", INT),
    ("date_debut_semaine", DATE), ("nb", INT), ("nb_rdv_cnam", INT),
    ("nb_rdv_rappel", INT),
))

CENTRES = Feed("centres", "centres", (
    ("gid", INT), ("nom", STRING), ("arrete_pref_numero", STRING),
    ("xy_precis", STRING), ("id_adr", STRING), ("adr_num", STRING),
    ("adr_voie", STRING), ("com_cp", STRING), ("com_insee", STRING),
    ("com_nom", STRING), ("lat_coor1", DECIMAL), ("long_coor1", DECIMAL),
    ("structure_siren", STRING), ("structure_type", STRING),
    ("structure_rais", STRING), ("structure_num", STRING),
    ("structure_voie", STRING), ("structure_cp", STRING),
    ("structure_insee", STRING), ("structure_com", STRING),
    ("_userid_creation", STRING), ("_userid_modification", STRING),
    ("_edit_datemaj", TIMESTAMP), ("lieu_accessibilite", STRING),
    ("rdv_lundi", STRING), ("rdv_mardi", STRING), ("rdv_mercredi", STRING),
    ("rdv_jeudi", STRING), ("rdv_vendredi", STRING), ("rdv_samedi", STRING),
    ("rdv_dimanche", STRING), ("rdv", STRING), ("date_fermeture", DATE),
    ("date_ouverture", DATE), ("rdv_site_web", STRING), ("rdv_tel", STRING),
    ("rdv_tel2", STRING), ("rdv_modalites", STRING),
    ("rdv_consultation_prevaccination", STRING),
    ("centre_svi_repondeur", STRING), ("centre_fermeture", STRING),
    ("reserve_professionels_sante", BOOLEAN), ("centre_type", STRING),
))

ALLOCATIONS = Feed("allocations", "allocations", (
    ("id_centre", STRING), ("date_debut_semaine", DATE), ("code_region", STRING),
    ("nom_region", STRING), ("code_departement", STRING),
    ("nom_departement", STRING), ("commune_insee", STRING),
    ("nom_centre", STRING), ("nombre_ucd", STRING), ("doses_allouees", STRING),
    ("rdv_pris", STRING),
))

GEO = Feed("geo", "communes", (
    ("code_commune_insee", STRING), ("nom_commune_postal", STRING),
    ("code_postal", STRING), ("libelle_acheminement", STRING),
    ("ligne_5", STRING), ("latitude", DOUBLE), ("longitude", DOUBLE),
    ("code_commune", STRING), ("article", STRING), ("nom_commune", STRING),
    ("nom_commune_complet", STRING), ("code_departement", STRING),
    ("nom_departement", STRING), ("code_region", STRING), ("nom_region", STRING),
))

STOCK = Feed("stock", "stock", (
    ("code_departement", STRING), ("departement", STRING),
    ("raison_sociale", STRING), ("libelle_pui", STRING), ("finess", STRING),
    ("type_de_vaccin", STRING), ("nb_ucd", INT), ("nb_doses", INT),
    ("date", DATE),
))

COVERAGE = Feed("coverage", "coverage", (
    ("date_reference", DATE), ("semaine_injection", TEXT255),
    ("region_residence", TEXT255), ("libelle_region", TEXT255),
    ("departement_residence", TEXT255), ("libelle_departement", TEXT255),
    ("population_insee", TEXT255), ("classe_age", TEXT255),
    ("libelle_classe_age", TEXT255), ("type_vaccin", TEXT255),
    ("effectif_1_inj", TEXT255), ("effectif_termine", TEXT255),
    ("effectif_cumu_1_inj", TEXT255), ("effectif_cumu_termine", TEXT255),
    ("taux_1_inj", TEXT255), ("taux_termine", TEXT255),
    ("taux_cumu_1_inj", TEXT255), ("taux_cumu_termine", TEXT255),
    ("date", DATE), ("effectif_rappel", TEXT255),
    ("effectif_cumu_rappel", TEXT255),
    ("effectif_rappel_parmi_eligible", TEXT255),
    ("effectif_eligible_au_rappel", TEXT255), ("taux_rappel", TEXT255),
    ("taux_cumu_rappel", TEXT255), ("taux_cumu_rappeleli", TEXT255),
))

FEEDS: dict[str, Feed] = {f.name: f for f in (
    APPOINTMENTS, CENTRES, ALLOCATIONS, GEO, STOCK, COVERAGE)}

# Lookup keys each stored table is sorted by within its files, so that
# Parquet row-group statistics let filters on them skip data.
LOOKUP_KEYS = {
    "appointments": ["id_centre", "date_debut_semaine"],
    "centres": ["gid"],
    "allocations": ["id_centre", "date_debut_semaine"],
    "communes": ["code_postal"],
    "stock": ["finess", "date"],
    "coverage": ["departement_residence", "semaine_injection"],
    "dim_center": ["gid"],
    "dim_geo": ["com_cp"],
    "aggreg_count_vax": ["gid"],
    "overload_appointment_monitoring": ["id_centre"],
}

# Schema of the landed-file table: one row per CSV snapshot.
FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

# The centres table as stored (gid widened to 64 bits).
CENTRES_TABLE_SCHEMA = T.StructType(
    [T.StructField("gid", T.LongType()) if f.name == "gid" else f
     for f in CENTRES.load_schema().fields])
