"""The indicator catalogue and the fixed vocabularies of the published models.

These values name columns and categories of the published tables, so they are
part of those tables' layout rather than tuning knobs.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Indicator codes pivoted into the wide panel, paired with their wide column
# names, in column order.
WIDE_COLUMNS: list[tuple[str, str]] = [
    ("NY.GDP.MKTP.CD", "PIB"),
    ("NY.GDP.PCAP.CD", "PIB_par_habitant"),
    ("NY.GDP.MKTP.KD.ZG", "Croissance_PIB"),
    ("SP.POP.TOTL", "Population"),
    ("SP.DYN.LE00.IN", "Esperance_vie"),
    ("SL.UEM.TOTL.ZS", "Chomage"),
    ("FP.CPI.TOTL.ZG", "Inflation"),
    ("EG.ELC.ACCS.ZS", "Acces_electricite"),
    ("EN.GHG.CO2.PC.CE.AR5", "CO2_par_habitant"),
    ("SP.DYN.CBRT.IN", "Taux_natalite"),
    ("SE.SEC.ENRR", "Scolarisation_secondaire"),
    ("SE.TER.ENRR", "Scolarisation_superieur"),
    ("SE.PRM.CMPT.ZS", "Achevement_primaire"),
    ("SH.XPD.CHEX.GD.ZS", "Depense_de_sante"),
    ("SE.XPD.TOTL.GD.ZS", "Depense_publique_education"),
    ("SE.ADT.LITR.ZS", "Alphabetisation_adultes"),
]
MEASURES = [name for _, name in WIDE_COLUMNS]

# Accepted values of dim_indicateur.categorie; the last one is the default for
# codes without a lookup row.
CATEGORIES = ["economie", "demographie", "sante", "education", "environnement", "non_classe"]
DEFAULT_CATEGORY = "non_classe"

# Feature table: measures copied as they are, then the two ratios.
FEATURE_MEASURES = [
    "PIB",
    "PIB_par_habitant",
    "Population",
    "Esperance_vie",
    "Chomage",
    "Inflation",
    "Acces_electricite",
    "Alphabetisation_adultes",
]
FEATURE_RATIOS = [
    ("part_sante_pib", "Depense_de_sante"),
    ("part_education_pib", "Depense_publique_education"),
]
FEATURE_PERIOD = (2000, 2023)

# Ingestion defaults.
HISTORY_WINDOW_ROWS = 300_000
PENDING_BATCH_TIME = datetime(2025, 1, 6, 6, 0, 0, tzinfo=timezone.utc)

# Published table names.
STAGING_VIEW = "stg_indicateurs"
WIDE_VIEW = "int_indicateurs"
STORED_TABLES = ["dim_pays", "dim_annee", "dim_indicateur", "fact_valeurs", "fct_indicateurs_ml"]
