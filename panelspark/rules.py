"""Fixed domain rules of the crop panel: periods, crops, keywords, names and units.

Every job takes these as default arguments, so another entity-by-period panel can
pass its own.
"""

from __future__ import annotations

# Panel key: one row per crop year, state and crop once collapsed.
KEY = ("year", "state", "crop")

# Study period, inclusive.
YEAR_MIN = 2000
YEAR_MAX = 2019

# One acre in hectares.
ACRES_TO_HECTARES = 0.40468564224

# Cell texts that mean "missing" in the exports, matched exactly (no trimming).
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Suppression codes of the reported-number parser, after trimming.
SUPPRESSION_CODES = ("(D)", "(Z)", "D", "Z", "")

# Lower-cased state labels that denote the national total.
NATIONAL_LABELS = ("u.s.", "us", "u.s", "united states", "all", "total")
NATIONAL_SUBSTRING = "united states"
NATIONAL_PATTERN = r"(?U)\bu\.?s\.?\b"

# Crop keywords (lower-case substring tests, first match wins).
CORN_KEYWORD = "corn"
SOY_KEYWORD = "soy"

# Trait keywords (lower-case substring tests, first match wins).
HT_KEYWORDS = ("herbicide",)
IR_KEYWORDS = ("insect", "bt")

# Crop column names of the pesticide table that map to panel crops.
PANEL_CROPS = ("corn", "soybeans")
# Crop columns of the pesticide table that the adoption releases cover.
TRAIT_CROPS = ("corn", "soybeans", "cotton")

# Identifier columns of the wide pesticide table; every other column is a crop.
PESTICIDE_ID_COLUMNS = ("state_fips_code", "state", "compound", "year", "units")
# Columns the pesticide table must have (source headers State, Compound, Year, Units).
PESTICIDE_REQUIRED = ("state", "compound", "year", "units")

# Columns an adoption release must have, as (table column, source header).
ADOPTION_REQUIRED = (
    ("attribute", "Attribute"),
    ("state", "State"),
    ("year", "Year"),
    ("value", "Value"),
    ("table_name", "Table"),
)

# Adoption release files: the preferred release, and the pattern of all releases.
RELEASE_PATTERN = r"^biotech-crops-all-tables-.*\.csv$"
PREFERRED_RELEASE = "biotech-crops-all-tables-2024.csv"

# Survey exports feeding the acreage and yield table: (file, crop, metric).
SURVEY_EXPORTS = (
    ("corn_area_state_2000_2019.csv", "corn", "area"),
    ("corn_yield_state_2000_2019.csv", "corn", "yield"),
    ("soy_area_state_2000_2019.csv", "soybeans", "area"),
    ("soy_yield_state_2000_2019.csv", "soybeans", "yield"),
)

# Header aliases of survey exports, in priority order (exact, case-sensitive).
YEAR_ALIASES = ("Year", "year", "YEAR")
STATE_ALIASES = ("State", "state", "STATE", "State Name", "state_name")
VALUE_ALIASES = ("Value", "value", "VALUE")

# Columns an erosion export must have.
EROSION_REQUIRED = ("Area", "Erosion Type", "Estimate Type", "Rate Category", "Year", "Estimate")

# Erosion rows kept: keyword conjunctions on the lower-cased labels.
EROSION_TYPE_KEYWORDS = ("sheet", "rill")
ESTIMATE_TYPE_KEYWORDS = ("erosion", "rate")
RATE_CATEGORY_KEYWORDS = ("total",)

# The fifty US state names, exactly as erosion areas must be written.
US_STATES = (
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut",
    "Delaware", "Florida", "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa",
    "Kansas", "Kentucky", "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan",
    "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire",
    "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota", "Ohio",
    "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina", "South Dakota",
    "Tennessee", "Texas", "Utah", "Vermont", "Virginia", "Washington", "West Virginia",
    "Wisconsin", "Wyoming",
)

# Landing folder layout: erosion exports and survey exports.
LANDING_PREFIX = "landing/"
EROSION_PREFIX = "landing/nri/"
SURVEY_PREFIX = "landing/nass/"
EROSION_FILE = "landing/nri/soil_erosion.csv"

# Measures of the panel, in column order after the key.
PANEL_MEASURES = (
    "acres_harvested", "hectares", "yield_bu_per_acre", "yield_bu_per_ha",
    "ht_pct", "ir_pct", "erosion_sheet_rill_ton_acre_yr",
    "pesticide_kg_total", "pesticide_kg_per_ha", "ht_hectares_est", "ir_hectares_est",
)

# Measures of the trend table, in column order after (year, crop).
TREND_MEASURES = (
    "ht_pct", "ir_pct", "pesticide_kg_per_ha", "yield_bu_per_acre",
    "erosion_sheet_rill_ton_acre_yr",
)

# The nine correlation tests: (label prefix, crop, x); each against every y below.
CORRELATION_SERIES = (
    ("Corn IR", "corn", "ir_pct"),
    ("Corn HT", "corn", "ht_pct"),
    ("Soy HT", "soybeans", "ht_pct"),
)
CORRELATION_TARGETS = (
    ("erosion", "erosion_sheet_rill_ton_acre_yr"),
    ("pesticide", "pesticide_kg_per_ha"),
    ("yield", "yield_bu_per_acre"),
)
