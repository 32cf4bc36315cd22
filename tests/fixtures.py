"""Small raw tables built by the tests, in the same layout as the real raw tables.

All values are invented for the tests.
"""

from __future__ import annotations

from datetime import datetime

PESTICIDE_COLUMNS = [
    "state_fips_code", "state", "compound", "year", "units", "corn", "soybeans", "wheat",
    "cotton", "vegetables_and_fruit", "rice", "orchards_and_grapes", "alfalfa",
    "pasture_and_hay", "other_crops",
]
ADOPTION_COLUMNS = ["file_name", "attribute", "state", "year", "value", "table_name"]
SURVEY_COLUMNS = [
    "file_name", "program", "year", "period", "geo_level", "domain", "state", "state_ansi",
    "commodity", "data_item", "value", "cv_pct",
]
LANDING_SCHEMA = "path string, modified timestamp, length bigint, content binary"


def schema(columns) -> str:
    return ", ".join(f"{c} string" for c in columns)


def pesticide_frame(spark, rows):
    """rows: (state, compound, year, units, corn, soybeans, wheat)."""
    full = [("19", s, c, y, u, corn, soy, wheat) + (None,) * 7 for s, c, y, u, corn, soy, wheat in rows]
    return spark.createDataFrame(full, schema(PESTICIDE_COLUMNS))


def adoption_frame(spark, rows, release="biotech-crops-all-tables-2024.csv"):
    """rows: (attribute, state, year, value, table_name)."""
    return spark.createDataFrame([(release,) + r for r in rows], schema(ADOPTION_COLUMNS))


def survey_frame(spark, rows):
    """rows: (file_name, year, state, value)."""
    full = [(f, "SURVEY", y, "YEAR", "STATE", "TOTAL", s, "19", "CORN", "ITEM", v, None) for f, y, s, v in rows]
    return spark.createDataFrame(full, schema(SURVEY_COLUMNS))


def landing_frame(spark, files):
    """files: (path, bytes)."""
    stamp = datetime(2026, 3, 2, 9, 0, 0)
    rows = [(p, stamp, len(b), bytearray(b)) for p, b in files]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def write_tables(root: str, **frames) -> str:
    """Write each frame as ``<root>/<name>.parquet``; returns root."""
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


# The golden example: hand-worked from the pipeline's rules.
GOLDEN_SURVEY = [
    ("corn_area_state_2000_2019.csv", "2002", "IOWA", "1,000"),
    ("corn_area_state_2000_2019.csv", "2002", "IOWA", "3,000"),
    ("corn_area_state_2000_2019.csv", "2003", "NORTH  DAKOTA", "500"),
    ("corn_area_state_2000_2019.csv", "2003", "OHIO", "(D)"),
    ("corn_area_state_2000_2019.csv", "1999", "IOWA", "900"),
    ("corn_yield_state_2000_2019.csv", "2002", "Iowa", "150"),
    ("corn_yield_state_2000_2019.csv", "2002", "Iowa", "170"),
    ("corn_yield_state_2000_2019.csv", "2003", "north dakota", "100"),
    ("corn_yield_state_2000_2019.csv", "2003", "Ohio", "140"),
    ("corn_yield_state_2000_2019.csv", "1999", "Iowa", "130"),
    ("soy_area_state_2000_2019.csv", "2002", "IOWA", "2,000"),
    ("soy_yield_state_2000_2019.csv", "2002", "IOWA", "50"),
]
GOLDEN_ADOPTION = [
    ("Herbicide-tolerant only", "U.S.", "2002", "10", "Corn"),
    ("Herbicide-tolerant only", "United States", "2002", "20", "Corn"),
    ("Herbicide-tolerant only", "Iowa", "2002", "99", "Corn"),
    ("Insect-resistant (Bt) only", "U.S.", "2002", "30", "Corn"),
    ("Stacked gene varieties", "U.S.", "2002", "5", "Corn"),
    ("Herbicide-tolerant only", "U.S.", "2002", "75", "Soybeans"),
    ("Herbicide-tolerant only", "U.S.", "2002", "40", "Cotton"),
]
GOLDEN_PESTICIDE = [
    ("IOWA", "A", "2002", "kg", "600", "100", "7"),
    ("IOWA", "B", "2002", "kg", "300", "(D)", "7"),
]
GOLDEN_EROSION_TEXT = (
    "Area\tErosion Type\tEstimate Type\tRate Category\tYear\tEstimate\r\n"
    "Iowa\tSheet and Rill\tErosion Rate\tTotal\t2002.0\t5.0\r\n"
    "Iowa\tWind\tErosion Rate\tTotal\t2002\t9.0\r\n"
    "IOWA\tSheet and Rill\tErosion Rate\tTotal\t2002\t7.0\r\n"
)


def golden_tables(spark, root: str) -> str:
    erosion = ("landing/nri/soil_erosion.csv", GOLDEN_EROSION_TEXT.encode("utf-16"))
    return write_tables(
        root,
        pesticide_rows=pesticide_frame(spark, GOLDEN_PESTICIDE),
        adoption_rows=adoption_frame(spark, GOLDEN_ADOPTION),
        survey_rows=survey_frame(spark, GOLDEN_SURVEY),
        export_files=landing_frame(spark, [erosion]),
    )
