"""The entry of the tariff schedule that was in force when each line was declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import full_year
from tradelens.session import stored

ENTRY = ("description", "unit", "valid_from", "valid_to")


def tariff_in_force(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every sheet row with the schedule entry of its code on the first day of its month.

    A code may have any number of entries; one replaces those that began
    before it. Without an entry in force, or without a month from 1 to 12, the
    entry's columns are null. Codes compare as stored.

    Only the distinct months of each code are put in order with its entries, so
    a code with most of the lines costs no more than others. The result is small and
    stored, so that its join with the lines can broadcast it or split a hot code.
    """
    year = full_year("year_raw")
    declared = F.when(F.col("month").between(1, 12) & year.between(1, 9999), F.make_date(year, F.col("month"), F.lit(1)))
    rows = lines.select("export_id", "row_no", "tariff_code", declared.alias("declared"))
    months = rows.select("tariff_code", F.col("declared").alias("day")).dropna().distinct()
    entries = schedule.where("tariff_code is not null and valid_from is not null").select(
        "tariff_code", F.col("valid_from").alias("day"), F.struct("valid_from", "valid_to", "description", "unit").alias("entry"))
    # On equal days entries come first, so a month that begins with a new entry gets it.
    so_far = Window.partitionBy("tariff_code").orderBy("day", F.col("entry").isNull(), "entry")
    known = entries.unionByName(months, allowMissingColumns=True).select(
        "tariff_code", "day", F.col("entry").isNull().alias("asked"), F.last("entry", ignorenulls=True).over(so_far).alias("entry"))
    in_force = known.where("asked and (entry.valid_to is null or entry.valid_to >= day) and entry is not null").select(
        F.col("tariff_code").alias("code"), "day", *[f"entry.{c}" for c in ENTRY])
    return rows.join(stored(in_force, "tariff-in-force"), (F.col("tariff_code") == F.col("code")) & (F.col("declared") == F.col("day")), "left").select(
        *rows.columns, *ENTRY)


TARIFF_IN_FORCE_SQL = """WITH l AS (
  SELECT export_id, row_no, tariff_code, CASE WHEN month BETWEEN 1 AND 12 THEN
         make_date(CASE WHEN year_raw < 100 THEN year_raw + 2000 ELSE year_raw END, month, 1) END AS declared
  FROM customs_lines),
found AS (SELECT l.*, s.description, s.unit, s.valid_from, s.valid_to,
                 s.valid_from IS NOT NULL AND (s.valid_to IS NULL OR s.valid_to >= l.declared) AS ok
          FROM l ASOF LEFT JOIN tariff_schedule s ON l.tariff_code = s.tariff_code AND l.declared >= s.valid_from)
SELECT export_id, row_no, tariff_code, declared, CASE WHEN ok THEN description END AS description,
       CASE WHEN ok THEN unit END AS unit, CASE WHEN ok THEN valid_from END AS valid_from,
       CASE WHEN ok THEN valid_to END AS valid_to
FROM found"""
