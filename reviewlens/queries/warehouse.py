"""Named jobs for the warehouse: bank upserts, bank keys, fact rows and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import warehouse as wh
from reviewlens.plans import pipelines as pl
from reviewlens.queries.common import LOAD_TIME, table
from reviewlens.session import new_work_dir

BANK_COLUMNS = ["id", "name", "country", "website", "created_at", "updated_at"]


def upsert_banks(spark: SparkSession, base: str) -> DataFrame:
    """The bank table after get-or-create for every scored bank name."""
    return wh.upsert_banks(table(spark, base, "banks"), table(spark, base, "scored_reviews"),
                           LOAD_TIME).select(*BANK_COLUMNS)


def attach_bank_id(spark: SparkSession, base: str) -> DataFrame:
    """Each scored bank name with its warehouse key."""
    banks = wh.upsert_banks(table(spark, base, "banks"), table(spark, base, "scored_reviews"), LOAD_TIME)
    names = table(spark, base, "scored_reviews").select("bank").filter(F.col("bank").isNotNull()).distinct()
    return wh.attach_bank_id(names, banks).select("bank", "bank_id")


def to_review_facts(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse review fact rows of every scored review with a bank."""
    scored = table(spark, base, "scored_reviews")
    banks = wh.upsert_banks(table(spark, base, "banks"), scored, LOAD_TIME)
    return wh.to_review_facts(scored, banks, LOAD_TIME)


def write_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Create the warehouse tables in a new target and append banks and facts."""
    scored = table(spark, base, "scored_reviews")
    banks = wh.upsert_banks(table(spark, base, "banks"), scored, LOAD_TIME)
    facts = wh.to_review_facts(scored, banks, LOAD_TIME)
    target = new_work_dir(spark, "warehouse")
    return pl.write_warehouse(banks, facts, target)


def load_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Load scored reviews into a new warehouse seeded with the bank table;
    returns the review rows the load added."""
    target = new_work_dir(spark, "warehouse")
    added, _ = pl.load_warehouse(table(spark, base, "scored_reviews"), target, LOAD_TIME,
                                 initial_banks=table(spark, base, "banks"))
    return added


def rerun_safe_warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    """The same load under a fixed load id, run twice; the warehouse holds
    one copy of it. Returns the review table after the second run."""
    target = new_work_dir(spark, "warehouse")
    scored = table(spark, base, "scored_reviews")
    for _ in range(2):
        pl.load_warehouse(scored, target, LOAD_TIME, initial_banks=table(spark, base, "banks"),
                          load_id=f"{LOAD_TIME:%Y%m%d%H%M%S}")
    return pl.warehouse_reviews(spark, target)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

UPSERT_BANKS_SQL = """
WITH names AS (SELECT DISTINCT bank AS name FROM scored_reviews WHERE bank IS NOT NULL),
new AS (SELECT name FROM names WHERE name NOT IN (SELECT name FROM banks))
SELECT id, name, country, website, created_at, updated_at FROM banks
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM banks) + row_number() OVER (ORDER BY name) AS id, name,
       'Ethiopia' AS country, CAST(NULL AS VARCHAR) AS website,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM new"""

ATTACH_BANK_ID_SQL = f"""
WITH upserted AS ({UPSERT_BANKS_SQL})
SELECT s.bank, min(u.id) AS bank_id
FROM (SELECT DISTINCT bank FROM scored_reviews WHERE bank IS NOT NULL) s
JOIN upserted u ON u.name = s.bank
GROUP BY s.bank"""
