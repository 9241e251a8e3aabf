"""Jobs of mapping repair: master lookups, proposals and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaflow.operators import audits, repair
from quotaflow.plans.audits import MISSING_STOCKISTS_SQL
from quotaflow.sources.tables import Tables


def _missing(t: Tables) -> DataFrame:
    return audits.missing_stockists(t.billing_lines, t.stockist_mapping)


def lookup_in_master(spark: SparkSession, base: str) -> DataFrame:
    """Each unmapped billed stockist's current master row and non-empty attributes."""
    t = Tables(spark, base)
    return repair.lookup_in_master(_missing(t), t.mapping_master)


_MASTER_CELLS = (
    "distributor_code", "distributor_name", "distributor_city", "stockist_code", "stockist_name", "gst_no",
    "place_of_supply", "hq_code", "hq_name", "be_id_1", "be_id_2", "be_id_3", "be_name_1", "be_name_2", "be_name_3",
    "asm_emp_id", "asm_name", "asm_hq_code", "asm_hq", "rsm_code", "area_name", "region_name", "zone_name",
    "zm_code", "vp_code",
)
_CLEAN_MASTER = "SELECT row_no, " + ", ".join(f"nullif(trim({c}), '') AS {c}" for c in _MASTER_CELLS) + " FROM mapping_master"
_MISSING_CTE = f"miss AS ({MISSING_STOCKISTS_SQL.replace('ORDER BY total_amount DESC, stockist_code', '')})"
_CUR_CTE = f"""
cm AS ({_CLEAN_MASTER}),
cur AS (SELECT * FROM cm WHERE stockist_code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY stockist_code ORDER BY row_no DESC) = 1)
"""
_ATTR_MAP = "map_from_entries(list_filter([" + ", ".join(
    f"{{'k': '{c}', 'v': {c}}}" for c in _MASTER_CELLS
) + "], lambda e: e.v IS NOT NULL))"

LOOKUP_IN_MASTER_SQL = f"""
WITH {_MISSING_CTE}, {_CUR_CTE}
SELECT cur.stockist_code, row_no, stockist_name, hq_code, be_id_1, asm_emp_id, rsm_code, zm_code, vp_code,
       {_ATTR_MAP} AS attributes
FROM cur WHERE stockist_code IN (SELECT stockist_code FROM miss)
"""


def not_in_master(spark: SparkSession, base: str) -> DataFrame:
    """Unmapped billed stockists the master does not know either."""
    t = Tables(spark, base)
    return repair.not_in_master(_missing(t), t.mapping_master)


NOT_IN_MASTER_SQL = f"""
WITH {_MISSING_CTE}
SELECT stockist_code, hq_code, hq_name, total_amount FROM miss
WHERE stockist_code NOT IN (SELECT trim(stockist_code) FROM mapping_master WHERE stockist_code IS NOT NULL)
"""


def hq_context(spark: SparkSession, base: str) -> DataFrame:
    """The first master row of each HQ where unmapped stockists bill."""
    t = Tables(spark, base)
    return repair.hq_context(_missing(t), t.mapping_master)


_HQ_FIRST_CTE = f"""
cm2 AS ({_CLEAN_MASTER}),
hf AS (SELECT * FROM cm2 WHERE hq_code IN (SELECT trim(hq_code) FROM miss WHERE trim(hq_code) <> '')
       QUALIFY row_number() OVER (PARTITION BY hq_code ORDER BY row_no) = 1)
"""

HQ_CONTEXT_SQL = f"""
WITH {_MISSING_CTE}, {_HQ_FIRST_CTE}
SELECT hq_code, row_no, {", ".join(repair.HQ_CONTEXT_COLUMNS)} FROM hf
"""


def hq_assignment_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Up to five rep and manager patterns per HQ of the unmapped stockists."""
    t = Tables(spark, base)
    return repair.hq_assignment_patterns(_missing(t), t.mapping_master)


HQ_ASSIGNMENT_PATTERNS_SQL = f"""
WITH {_MISSING_CTE},
p AS (SELECT trim(hq_code) AS hq_code, trim(be_id_1) AS be_id_1, trim(be_id_2) AS be_id_2, trim(be_id_3) AS be_id_3,
             trim(asm_emp_id) AS asm_emp_id, trim(rsm_code) AS rsm_code, count(*) AS rows_with_pattern
      FROM mapping_master WHERE trim(hq_code) IN (SELECT trim(hq_code) FROM miss WHERE trim(hq_code) <> '')
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hq_code ORDER BY be_id_1 COLLATE "C" NULLS FIRST,
             be_id_2 COLLATE "C" NULLS FIRST, be_id_3 COLLATE "C" NULLS FIRST, asm_emp_id COLLATE "C" NULLS FIRST,
             rsm_code COLLATE "C" NULLS FIRST) AS rn FROM p)
SELECT hq_code, CAST(rn AS INTEGER) AS rank_no, be_id_1, be_id_2, be_id_3, asm_emp_id, rsm_code, rows_with_pattern
FROM r WHERE rn <= 5
"""


def propose_mappings(spark: SparkSession, base: str) -> DataFrame:
    """A proposed mapping row for every unmapped billed stockist, tagged with how it was resolved."""
    t = Tables(spark, base)
    return repair.propose_mappings(_missing(t), t.mapping_master)


PROPOSE_MAPPINGS_CTE = f"""
{_CUR_CTE}, {_HQ_FIRST_CTE},
prop AS (
  SELECT
    CASE WHEN c.row_no IS NOT NULL THEN c.distributor_code WHEN h.row_no IS NOT NULL THEN h.distributor_code
         ELSE m.distributor_code END AS distributor_code,
    CASE WHEN c.row_no IS NOT NULL THEN c.distributor_name WHEN h.row_no IS NOT NULL THEN h.distributor_name END
      AS distributor_name,
    CASE WHEN c.row_no IS NOT NULL THEN c.distributor_city WHEN h.row_no IS NOT NULL THEN h.distributor_city END
      AS distributor_city,
    CASE WHEN c.row_no IS NOT NULL THEN c.stockist_code ELSE m.stockist_code END AS stockist_code,
    CASE WHEN c.row_no IS NOT NULL THEN c.stockist_name ELSE m.stockist_name END AS stockist_name,
    CASE WHEN c.row_no IS NOT NULL THEN c.hq_code WHEN h.row_no IS NOT NULL THEN h.hq_code ELSE m.hq_code END AS hq_code,
    CASE WHEN c.row_no IS NOT NULL THEN c.hq_name WHEN h.row_no IS NOT NULL THEN h.hq_name ELSE m.hq_name END AS hq_name,
    CASE WHEN c.row_no IS NOT NULL THEN c.area_name WHEN h.row_no IS NOT NULL THEN h.area_name END AS area,
    CASE WHEN c.row_no IS NOT NULL THEN c.region_name WHEN h.row_no IS NOT NULL THEN h.region_name END AS region,
    CASE WHEN c.row_no IS NOT NULL THEN c.zone_name WHEN h.row_no IS NOT NULL THEN h.zone_name END AS zone,
    CASE WHEN c.row_no IS NOT NULL THEN c.be_id_1 WHEN h.row_no IS NOT NULL THEN h.be_id_1 END AS be_emp_id_1,
    CASE WHEN c.row_no IS NOT NULL THEN c.be_id_2 WHEN h.row_no IS NOT NULL THEN h.be_id_2 END AS be_emp_id_2,
    CASE WHEN c.row_no IS NOT NULL THEN c.be_id_3 WHEN h.row_no IS NOT NULL THEN h.be_id_3 END AS be_emp_id_3,
    CASE WHEN c.row_no IS NOT NULL THEN c.asm_emp_id WHEN h.row_no IS NOT NULL THEN h.asm_emp_id END AS asm_emp_id,
    CASE WHEN c.row_no IS NOT NULL THEN c.rsm_code WHEN h.row_no IS NOT NULL THEN h.rsm_code END AS rsm_emp_id,
    CASE WHEN c.row_no IS NOT NULL THEN c.zm_code WHEN h.row_no IS NOT NULL THEN h.zm_code END AS zm_emp_id,
    CASE WHEN c.row_no IS NOT NULL THEN c.vp_code WHEN h.row_no IS NOT NULL THEN h.vp_code END AS vp_emp_id,
    CASE WHEN c.row_no IS NOT NULL THEN 'master_row' WHEN h.row_no IS NOT NULL THEN 'hq_context' ELSE 'unresolved' END
      AS resolution
  FROM miss m LEFT JOIN cur c ON c.stockist_code = m.stockist_code LEFT JOIN hf h ON h.hq_code = trim(m.hq_code))
"""

PROPOSE_MAPPINGS_SQL = f"WITH {_MISSING_CTE}, {PROPOSE_MAPPINGS_CTE} SELECT * FROM prop"


def mapping_drift(spark: SparkSession, base: str) -> DataFrame:
    """Mapping rows whose reps or ASM differ from the stockist's current master row."""
    t = Tables(spark, base)
    return repair.mapping_drift(t.stockist_mapping, t.mapping_master)


MAPPING_DRIFT_SQL = """
WITH cur AS (SELECT trim(stockist_code) AS code, row_no, be_id_1, be_id_2, be_id_3, asm_emp_id FROM mapping_master
             WHERE stockist_code IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY trim(stockist_code) ORDER BY row_no DESC) = 1),
x AS (SELECT m.id AS mapping_id, trim(m.stockist_code) AS stockist_code,
             [coalesce(trim(m.be_emp_id_1), ''), coalesce(trim(m.be_emp_id_2), ''), coalesce(trim(m.be_emp_id_3), '')]
               AS mapping_reps,
             [coalesce(trim(c.be_id_1), ''), coalesce(trim(c.be_id_2), ''), coalesce(trim(c.be_id_3), '')] AS master_reps,
             coalesce(trim(m.asm_emp_id), '') AS mapping_asm, coalesce(trim(c.asm_emp_id), '') AS master_asm,
             c.row_no AS master_row_no
      FROM stockist_mapping m JOIN cur c ON c.code = trim(m.stockist_code))
SELECT * FROM x WHERE mapping_reps <> master_reps OR mapping_asm <> master_asm
"""

# Unmapped billed stockists (``miss``) and their proposed mapping rows (``prop``).
PROPOSALS_CTE = f"{_MISSING_CTE}, {PROPOSE_MAPPINGS_CTE}"
