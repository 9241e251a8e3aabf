"""Shared pieces of the result SQL: plain SQL that states what each job returns.

The SQL is plain DuckDB over the stored tables registered as views under
their own names.  Tests run it next to the Spark job and compare results.
"""

from __future__ import annotations


def from_sixths(expr: str) -> str:
    """Exact half-up rounding to 4 places of a decimal sum kept in sixths."""
    k = f"(CAST(coalesce({expr}, 0) * 10000 AS HUGEINT))"
    return f"(CAST(sign({k}) * ((abs({k}) + 3) // 6) AS DECIMAL(34,0)) * CAST(0.0001 AS DECIMAL(4,4)))"


# Owners of each mapping row: the untrimmed non-empty rep slots when any rep
# slot is non-blank, else the first non-blank manager (ASM, RSM, ZM, VP), trimmed.
OWNERS_CTE = """
m_ AS (
  SELECT id, stockist_code, be_emp_id_1, be_emp_id_2, be_emp_id_3,
         (coalesce(trim(be_emp_id_1), '') <> '' OR coalesce(trim(be_emp_id_2), '') <> ''
          OR coalesce(trim(be_emp_id_3), '') <> '') AS has_rep,
         CASE WHEN coalesce(trim(asm_emp_id), '') <> '' THEN 4
              WHEN coalesce(trim(rsm_emp_id), '') <> '' THEN 5
              WHEN coalesce(trim(zm_emp_id), '') <> '' THEN 6
              WHEN coalesce(trim(vp_emp_id), '') <> '' THEN 7 END AS mgr_slot,
         coalesce(nullif(trim(asm_emp_id), ''), nullif(trim(rsm_emp_id), ''),
                  nullif(trim(zm_emp_id), ''), nullif(trim(vp_emp_id), '')) AS mgr
  FROM stockist_mapping),
o0_ AS (
  SELECT id AS mapping_id, 1 AS slot, stockist_code, be_emp_id_1 AS emp_id FROM m_
   WHERE has_rep AND be_emp_id_1 IS NOT NULL AND be_emp_id_1 <> ''
  UNION ALL
  SELECT id, 2, stockist_code, be_emp_id_2 FROM m_ WHERE has_rep AND be_emp_id_2 IS NOT NULL AND be_emp_id_2 <> ''
  UNION ALL
  SELECT id, 3, stockist_code, be_emp_id_3 FROM m_ WHERE has_rep AND be_emp_id_3 IS NOT NULL AND be_emp_id_3 <> ''
  UNION ALL
  SELECT id, mgr_slot, stockist_code, mgr FROM m_ WHERE NOT has_rep AND mgr IS NOT NULL),
owners AS (
  SELECT mapping_id, slot, stockist_code, emp_id,
         CAST(count(*) OVER (PARTITION BY mapping_id) AS INTEGER) AS n
  FROM o0_)
"""

# Upward closure of the reporting forest: (ancestor_id, emp_id, depth).
CLOSURE_CTE = """
closure AS (
  WITH RECURSIVE c(ancestor_id, emp_id, depth) AS (
    SELECT emp_id, emp_id, 0 FROM employees WHERE emp_id IS NOT NULL
    UNION ALL
    SELECT mgr.emp_id, c.emp_id, c.depth + 1
    FROM c JOIN employees a ON a.emp_id = c.ancestor_id
           JOIN employees mgr ON mgr.emp_id = a.manager_emp_id)
  SELECT * FROM c)
"""

# Attributed rows of owned sales in sixths (mapped sales with an owner).
OWNED_SIXTHS_CTE = """
owned AS (
  SELECT s.id AS sale_id, s.period_year, s.period_month, s.stockist_code, s.raw_product_code,
         s.brand, s.mr_emp_id, o.emp_id AS be_emp_id,
         s.amount * (6 // o.n) AS a6, s.quantity * (6 // o.n) AS q6
  FROM billing_lines s JOIN owners o ON s.stockist_code = o.stockist_code)
"""
