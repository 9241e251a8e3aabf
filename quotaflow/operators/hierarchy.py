"""The reporting forest.

An employee reports to the employee whose ``emp_id`` equals its
``manager_emp_id`` exactly; a manager id that is no employee ends the chain.
The closure ``(ancestor_id, emp_id, depth)`` is built level by level with one
join per level, cutting lineage with a reliable checkpoint after each level.
Its size is employees x depth, so it stays small next to the facts; roll-ups
aggregate facts per owner first and only then join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotaflow.session import shared_dir


class HierarchyCycleError(RuntimeError):
    """The manager links contain a cycle, so no roll-up is defined."""


def edges(employees: DataFrame) -> DataFrame:
    """(manager_id, emp_id) for every employee whose manager is an employee."""
    emps = employees.select("emp_id", "manager_emp_id").where(F.col("emp_id").isNotNull())
    managers = employees.select(F.col("emp_id").alias("manager_id")).where(F.col("manager_id").isNotNull()).distinct()
    return emps.join(managers, emps["manager_emp_id"] == managers["manager_id"], "inner").select("manager_id", "emp_id")


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hierarchy_closure(employees: DataFrame) -> DataFrame:
    """Every (ancestor_id, emp_id, depth) pair; depth 0 is the employee itself.

    Raises HierarchyCycleError when the manager links contain a cycle: every
    employee on a cycle meets itself again at the depth of its cycle length,
    so the loop always ends.
    """
    up = edges(employees).select(F.col("emp_id").alias("child"), F.col("manager_id").alias("parent"))
    up = _checkpoint(up)
    level = _checkpoint(
        employees.where(F.col("emp_id").isNotNull()).select(
            F.col("emp_id").alias("ancestor_id"), "emp_id", F.lit(0).alias("depth")
        ).distinct()
    )
    levels = [level]
    while True:
        nxt = (
            level.join(up, level["ancestor_id"] == up["child"], "inner")
            .select(F.col("parent").alias("ancestor_id"), "emp_id", (F.col("depth") + 1).alias("depth"))
        )
        nxt = _checkpoint(nxt)
        stats = nxt.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("ancestor_id") == F.col("emp_id")).alias("loops")
        ).first()
        if stats["loops"]:
            raise HierarchyCycleError("manager links contain a cycle")
        if not stats["rows"]:
            break
        levels.append(nxt)
        level = nxt
    closure = levels[0]
    for lv in levels[1:]:
        closure = closure.unionByName(lv)
    return _checkpoint(closure)


def downline(employees: DataFrame, root: str) -> DataFrame:
    """The root and everyone below it, with depth from the root.

    Walks downward from the root only.  An unknown root gives no rows; a
    cycle through the root raises HierarchyCycleError.
    """
    down = _checkpoint(edges(employees).select("manager_id", F.col("emp_id").alias("child")))
    level = _checkpoint(
        employees.where(F.col("emp_id") == F.lit(root)).select("emp_id", F.lit(0).alias("depth")).distinct()
    )
    levels = [level]
    while True:
        nxt = level.join(down, F.col("emp_id") == F.col("manager_id"), "inner").select(
            F.col("child").alias("emp_id"), (F.col("depth") + 1).alias("depth")
        )
        nxt = _checkpoint(nxt)
        stats = nxt.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("emp_id") == F.lit(root)).alias("loops")
        ).first()
        if stats["loops"]:
            raise HierarchyCycleError(f"{root} is on a cycle of manager links")
        if not stats["rows"]:
            break
        levels.append(nxt)
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def hierarchy_cycles(employees: DataFrame) -> DataFrame:
    """Employees on a cycle of manager links, with the cycle's smallest id and length.

    Pointer doubling: after k rounds each employee knows the employee 2^k
    links up and the smallest id on the way.  With 2^k at least the number of
    employees, the targets of those jumps are exactly the employees on cycles,
    and the smallest id seen covers the whole cycle.  log2(employees) joins.
    """
    up = edges(employees).select("emp_id", F.col("manager_id").alias("jump"))
    emps = employees.where(F.col("emp_id").isNotNull()).select("emp_id").distinct()
    state = _checkpoint(
        emps.join(up, "emp_id", "left").select("emp_id", "jump", F.col("emp_id").alias("min_id"))
    )
    total = state.count()
    rounds = max(1, (max(total, 1) - 1).bit_length() + 1)
    for _ in range(rounds):
        nxt = state.alias("a").join(state.alias("b"), F.col("a.jump") == F.col("b.emp_id"), "left").select(
            F.col("a.emp_id").alias("emp_id"),
            F.col("b.jump").alias("jump"),
            F.when(F.col("b.emp_id").isNull(), F.col("a.min_id"))
            .otherwise(F.least(F.col("a.min_id"), F.col("b.min_id")))
            .alias("min_id"),
        )
        state = _checkpoint(nxt)
    on_cycle = state.where(F.col("jump").isNotNull()).select(F.col("jump").alias("emp_id")).distinct()
    cyc = on_cycle.join(state.select("emp_id", F.col("min_id").alias("cycle_id")), "emp_id")
    size = Window.partitionBy("cycle_id")
    return cyc.select("emp_id", "cycle_id", F.count(F.lit(1)).over(size).cast("int").alias("cycle_length"))


def org_levels(employees: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Root, depth, path from the root, direct reports and downline size of every employee."""
    closure = closure if closure is not None else hierarchy_closure(employees)
    per_emp = closure.groupBy("emp_id").agg(
        F.max_by("ancestor_id", "depth").alias("root_id"),
        F.max("depth").alias("depth"),
        F.sort_array(F.collect_list(F.struct(F.col("depth"), F.col("ancestor_id"))), asc=False).alias("chain"),
    )
    per_anc = closure.groupBy(F.col("ancestor_id").alias("emp_id")).agg(
        F.count_if(F.col("depth") == 1).alias("direct_reports"), F.count(F.lit(1)).alias("downline_size")
    )
    return per_emp.join(per_anc, "emp_id").select(
        "emp_id",
        "root_id",
        F.col("depth").cast("int").alias("depth"),
        F.transform("chain", lambda s: s["ancestor_id"]).alias("path"),
        F.col("direct_reports").cast("long"),
        F.col("downline_size").cast("long"),
    )


def scope_to_downline(df: DataFrame, members: DataFrame, owner_col: str = "be_emp_id") -> DataFrame:
    """Rows of ``df`` whose owner is one of ``members.emp_id``; repeated rows kept."""
    keep = members.select(F.col("emp_id").alias("_member")).distinct()
    return df.join(keep, df[owner_col] == keep["_member"], "left_semi")


def derive_hierarchy(sheet: DataFrame, mapping: DataFrame, employees: DataFrame, top: str) -> DataFrame:
    """Reporting edges rebuilt from the target sheet and the stockist mapping.

    Reps report to the manager their sheet rows name; the mapping adds ASM to
    RSM and RSM to ZM links; every employee still without a manager reports to
    ``top``.  Where sources disagree, the sheet wins over the mapping, then the
    link seen on more rows, then the smaller manager id.  Output:
    (emp_id, manager_emp_id, source, rows).
    """
    slots = F.array(*[F.trim(F.col(c)) for c in ("emp_id_1", "emp_id_2", "emp_id_3")])
    from_sheet = sheet.select(
        F.explode(F.filter(slots, lambda s: s.isNotNull() & (s != F.lit("")) & (F.upper(s) != F.lit("VACANT")))).alias("emp_id"),
        F.trim("manager_emp_id").alias("manager_emp_id"),
    ).select("*", F.lit(1).alias("priority"), F.lit("target_sheet").alias("source"))
    pairs = [("asm_emp_id", "rsm_emp_id"), ("rsm_emp_id", "zm_emp_id")]
    from_mapping = None
    for child, parent in pairs:
        part = mapping.select(F.trim(child).alias("emp_id"), F.trim(parent).alias("manager_emp_id"))
        from_mapping = part if from_mapping is None else from_mapping.unionByName(part)
    from_mapping = from_mapping.select("*", F.lit(2).alias("priority"), F.lit("stockist_mapping").alias("source"))
    cands = (
        from_sheet.unionByName(from_mapping)
        .where((F.col("emp_id") != F.lit("")) & (F.col("manager_emp_id") != F.lit(""))
               & (F.col("emp_id") != F.col("manager_emp_id")))
        .groupBy("emp_id", "manager_emp_id", "priority", "source").agg(F.count(F.lit(1)).alias("rows"))
    )
    best = cands.groupBy("emp_id").agg(
        F.min_by(F.struct("manager_emp_id", "source", "rows"),
                 F.struct(F.col("priority"), -F.col("rows"), F.col("manager_emp_id"))).alias("b")
    ).select("emp_id", "b.*")
    rest = (
        employees.select(F.trim("emp_id").alias("emp_id")).where(F.col("emp_id") != F.lit(top)).distinct()
        .join(best.select("emp_id"), "emp_id", "left_anti")
        .select("emp_id", F.lit(top).alias("manager_emp_id"), F.lit("top").alias("source"), F.lit(0).cast("long").alias("rows"))
    )
    return best.unionByName(rest)
