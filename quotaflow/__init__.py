"""quotaflow: field-sales performance analytics on Spark.

Typed sales and target tables on an April-March fiscal calendar, sales split
among the reps who cover each stockist, territory targets allocated to rep
slots, and both rolled up a reporting hierarchy.  Audits find the revenue and
targets that fall through incomplete master data and propose the mappings that
fix them.  Every operator is a DataFrame-to-DataFrame function; jobs in
``quotaflow.plans`` wire them to stored tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
