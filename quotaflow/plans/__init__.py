"""Jobs: each one reads the stored tables of a base folder and runs one report or update.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
stored tables, and returns a DataFrame.
"""
