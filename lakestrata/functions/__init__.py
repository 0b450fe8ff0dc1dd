"""Column expressions shared by the operators: text, number, date, key and CSV helpers.

All of them are built from `pyspark.sql.functions`, so they stay inside whole-stage codegen.
"""
