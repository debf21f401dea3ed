"""Operators that turn raw text into language-model training data.

Each module holds one operator: a general function from DataFrame to
DataFrame, and a ready-to-run job over a folder of tables.  Work on texts runs
in Arrow batches inside Spark tasks; everything that needs rows of several
documents together is grouped, joined and counted by Spark.
"""
