"""Training-data operators: filtering, deduplication, scoring, mixing and packing of text corpora.

Every operator takes and returns Spark DataFrames and keeps a general
interface (text and key columns are parameters); the functions that take
``(spark, folder)`` apply them to the corpus tables of a folder.
"""
