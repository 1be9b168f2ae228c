"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and a short function
taking ``(spark, data_dir)`` that applies it to the tables of a folder.
"""
