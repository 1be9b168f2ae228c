"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

Jobs that write tables put them in a fresh folder under the shared folder
(``spark.checkpoint.dir``) unless an output folder is given, and return a
summary of what they wrote.
"""
