"""Ready-made queries and jobs, one package per kind of data.

A query takes a session and the location of its input tables and returns a DataFrame. A job
also takes an output location and writes its files and a report there.
"""
