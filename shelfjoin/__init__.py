"""Catalog cleaning and record linkage on Spark.

Turns two overlapping book catalogs and a ratings table into one unified
catalog: raw delivery lines are validated and repaired, text keys are
normalised, records are linked by exact and trigram-similarity joins with an
author check, ratings are averaged per ISBN, and the result is profiled.
Everything is expressed as DataFrame operations so Spark plans and
distributes the work.
"""
