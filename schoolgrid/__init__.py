"""Register of schools to map points, as Spark jobs.

Cleans a raw register of education organisations, classifies records with a
code book, keeps the latest record per address in per-sector tables,
attaches coordinates (gazetteer join, geocoding service, exact-then-fuzzy
address match), derives lifetime fields, exports map points and reports on
data quality.  See README.md for the job chain.
"""
