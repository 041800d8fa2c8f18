"""End-to-end batch jobs.

Each job is ``job(spark, base, ...) -> DataFrame``: ``base`` is the folder of
landed tables (``<base>/<name>.parquet``). Jobs that maintain tables or
publish records take ``out``, the folder they write under; without it they
write under a fresh folder of the session's store (see ``gensight.settings``).
"""
