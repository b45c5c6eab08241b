"""Jobs: each composes operators over the stored tables below a root folder.

Every job is a function ``(spark, root) -> DataFrame`` that reads the tables it
needs from ``root`` and returns its result lazily, so the caller decides
whether to show, count, write or stream it.
"""
