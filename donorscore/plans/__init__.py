"""One function per query: ``(spark, source_dir) -> DataFrame``, each beside a plain-SQL statement of its result."""
