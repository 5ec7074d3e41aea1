"""Jobs bound to a source folder, each `(spark, source_dir) -> DataFrame`, and
the reference SQL that states what several of them return."""
