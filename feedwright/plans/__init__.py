"""The feeds and the reports and checks built from the operators.

Every public function taking ``(spark, source_dir)`` is a complete job over
the source tables in ``source_dir`` and returns its result as a DataFrame.
"""
