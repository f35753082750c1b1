"""Jobs over the stored event tables.

Each module holds the jobs for one input: a ``*_from(df)`` style function that
works on any DataFrame of that shape (a stored table or a stream), and a
function of ``(spark, tables_dir)`` that reads the stored table and runs it.
"""
