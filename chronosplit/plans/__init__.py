"""Jobs: each reads the race tables under a folder, runs operators, writes its
lake outputs and returns its result as a DataFrame.

Every job takes ``(spark, tables_dir)``; outputs go under the lake root
(:func:`chronosplit.session.lake_root`).
"""
