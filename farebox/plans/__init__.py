"""Jobs: each opens the tables under a folder and runs one operator with its defaults.

Every job has the signature ``job(spark, base) -> DataFrame`` where ``base`` is
the folder holding the table files; writers take an explicit output folder.
"""
