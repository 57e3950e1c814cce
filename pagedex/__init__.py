"""pagedex: indexing and search of encyclopedia dumps as Spark jobs.

``functions`` holds Column functions, ``sources`` readers and writers,
``operators`` DataFrame-to-DataFrame steps, ``plans`` the jobs as functions
of ``(spark, data_dir)`` together with their reference SQL, and
``streaming`` the Structured Streaming versions of the jobs.
"""
