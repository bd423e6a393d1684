"""Jobs: each takes a session and the folder holding the input tables and
returns the job's result DataFrame. Jobs that persist results write them
under the session's shared folder (``spark.checkpoint.dir``)."""
