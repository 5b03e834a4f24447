"""Complete jobs, one function per job, each taking a Spark session and the folder of tables."""
