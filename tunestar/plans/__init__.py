"""Jobs. Each module holds DataFrame transforms plus job functions that take a
SparkSession and the folder of input tables and return the job's result."""
