"""Reports over the site's tables. Each takes a SparkSession and a data directory and returns a DataFrame."""
