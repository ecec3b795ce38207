"""Link extracted values back to the crawled pages they came from, using Apache Spark."""
