"""Models fitted with Spark passes over the rows; only small matrices reach
the Spark driver."""
