"""A lakehouse for fencing competition results, built on Spark DataFrames."""
