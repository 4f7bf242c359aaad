"""Graph and activity operators: plain functions from DataFrames to DataFrames."""
