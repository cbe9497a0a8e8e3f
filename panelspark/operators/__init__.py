"""Generic table operators: DataFrame in, DataFrame out, columns as arguments."""
