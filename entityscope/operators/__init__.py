"""DataFrame -> DataFrame operators.  They take column names and parameters and
know nothing about particular reports."""
