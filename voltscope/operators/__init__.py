"""Generic DataFrame transformations with no vehicle-specific logic.

Each takes the DataFrame first and column names as plain strings, so they can be chained with
``DataFrame.transform``. Column names are treated literally and may contain spaces or dots. Names
that start with an underscore are reserved for temporary columns.
"""
