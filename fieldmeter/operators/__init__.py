"""Storage-agnostic DataFrame transformations.

Unless documented otherwise, operators expect the column types in ``READING_SCHEMA``. Use
``conform.conform_readings`` to convert other tables. Operators that need input statistics
compute them eagerly when called; all other work is lazy.
"""
