"""Text, record and graph analytics for PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``jobs`` file-based batch jobs, ``streaming`` their streaming counterparts,
and ``plans`` predefined queries over a directory of standard tables.
"""

__version__ = "0.1.0"
